"""Preview and profile raw movie files before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.movies import RAW_LINES
from starforge.operators.profiling import value_counts
from starforge.operators.ranking import top_k_per_group
from starforge.plans.ingest.raw_cleaning import split_at_commas, is_record
from starforge.sources.tables import read_table


def preview_raw_files(
    spark: SparkSession, data_dir: str, n_lines: int = 5
) -> DataFrame:
    """Return the first ``n_lines`` records of each raw file by line number, unchanged."""
    records_df = read_table(spark, data_dir, RAW_LINES).where(is_record())
    preview_df = top_k_per_group(
        records_df, ["file_id"], ["line_no", "line_id"], n_lines
    )
    return preview_df.select("file_id", "place", "line_no", "line")


def overflow_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the text after a line's second comma, which the cleaner discards."""
    records_df = read_table(spark, data_dir, RAW_LINES).where(is_record())
    return value_counts(split_at_commas(records_df), "overflow")
