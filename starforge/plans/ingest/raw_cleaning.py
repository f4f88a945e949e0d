"""Clean raw movie files and write the cleaned CSV.

A raw line holds 15 semicolon-separated fields but was saved as if it were comma-separated: it is
padded to two commas, the first of which normally falls inside the release date. The cleaner splits
the line on those commas, so it loses everything after a date that has no comma and truncates a
company name that has one. :mod:`starforge.plans.ingest.raw_quoted` parses the same files losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import first_true_condition_name
from starforge.movies import CLEANED_COLUMNS, FILL_VALUES, RAW_LINES
from starforge.operators.cleaning import (
    cast_decimals,
    cast_integers,
    fill_missing,
    split_to_columns,
    strip_ends,
)
from starforge.operators.columns import with_column_no_pushdown
from starforge.scratch import materialize
from starforge.sources.csv_files import CSV, sort_for_write
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from starforge.sources.text_files import read_lines

CLEANED_TABLE = "cleaned_movies"
QUARANTINE_TABLE = "rejected_lines"

HEAD_COLUMNS = CLEANED_COLUMNS[:5]
TAIL_COLUMNS = CLEANED_COLUMNS[5:]

# Columns that are quoted in the raw files, excluding the release date.
_QUOTED_COLUMNS = (
    "rating_target_audience",
    "genre",
    "director",
    "writer",
    "star",
    "country",
    "gross",
    "company",
)


class RejectedLinesError(ValueError):
    """Raised in strict mode when the input contains lines that cannot be repaired."""


def is_record() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def split_at_commas(lines_df: DataFrame) -> DataFrame:
    """Split lines into ``head``, ``tail`` and ``overflow``; the last two are null when empty."""
    split_df = split_to_columns(lines_df, "line", ",", ["head", "tail", "overflow"])
    return split_df.replace("", None, ["tail", "overflow"])


def repair_lines(lines_df: DataFrame) -> DataFrame:
    """Add the 16 cleaned columns and a rejection ``reason`` (null if valid) to each data line."""
    fields_df = split_at_commas(lines_df.where(is_record()))
    fields_df = split_to_columns(fields_df, "head", ";", HEAD_COLUMNS)
    fields_df = split_to_columns(fields_df, "tail", ";", TAIL_COLUMNS)
    fields_df = strip_ends(fields_df, _QUOTED_COLUMNS, first=1, last=1)
    fields_df = strip_ends(fields_df, ["release_date"], first=1)
    fields_df = strip_ends(fields_df, ["release_year_and_country"], last=1)
    fields_df = fill_missing(fields_df, FILL_VALUES).replace("", "0", ["gross"])
    fields_df = cast_integers(fields_df, ["release_year", "budget"])
    fields_df = cast_decimals(fields_df, ["score", "votes", "gross"])

    # A comma in the company name leaves the tail one field short, which is tolerated.
    valid_tail_widths = [len(TAIL_COLUMNS) - 1, len(TAIL_COLUMNS)]
    reason = first_true_condition_name(
        {
            "extra_commas": F.col("line_width") > 3,
            "short_head": F.col("head_width") < len(HEAD_COLUMNS),
            "tail_width": ~F.col("tail_width").isin(valid_tail_widths),
            "bad_integer": F.isnull("release_year") | F.isnull("budget"),
            "bad_number": F.isnull("score") | F.isnull("votes") | F.isnull("gross"),
        }
    )
    validated_df = with_column_no_pushdown(fields_df, "reason", reason)
    return validated_df.select(*lines_df.columns, *CLEANED_COLUMNS, "reason")


def select_accepted_rows(repaired_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return the valid rows, with ``lineage_columns`` followed by the cleaned columns."""
    return repaired_df.where(F.isnull("reason")).select(
        *lineage_columns, *CLEANED_COLUMNS
    )


def rejected_lines(repaired_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their rejection ``reason``."""
    return repaired_df.where(F.isnotnull("reason")).drop(*CLEANED_COLUMNS)


def clean_lines(
    lines_df: DataFrame, store: TableStore, strict: bool = False, in_order: bool = True
) -> DataFrame:
    """Overwrite the cleaned CSV and the quarantine table, and return the valid rows.

    ``in_order`` writes the CSV in input order, for downstream loads that assign row numbers. With
    ``strict``, any rejected line raises :class:`RejectedLinesError` and nothing is written to the
    store.
    """
    repaired_df = materialize(repair_lines(lines_df))
    valid_df = select_accepted_rows(repaired_df, "line_id")
    rejected_df = rejected_lines(repaired_df)
    if strict and (first_row := rejected_df.orderBy("line_id").first()):
        source_file = first_row.asDict().get("file_path", f"file {first_row.file_id}")
        raise RejectedLinesError(
            f"{rejected_df.count()} lines cannot be repaired. The first is line {first_row.line_no} "
            f"of {source_file}: {first_row.reason}."
        )
    output_df = (
        sort_for_write(valid_df, "line_id") if in_order else valid_df.drop("line_id")
    )
    store.commit(
        replace={CLEANED_TABLE: output_df, QUARANTINE_TABLE: rejected_df},
        layouts={CLEANED_TABLE: CSV},
    )
    return valid_df


def clean_raw_files(
    spark: SparkSession, input_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean a directory of raw text files and write the cleaned CSV."""
    return clean_lines(read_lines(spark, input_dir), TableStore(spark, output), strict)


def clean_raw_movies(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Convert the raw lines to the typed 16-column CSV that the loaders read.

    Returns one row per valid line, including duplicates. Missing names default to ``not mentioned``
    and missing measures to 0. Invalid lines are quarantined in ``rejected_lines`` with a reason or,
    with ``strict``, fail the job before anything is committed. There is no shuffle, so the CSV
    preserves the storage order of the input.
    """
    lines_df = read_table(spark, data_dir, RAW_LINES)
    return clean_lines(lines_df, TableStore(spark, output), strict, in_order=False)


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw line that would fail strict cleaning, so all can be fixed in one pass.

    ``reason`` is the first match among ``extra_commas``, ``short_head``, ``tail_width``,
    ``bad_integer`` and ``bad_number``.
    """
    repaired_df = repair_lines(read_table(spark, data_dir, RAW_LINES))
    return rejected_lines(repaired_df).select("line_id", "file_id", "line_no", "reason")
