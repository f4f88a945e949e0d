"""Load CSV files with line breaks inside quoted fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.movies import MEASURES, MEMBER_COLUMNS, MOVIE_STAR
from starforge.plans.ingest.cleaned_files import (
    csv_lines,
    reporting_dropped_lines,
    standard_rows,
)
from starforge.plans.loading.flat import append_flat
from starforge.plans.loading.star import to_ordered_records
from starforge.scratch import materialize, scratch_scope
from starforge.sources.store import TableStore
from starforge.warehouse import ROW_ID, Warehouse


def load_multiline_files(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    flat: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Append multiline CSV records intact to the star schema and, optionally, the flat table.

    Each file is parsed using its own header. Records that are malformed or have too many fields are
    dropped entirely, and their count is logged. Returns the new facts with their dimension members,
    preceded by the source ``extra_columns`` as strings so a provider can trace each record.
    """
    warehouse = Warehouse(TableStore(spark, location), MOVIE_STAR)
    start_version = warehouse.store.version
    with scratch_scope(spark) as retain:
        with reporting_dropped_lines() as drop_metrics:
            records_df = csv_lines(spark, input_dir, multi_line=True)
            parsed_df = materialize(
                standard_rows(records_df, drop_metrics, extra_columns=extra_columns)
            )
        report = warehouse.append(to_ordered_records(parsed_df.drop(*extra_columns)))
        if flat:
            append_flat(parsed_df.drop(*extra_columns), warehouse.store)
        extras_df = retain(parsed_df.select("line_id", *extra_columns))

    lineage_df = warehouse.changes(start_version).withColumnRenamed(ROW_ID, "line_id")
    inserted_df = warehouse.star.flatten(warehouse.newest_facts(report.n_inserted))
    return inserted_df.join(lineage_df.join(extras_df, "line_id"), "movie_id").select(
        *extra_columns, "movie_id", "movie_name", *MEMBER_COLUMNS, *MEASURES
    )
