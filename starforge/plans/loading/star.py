"""Batch loads into the star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.movies import (
    CLEANED_LINES,
    FACT_MOVIES,
    LINKS,
    MEASURES,
    MEMBER_COLUMNS,
    MOVIE_STAR,
    NATURAL_KEY,
)
from starforge.operators.columns import stack_rows
from starforge.operators.dimensions import (
    MEMBER,
    unpivot_member_values,
    read_dimension_members,
)
from starforge.plans.ingest.cleaned_files import (
    csv_lines,
    reporting_dropped_lines,
    standard_rows,
)
from starforge.plans.inputs import (
    read_feed_records,
    to_movie_records,
    open_star,
    open_warehouse,
)
from starforge.sources.store import LoadId, TableStore
from starforge.sources.tables import read_table
from starforge.warehouse import LoadReport, Warehouse


def to_ordered_records(df: DataFrame) -> DataFrame:
    """Convert standardized text rows to warehouse records that load in ``line_id`` order."""
    return to_movie_records(df.withColumnRenamed("line_id", "row_id"))


def load_lines(
    lines_df: DataFrame,
    warehouse: Warehouse,
    load: LoadId | None = None,
    rejoin_dates: bool = False,
    use_aliases: bool = False,
) -> LoadReport:
    """Append valid CSV lines to a warehouse, and report how many lines were dropped."""
    if warehouse.store.has_committed(load):
        return LoadReport()
    append = partial(warehouse.append, load=load)
    return _load_valid_lines(lines_df, warehouse, append, rejoin_dates, use_aliases)


def merge_lines(
    lines_df: DataFrame,
    warehouse: Warehouse,
    insert_only: bool = False,
    rejoin_dates: bool = False,
    use_aliases: bool = False,
) -> LoadReport:
    """Upsert valid CSV lines into a warehouse, or add only new movies if ``insert_only`` is set."""
    merge = partial(
        warehouse.append_new if insert_only else warehouse.upsert,
        natural_key=NATURAL_KEY,
    )
    return _load_valid_lines(lines_df, warehouse, merge, rejoin_dates, use_aliases)


def load_star_files(
    spark: SparkSession,
    input_dir: str,
    location: str,
    load: LoadId | None = None,
    rejoin_dates: bool = False,
    use_aliases: bool = False,
    multi_line: bool = False,
) -> LoadReport:
    """Append a directory of CSV files to the star schema at ``location``, creating missing tables."""
    lines_df = csv_lines(spark, input_dir, multi_line)
    warehouse = Warehouse(TableStore(spark, location), MOVIE_STAR)
    return load_lines(lines_df, warehouse, load, rejoin_dates, use_aliases)


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a new star schema from the CSV lines, and return its denormalized facts.

    Each valid line becomes a fact, numbered in input order, and each distinct cleaned value becomes
    a dimension member. A missing value produces a null key and never drops the fact.
    """
    warehouse = Warehouse(TableStore(spark, output), MOVIE_STAR)
    load_lines(read_table(spark, data_dir, CLEANED_LINES), warehouse)
    return warehouse.star.flatten().select(
        "movie_id", "movie_name", *MEMBER_COLUMNS, "date_id", "full_date", *MEASURES
    )


def star_append_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    use_aliases: bool = False,
) -> DataFrame:
    """Append the feed to a copy of the stored star schema, and return the new facts denormalized.

    Existing dimension members keep their keys and new members are added. Every record becomes a
    fact, even if it duplicates an existing movie; use the incremental loads to avoid duplicates.
    """
    warehouse = open_warehouse(spark, data_dir, output)
    report = warehouse.append(read_feed_records(warehouse, data_dir, use_aliases))
    inserted_df = warehouse.star.flatten(warehouse.newest_facts(report.n_inserted))
    return inserted_df.select(
        "movie_id", "movie_name", *MEMBER_COLUMNS, "date_id", *MEASURES
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV load and return input, inserted and resulting row counts per table.

    Nothing is written. A label stored under multiple keys counts as one member.
    """
    star = open_star(spark, data_dir)
    parsed_df = standard_rows(read_table(spark, data_dir, CLEANED_LINES))
    incoming_df = to_ordered_records(parsed_df).select(
        unpivot_member_values(LINKS), F.lit(True).alias("in_input")
    )
    existing_df = read_dimension_members(star, MOVIE_STAR.dimensions).select(
        *MEMBER, F.lit(False)
    )
    members_df = (
        incoming_df.union(existing_df)
        .where(F.isnotnull("member_name"))
        .groupBy(*MEMBER)
        .agg(
            F.bool_or("in_input").alias("is_delivered"),
            F.bool_and("in_input").alias("is_new"),
        )
    )

    def build_member_counts(table_name: str) -> tuple:
        in_table = F.col("table_name") == table_name
        conditions = (
            in_table & F.col("is_delivered"),
            in_table & F.col("is_new"),
            in_table,
        )
        return (table_name, *map(F.count_if, conditions))

    columns = ["table_name", "n_input", "n_added", "n_after"]
    dimension_counts = [
        build_member_counts(dimension.name) for dimension in MOVIE_STAR.dimensions
    ]
    input_flags_df = parsed_df.select(F.lit(True).alias("in_input")).union(
        star.facts.select(F.lit(False))
    )
    n_rows = F.count_if("in_input")
    fact_counts = [
        ("input", n_rows, n_rows, n_rows),
        (FACT_MOVIES.name, n_rows, n_rows, F.count("*")),
    ]
    return input_flags_df.agg(stack_rows(columns, fact_counts)).union(
        members_df.agg(stack_rows(columns, dimension_counts))
    )


def _load_valid_lines(
    lines_df: DataFrame,
    warehouse: Warehouse,
    load: Callable[[DataFrame], LoadReport],
    rejoin_dates: bool,
    use_aliases: bool,
) -> LoadReport:
    with reporting_dropped_lines() as drop_metrics:
        records_df = to_ordered_records(
            standard_rows(lines_df, drop_metrics, rejoin_dates)
        )
        report = load(
            warehouse.resolve_aliases(records_df) if use_aliases else records_df
        )
    return replace(report, lines_dropped=drop_metrics.get)
