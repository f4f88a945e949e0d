"""Append a delivery to a star schema in a relational database."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from starforge.movies import FACT_MOVIES, LINKS, MOVIE_STAR
from starforge.operators.dimensions import (
    assign_surrogate_keys,
    build_dimension_rows,
    get_distinct_members,
    lookup_keys,
    read_dimension_members,
)
from starforge.operators.ordering import build_row_number_column
from starforge.plans.ingest.cleaned_files import reporting_dropped_lines, standard_rows
from starforge.plans.loading.star import to_ordered_records
from starforge.plans.reports.exports import attached_star, create_star
from starforge.scratch import materialize_counted, scratch_scope
from starforge.sources.database import Database
from starforge.warehouse import ROW_ID, LoadReport


def append_records_to_database(
    records_df: DataFrame,
    database: Database,
    constraints: bool = False,
    batch_size: int = 500,
) -> LoadReport:
    """Insert one fact per record, reusing existing keys and adding new dimension members.

    Missing tables are created, with unique name and foreign key constraints if ``constraints`` is
    set. Existing rows are never updated. Members are committed first, then facts atomically, so a
    failed load is safe to retry. As with file storage, only one writer at a time is supported.
    """
    create_star(database, constraints=constraints)
    max_keys = {
        dimension.name: max(
            database.highest(dimension, dimension.key),
            database.highest(
                FACT_MOVIES, *[link.key for link in MOVIE_STAR.links_to(dimension)]
            ),
        )
        for dimension in MOVIE_STAR.dimensions
    }
    with scratch_scope(database.spark):
        records_df, n_records = materialize_counted(records_df)
        existing_df = read_dimension_members(
            attached_star(database), MOVIE_STAR.dimensions
        )
        members = assign_surrogate_keys(
            get_distinct_members(records_df, LINKS, ROW_ID), existing_df, max_keys
        )
        for dimension in MOVIE_STAR.dimensions:
            if members.n_new[dimension.name]:
                database.append(
                    dimension, build_dimension_rows(members.new, dimension), batch_size
                )

        first_key = database.highest(FACT_MOVIES, FACT_MOVIES.key) + 1
        fact_key = build_row_number_column(
            records_df, n_records, ROW_ID, start=first_key
        )
        facts_df = lookup_keys(records_df, members.all, LINKS).withColumn(
            FACT_MOVIES.key, fact_key
        )
        database.append(FACT_MOVIES, facts_df, batch_size)
    return LoadReport.of(members, n_records=n_records, n_inserted=n_records)


def append_lines_to_database(
    lines_df: DataFrame,
    database: Database,
    constraints: bool = False,
    rejoin_dates: bool = False,
    batch_size: int = 500,
) -> LoadReport:
    """Append valid CSV lines to the star schema in a database, and count the dropped lines."""
    with reporting_dropped_lines() as drop_metrics:
        records_df = to_ordered_records(
            standard_rows(lines_df, drop_metrics, rejoin_dates)
        )
        report = append_records_to_database(
            records_df, database, constraints, batch_size
        )
    return replace(report, lines_dropped=drop_metrics.get)
