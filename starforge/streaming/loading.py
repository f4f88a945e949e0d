"""Streaming jobs that clean raw data and load the star schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.model import Table
from starforge.movies import FEED, MEASURES, MEMBER_COLUMNS, MOVIE_STAR, RAW_LINES
from starforge.plans.ingest.raw_cleaning import (
    CLEANED_TABLE,
    QUARANTINE_TABLE,
    select_accepted_rows,
    is_record,
    rejected_lines,
    repair_lines,
)
from starforge.plans.inputs import to_movie_records
from starforge.sources.store import LoadId, TableStore
from starforge.sources.text_files import read_lines
from starforge.streaming.runner import replay, start_foreach_batch
from starforge.warehouse import Warehouse

SKIPPED_TABLE = "skipped_lines"
_TABLE_BY_METRIC = {
    "n_skipped": SKIPPED_TABLE,
    "n_accepted": CLEANED_TABLE,
    "n_rejected": QUARANTINE_TABLE,
}

# Spark's readers treat a path as a glob pattern unless these characters are escaped.
_GLOB_CHARACTER = re.compile(r"[][*?{}\\]")


def start_raw_ingest(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Route each incoming raw line to one of three tables: cleaned, quarantined or skipped."""

    def commit_batch(batch: DataFrame, load: LoadId) -> None:
        store.commit(append=_route_lines(batch, "line_id", "file_id"), load=load)

    tables = _route_lines(lines, "line_id", "file_id")
    store.create_tables(Table(name, df.schema) for name, df in tables.items())
    return start_foreach_batch(lines, store, "raw_ingest", commit_batch, every)


def start_raw_file_ingest(
    paths: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest text files from a stream of paths, routing lines as in :func:`start_raw_ingest`.

    A streaming read cannot number lines, so each micro-batch's files are read by the batch reader.
    """

    def commit_batch(batch: DataFrame, load: LoadId) -> None:
        if escaped_paths := [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in batch.collect()
        ]:
            lines = read_lines(store.spark, escaped_paths).select(
                "file_path", "line_no", "line"
            )
            store.commit(append=_route_lines(lines, "file_path", "line_no"), load=load)

    return start_foreach_batch(paths, store, "raw_file_ingest", commit_batch, every)


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw lines as a stream and return ingestion metrics for each file.

    An invalid line is quarantined with its rejection reason and never fails the query.
    """
    store = TableStore(spark, output)
    start_raw_ingest(replay(data_dir, RAW_LINES, store), store).awaitTermination()
    skipped, accepted, rejected = (
        store.read(table).withColumn("fate", F.lit(metric))
        for metric, table in _TABLE_BY_METRIC.items()
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .unionByName(skipped, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(F.col("fate") == metric).alias(metric)
                for metric in _TABLE_BY_METRIC
            ],
            F.count_if(F.col("gross") == 0).alias("n_without_gross"),
            F.max("gross").alias("max_gross"),
        )
    )


def start_star_load(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append every incoming record to the star schema, inserting any new dimension members."""
    warehouse = Warehouse(store, MOVIE_STAR)
    return start_foreach_batch(
        to_movie_records(feed), store, "star_load", warehouse.append, every
    )


def stream_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a new star schema and return the facts joined to their dimensions."""
    store = TableStore(spark, output)
    start_star_load(replay(data_dir, FEED, store), store).awaitTermination()
    warehouse = Warehouse(store, MOVIE_STAR)
    denormalized = warehouse.star.flatten().join(warehouse.changes(), "movie_id")
    return denormalized.select(
        "row_id", "movie_id", "movie_name", *MEMBER_COLUMNS, "full_date", *MEASURES
    )


def _route_lines(lines: DataFrame, *lineage_columns: str) -> dict[str, DataFrame]:
    repaired = repair_lines(lines)
    return {
        CLEANED_TABLE: select_accepted_rows(repaired, *lineage_columns),
        QUARANTINE_TABLE: rejected_lines(repaired),
        SKIPPED_TABLE: lines.where(~is_record()),
    }
