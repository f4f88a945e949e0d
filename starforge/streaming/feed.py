"""Monitor and deduplicate the stream of incoming records.

Neither job sets a watermark, because late records must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.model import Table
from starforge.movies import CLEANED_COLUMNS, FEED
from starforge.plans.inputs import to_movie_records
from starforge.plans.reports.top_grossing import REQUIRED_LINKS
from starforge.sources.store import LoadId, TableStore
from starforge.streaming.runner import replay, start_foreach_batch
from starforge.streaming.upserts import KeyedTable

STATEMENTS_TABLE = "statements"
_STATEMENT_COLUMNS = ("updated_at", *CLEANED_COLUMNS)
_LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def start_dedup_feed(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each distinct record to ``statements`` in the batch where it first appears."""
    # dropDuplicates would shuffle every copy of a heavily duplicated record to one task, whereas an
    # aggregation combines them map-side. In a stream, current_timestamp is the logged batch time.
    flagged = (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_STATEMENT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
    )
    new_records = flagged.where("is_first").drop("is_first")

    def commit_batch(batch: DataFrame, load: LoadId) -> None:
        store.commit(append={STATEMENTS_TABLE: batch}, load=load)

    store.create_tables([Table(STATEMENTS_TABLE, new_records.schema)])
    return start_foreach_batch(new_records, store, "dedup_feed", commit_batch, every)


def stream_dedup_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return the deduplicated records.

    A duplicate has the same ``updated_at`` and exactly the same text as an earlier record,
    regardless of how long ago that record arrived.
    """
    store = TableStore(spark, output)
    start_dedup_feed(replay(data_dir, FEED, store), store).awaitTermination()
    return store.read(STATEMENTS_TABLE)


def open_hourly_load(store: TableStore) -> KeyedTable:
    """Open the table maintained by :func:`start_load_monitor`."""
    return KeyedTable(store, "hourly_load", ["hour_start"])


def start_load_monitor(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track hourly counts of records, timestamp anomalies and incomplete records.

    A record is incomplete if it lacks a dimension that the top-grossing report requires.
    """
    updated_at = F.col("updated_at")
    received_at = F.col("received_at")
    is_incomplete = F.exists(
        F.array(*[link.value for link in REQUIRED_LINKS]), F.isnull
    )
    hourly_metrics = (
        to_movie_records(feed, keep=["received_at", "updated_at"])
        .groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(updated_at.isNull()).alias("n_undated"),
            F.count_if(received_at > updated_at + F.expr(_LATENESS_THRESHOLD)).alias(
                "n_late"
            ),
            F.count_if(updated_at > received_at).alias("n_ahead"),
            F.count_if(is_incomplete).alias("n_incomplete"),
        )
    )
    table = open_hourly_load(store).create(hourly_metrics.schema)
    return start_foreach_batch(
        hourly_metrics, store, "load_monitor", table.commit_upsert, every
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and return hourly volume, lateness and completeness metrics.

    ``n_undated``, ``n_late`` and ``n_ahead`` count records whose event time is null, more than a
    day before arrival, and after arrival, respectively. ``n_incomplete`` counts records missing a
    genre, rating, director, star or release label.
    """
    store = TableStore(spark, output)
    start_load_monitor(replay(data_dir, FEED, store), store).awaitTermination()
    return open_hourly_load(store).read()
