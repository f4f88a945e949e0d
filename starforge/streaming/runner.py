"""Read incoming files as a stream and commit each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starforge.filesystem import Folder
from starforge.model import Table
from starforge.scratch import materialize, scratch_scope
from starforge.sources.store import LoadId, TableStore
from starforge.sources.tables import read_table

# State grows with the number of movies, so it is kept on disk instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_FOLDERS_PER_MERGE = 32
# A Parquet row group cannot be split across tasks, so one per file would leave most cores idle.
_ROWS_PER_GROUP = 20_000


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with the table's schema."""
    return (
        _create_file_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(str(folder))
    )


def read_path_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the ``path`` of each file that lands in a folder, without opening the files."""
    reader = _create_file_stream_reader(spark, files_per_batch).format("binaryFile")
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(str(folder)).select("path")


def replay(
    data_dir: str,
    table: Table,
    store: TableStore,
    n_batches: int = 3,
    rows_per_file: int = 1_000_000,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Backfill from a stored table by streaming the rows that the store has not yet received.

    A file stream cannot split a file across batches or distinguish a rewritten file from a new one.
    Each call therefore writes rows with new keys to the store's landing folder, in files of bounded
    size, and the stream reads those. An interrupted call is completed by the next one. The stream
    has about ``n_batches`` batches, or more if ``rows_per_file`` and ``files_per_batch`` require it.
    """
    spark = store.spark
    landing_dir = (
        Folder(spark, f"{store.location}/landing/{table.name}").create().location
    )

    def read_landing() -> DataFrame:
        return spark.read.schema(table.schema).parquet(landing_dir)

    new_rows = read_table(spark, data_dir, table).join(
        read_landing(), table.key, "left_anti"
    )
    if n_new_rows := new_rows.count():
        max_records = min(rows_per_file, ceil(n_new_rows / n_batches))
        write_options = {
            "maxRecordsPerFile": max_records,
            "parquet.block.row.count.limit": _ROWS_PER_GROUP,
        }
        new_rows.write.options(**write_options).parquet(landing_dir, mode="append")
    target_file_count = max(1, ceil(len(read_landing().inputFiles()) / n_batches))
    return read_parquet_stream(
        spark, landing_dir, table, min(files_per_batch, target_file_count)
    )


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[DataFrame, LoadId], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``commit_batch``, to commit under its load ID.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query processes all
    available data and stops. The checkpoint is kept in the store. Spark may redeliver the last
    batch after a restart; the store recognizes its ID, so nothing is lost or duplicated.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # A redelivered batch must still be computed to rebuild the streaming state.
            # Read it back with the store's session, since a stateful query's session disables AQE.
            materialized = materialize(batch, reader=store.spark)
            if not store.has_committed(load := LoadId(name, batch_id)):
                commit_batch(materialized, load)
        _compact_small_folders(store, n_batches=batch_id + 1)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start()


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _compact_small_folders(store: TableStore, n_batches: int) -> None:
    """Run tiered compaction on the batch folders to limit write amplification."""
    while n_batches % _FOLDERS_PER_MERGE == 0:
        store.compact(newest=_FOLDERS_PER_MERGE)
        n_batches //= _FOLDERS_PER_MERGE


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB state for queries started in this context, keeping explicit settings."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
