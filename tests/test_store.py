"""Test the table store, the shared scratch directory and the file readers."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starforge.model import Table, build_schema
from starforge.movies import LONG, TEXT
from starforge.scratch import materialize, scratch_scope, get_shared_folder
from starforge.sources.csv_files import CSV, sort_for_write, read_csv
from starforge.sources.store import LoadId, TableStore
from starforge.sources.text_files import read_lines
from starforge.streaming.upserts import KeyedTable
from tests.support import rows, session_settings, write_files


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = TableStore(spark, output)
    store.commit(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            append={"a": spark.range(5)},
            replace={"b": failing_df},
            load=LoadId("second"),
        )

    for reader in (store, TableStore(spark, output)):
        assert rows(reader.read("a")) == rows(reader.read("b")) == [(0,)]
        assert not reader.has_committed(LoadId("second"))
    assert len(store.unused_folders()) == 2


def test_readers_have_snapshot_isolation(spark, output):
    store = TableStore(spark, output)
    store.commit(replace={"a": spark.range(2)})
    df, snapshot = store.read("a"), store.snapshot()
    store.commit(replace={"a": df.where("id = 1")})
    assert rows(df) == rows(snapshot.read("a")) == [(0,), (1,)]
    assert rows(store.read("a")) == [(1,)]


def test_stale_writer_fails_on_commit_conflict(spark, output):
    writer = TableStore(spark, output)
    stale_writer = TableStore(spark, output)
    writer.commit(append={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit(append={"a": spark.range(9)})
    assert rows(TableStore(spark, output).read("a")) == [(0,)]


def test_appends_conform_to_schema_and_survive_compaction(spark, output):
    store = TableStore(spark, output)
    store.create_tables([Table("a", build_schema(id=LONG, note=TEXT))])
    assert rows(store.read("a")) == []
    for batch_id in range(3):
        batch_df = spark.range(1).select(
            F.lit("x").alias("extra"), F.lit(batch_id).alias("id")
        )
        store.commit(
            append={"a": batch_df},
            counters={"a": batch_id},
            load=LoadId("feed", batch_id),
        )
    oldest_path = store.paths("a")[0]
    store.compact(newest=2)
    assert (len(store.paths("a")), store.paths("a")[0]) == (2, oldest_path)
    store.compact()

    reopened = TableStore(spark, output)
    assert rows(reopened.read("a")) == [(0, None), (1, None), (2, None)]
    assert (len(reopened.paths("a")), reopened.counters) == (1, {"a": 2})
    assert [
        reopened.has_committed(LoadId("feed", batch_id)) for batch_id in (1, 3)
    ] == [True, False]


def test_keyed_table_compaction_preserves_contents(spark, output):
    table = KeyedTable(TableStore(spark, output), "a", ["key"], max_changes=2)
    table.create(build_schema(key=TEXT, value=LONG))
    expected = {}
    for batch in (
        {None: 1, "x": 1},
        {"y": 2, "x": 2},
        {None: 3, "y": None},
        {"y": 4},
        {"x": None},
    ):
        changes_df = spark.createDataFrame(
            list(batch.items()), "key string, value long"
        )
        table.store.commit(
            append=table.upsert(changes_df, is_removed=F.isnull("value"))
        )
        table.compact_if_due()
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert len(table.store.paths("a_changes")) <= 2


def test_scratch_scope_deletes_intermediates_and_keeps_result(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with scratch_scope(spark) as keep:
        intermediate_df = materialize(spark.range(3))
        result_df = keep(intermediate_df.where("id > 0"))
        assert (
            urlparse(get_shared_folder(spark)).path in intermediate_df.inputFiles()[0]
        )
    assert (
        exists_on_disk(intermediate_df),
        exists_on_disk(result_df),
        rows(result_df),
    ) == (False, True, [(1,), (2,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    files = {
        f"part-{n}": [f"{n}:{i}" if i % 7 else "" for i in range(40 * n)]
        for n in (2, 9, 10)
    }
    input_dir = write_files(tmp_path / "lines in 100%", **files, nothing="")
    Path(input_dir, "part-11.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfa\r\nb\rc")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = rows(read_lines(spark, input_dir))
    file_ids = sorted({line[1] for line in lines})
    assert [line[1:4] for line in lines] == [
        (file_id, line_no, line)
        for file_id, file_lines in zip(
            file_ids, [*files.values(), ["a", "b\rc"]], strict=True
        )
        for line_no, line in enumerate(file_lines, 1)
    ]


def test_csv_round_trip_preserves_values_and_order(spark, output, many_partitions):
    texts = [
        " padded\t",
        'say "hi"',
        '"',
        "a,b",
        "C:\\",
        '\\"',
        "#1",
        "é🎬",
        "x" * 5000,
        None,
    ] * 5
    df = spark.createDataFrame(
        [(-n, n, t) for n, t in enumerate(texts)], ["order", "n", "text"]
    )
    store = TableStore(spark, output)
    store.commit(replace={"a": sort_for_write(df, "order")}, layouts={"a": CSV})

    assert rows(store.read("a")) == list(enumerate(texts))
    assert rows(read_csv(spark, store.paths("a"))) == list(enumerate(texts))
    lines = rows(read_lines(spark, store.paths("a")).where("line_no > 1"))
    assert [int(line[3].split(",")[0]) for line in lines] == list(
        reversed(range(len(texts)))
    )


def test_csv_schema_inference_ignores_missing_values(spark, tmp_path):
    input_dir = write_files(
        tmp_path, one=["n,avg.score,note,none", "1,2,x,", "NA,2.5,3,#N/A"]
    )
    df = read_csv(spark, input_dir)
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert rows(df) == [(None, 2.5, "3", None), (1, 2.0, "x", None)]
    assert rows(read_csv(spark, input_dir, build_schema(note=TEXT, n=LONG))) == [
        ("3", None),
        ("x", 1),
    ]
