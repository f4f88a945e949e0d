"""Streams stop, resume and take revisions without losing or repeating anything."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starforge.jobs import JOBS_BY_TOPIC
from starforge.movies import FEED, RAW_LINES
from starforge.sources.store import TableStore
from starforge.streaming.current import (
    open_company_totals,
    open_current_movies,
    start_company_totals,
    start_top_grossing,
)
from starforge.streaming.feed import start_dedup_feed
from starforge.streaming.runner import read_parquet_stream, replay, start_foreach_batch
from starforge.streaming.upserts import KeyedTable
from tests.support import (
    assert_same_rows,
    failing_writes,
    build_feed_records,
    rows,
    sql,
    write_table,
)


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Streams"])
def test_a_batch_that_is_delivered_again_counts_once(spark, awkward, output, job):
    commit = TableStore.commit

    def commit_and_stop(store, **changes):
        commit(store, **changes)
        if changes.get("load") and changes["load"].number == 1:
            raise RuntimeError("made-up stop between the commit and Spark's checkpoint")

    with patch.object(TableStore, "commit", commit_and_stop):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            job(spark, awkward, output)

    name = "streamed_facts" if job.__name__ == "stream_star_load" else job.__name__
    resumed = job(spark, awkward, output).drop("movie_id")
    assert_same_rows(resumed, sql(awkward, "{{" + name + "}}"))


def test_a_long_stream_does_not_leave_a_folder_per_batch(spark, awkward, output):
    store = TableStore(spark, output)
    with patch("starforge.streaming.runner._FOLDERS_PER_MERGE", 2):
        start_dedup_feed(
            replay(awkward, FEED, store, n_batches=5), store
        ).awaitTermination()
    assert len(store.paths("statements")) == 2, "the first four batches, and the fifth"
    assert_same_rows(store.read("statements"), sql(awkward, "{{stream_dedup_feed}}"))


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Land one file of records, run a job from its checkpoint until it has caught up, and stop."""
    landing = tmp_path / "landing"
    landing.mkdir()

    def run(start, *records, **options):
        number = len(list(landing.iterdir()))
        write_table(
            landing / f"{number}.parquet",
            FEED,
            build_feed_records(*records, first_row=100 * number),
        )
        # Every file is dated a year before the last one, as a delivery from an archive may be.
        os.utime(
            landing / f"{number}.parquet",
            (0, datetime(2025 - number, 1, 1).timestamp()),
        )
        store = TableStore(spark, output)
        start(
            read_parquet_stream(spark, landing, FEED), store, **options
        ).awaitTermination()
        return TableStore(spark, output)

    return run


def make_movie_record(name, day, gross, **others):
    stated = {
        "movie_name": name,
        "updated_at": datetime(2025, 2, day),
        "gross": str(gross),
    }
    return {"genre": "Drama", **stated, **others}


def test_a_batch_that_failed_still_counts_as_the_first_sighting(deliver, output):
    deliver(
        start_dedup_feed, make_movie_record("A", 1, 5), make_movie_record("A", 1, 5)
    )
    with failing_writes("statements"):
        deliver(
            start_dedup_feed, make_movie_record("A", 1, 5), make_movie_record("B", 1, 5)
        )
    store = deliver(
        start_dedup_feed, make_movie_record("B", 1, 5), make_movie_record("b", 1, 5)
    )
    assert rows(store.read("statements").select("movie_name")) == [
        ("A",),
        ("B",),
        ("b",),
    ]
    assert any(Path(output).rglob("*.changelog")), "state is kept on disk"


def test_revisions_move_totals_and_late_records_do_not(deliver):
    first = [
        make_movie_record("A", 5, 100, company="Acme", score="1e300"),
        make_movie_record("B", 5, 10, company="Acme", score="6"),
        make_movie_record("C", 5, 1, company="Gone"),
    ]
    totals = open_company_totals(deliver(start_company_totals, *first)).read()
    assert rows(totals.drop("mean_score")) == [("Acme", 2, 0, 110), ("Gone", 1, 0, 1)]

    revised = [
        make_movie_record("A", 6, 70, company="Kite"),
        make_movie_record("B", 4, 99, company="Late"),
        make_movie_record("C", 5, 1, company=None),
    ]
    store = deliver(start_company_totals, *revised)
    assert rows(open_company_totals(store).read()) == [
        ("Acme", 1, 0, 10, 6.0),
        ("Kite", 1, 0, 70, None),
    ]
    latest = (
        open_current_movies(store).read().select("movie_name", "row_id", "n_records")
    )
    assert rows(latest) == [("A", 100, 2), ("B", 1, 2), ("C", 102, 2)]


def test_a_setback_lets_another_movie_back_into_the_list(deliver):
    def leaders(*records):
        listed = deliver(start_top_grossing, *records, k=2).read("top_grossing")
        dramas = listed.where("genre_name = 'Drama'").select("place", "movie_name")
        return "".join(name for _, name in rows(dramas))

    first = [
        make_movie_record("A", 1, 30),
        make_movie_record("B", 1, 20),
        make_movie_record("C", 1, 20),
        make_movie_record("D", 1, 5),
    ]
    assert leaders(*first) == "AB"
    assert (
        leaders(make_movie_record("B", 2, 20)) == "AC"
    ), "a tie goes to the earlier row"
    assert leaders(make_movie_record("D", 2, 25), make_movie_record("A", 2, 40)) == "AD"
    assert leaders(make_movie_record("A", 3, "unknown")) == "DC"
    assert leaders(make_movie_record("D", 3, 99, genre="Comedy")) == "CB"


@pytest.fixture(scope="module")
def reruns(spark, awkward, tmp_path_factory):
    """Run every stream on one file of its table and then on all four, the streams side by side."""

    def run_twice(job, place):
        name = (RAW_LINES if job.__name__ == "stream_raw_ingest" else FEED).name
        table = pq.read_table(f"{awkward}/{name}.parquet")
        folder = place / f"{name}.parquet"
        folder.mkdir()
        for parts in ([0], [1, 2, 3]):
            for n in parts:
                pq.write_table(
                    table.take(list(range(n, len(table), 4))), folder / f"{n}.parquet"
                )
            result = job(spark, str(place), str(place / "output"))
        return result.drop("movie_id")

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_twice, job, tmp_path_factory.mktemp("growing"))
            for job in JOBS_BY_TOPIC["Streams"]
        }


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Streams"])
def test_a_rerun_takes_in_the_files_that_its_table_gained(reruns, awkward, job):
    definition = (
        "streamed_facts" if job.__name__ == "stream_star_load" else job.__name__
    )
    assert_same_rows(reruns[job].result(), sql(awkward, "{{" + definition + "}}"))


def test_batches_stay_bounded_and_a_rewritten_file_repeats_no_row(
    spark, tmp_path, output
):
    store, batches = TableStore(spark, output), []

    def note(batch, _):
        batches.append([row_id for row_id, *_ in rows(batch)])

    for n_rows in (6, 6, 70):
        write_table(
            tmp_path / "movie_feed.parquet", FEED, build_feed_records(*[{}] * n_rows)
        )
        stream = replay(str(tmp_path), FEED, store, rows_per_file=5, files_per_batch=2)
        start_foreach_batch(stream, store, "note", note).awaitTermination()
    assert sorted(sum(batches, [])) == list(range(1, 71))
    assert max(map(len, batches)) == 10


def test_a_revision_moves_the_totals_without_reading_any_stored_movie(deliver, output):
    deliver(
        start_company_totals,
        *[make_movie_record(name, 1, 10, company="Acme") for name in "AB"],
    )
    # Deliberately spoilt, so that reading them would fail.
    for file in Path(output).glob("current_movies*/*/*.parquet"):
        file.write_bytes(b"spoilt")
    store = deliver(
        start_company_totals,
        make_movie_record("A", 2, 7, company="Kite", score="5e-324"),
    )
    totals = [("Acme", 1, 0, 10, None), ("Kite", 1, 0, 7, 5e-324)]
    assert rows(open_company_totals(store).read()) == totals


def test_top_lists_keep_many_movies_in_one_entry_of_state(spark, awkward, output):
    store = TableStore(spark, output)
    query = start_top_grossing(replay(awkward, FEED, store), store, state_groups=2)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    expected = sql(awkward, "{{stream_top_grossing}}")
    assert_same_rows(store.read("top_grossing")[expected.column_names], expected)


def test_company_totals_keep_many_movies_in_one_entry_of_state(spark, awkward, output):
    store = TableStore(spark, output)
    query = start_company_totals(replay(awkward, FEED, store), store, state_groups=2)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_same_rows(
        open_company_totals(store).read(), sql(awkward, "{{stream_company_totals}}")
    )


def test_a_setback_reads_only_the_movies_of_its_genre(deliver):
    comedies = [
        make_movie_record(f"Comedy {n}", 1, n, genre="Comedy") for n in range(30)
    ]
    deliver(
        start_top_grossing,
        make_movie_record("A", 1, 30),
        make_movie_record("B", 1, 20),
        *comedies,
        k=1,
    )
    read, fetched = KeyedTable.read, []

    def read_and_note(table, *condition):
        if condition:
            fetched.extend(rows(read(table, *condition).select("movie_name")))
        return read(table, *condition)

    with patch.object(KeyedTable, "read", read_and_note):
        store = deliver(start_top_grossing, make_movie_record("A", 2, 5), k=1)
    assert fetched == [("A",), ("B",)]
    assert rows(store.read("top_grossing").select("movie_name")) == [
        ("B",),
        ("Comedy 29",),
    ]


def test_a_condition_on_the_first_key_skips_most_stored_rows(spark, output):
    stored = spark.range(200_000, numPartitions=1).select(
        (F.col("id") % 20).alias("shelf"), "id"
    )
    table = KeyedTable(TableStore(spark, output), "a", ["shelf", "id"]).create(
        stored.schema
    )
    table.commit_upsert(stored)
    one_shelf = table.store.read("a_changes").where("shelf = 3")
    assert len(one_shelf.collect()) == table.read(F.col("shelf") == 3).count() == 10_000
    scan = one_shelf._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_a_replayed_file_can_be_shared_among_tasks(spark, tmp_path, output):
    feed = spark.range(150_000, numPartitions=1).toDF("row_id")
    feed.write.parquet(str(tmp_path / "movie_feed.parquet"))
    replay(str(tmp_path), FEED, TableStore(spark, output))
    landed = [
        pq.read_metadata(file) for file in Path(output).glob("landing/*/*.parquet")
    ]
    assert [(file.num_rows, file.num_row_groups) for file in landed] == [
        (50_000, 3)
    ] * 3
