"""Tests that loads preserve surrogate keys, recover from failures and are idempotent."""

import pytest
from pyspark.sql import functions as F

from starforge.movies import (
    DIM_DATE,
    DIM_GENRE,
    DIM_PERSON,
    FEED,
    MOVIE_STAR,
    NATURAL_KEY,
)
from starforge.plans.inputs import (
    to_movie_records,
    open_star,
    open_warehouse,
    read_feed,
)
from starforge.plans.loading.chain import Delivery, run_top_grossing_pipeline
from starforge.plans.loading.dimensions import date_dimension_upsert, dimension_upsert
from starforge.plans.loading.star import (
    build_star_schema,
    load_star_files,
    star_append_load,
)
from starforge.plans.maintenance.checks import quality_checks
from starforge.sources.store import LoadId, TableStore
from starforge.warehouse import LoadReport
from tests.samples import RAW_FILE
from tests.support import (
    snapshot_files,
    failing_writes,
    build_feed_records,
    recording_writes,
    rows,
    collect_star_rows,
    write_files,
    write_table,
)


def test_incremental_load_preserves_existing_keys_and_continues_sequence(
    spark, tmp_path, output
):
    header = "name,genre,director,star,released"
    first_lines = [
        header,
        "A,Drama,Ann,Ann,1995-06-05",
        "B,drama,Bo,,6/5/1995",
        "B,drama,Bo,,6/5/1995",
    ]
    report = load_star_files(
        spark, write_files(tmp_path / "first", a=first_lines), output
    )
    assert (report.n_inserted, report.members_added["dim_person"]) == (3, 2)

    second_dir = write_files(
        tmp_path / "second", a=[header, "C,Action,Bo,Cy,TBA", "A,Drama,Ann"]
    )
    report = load_star_files(spark, second_dir, output, LoadId("second"))
    assert (
        report.members_delivered["dim_genre"],
        report.members_added["dim_genre"],
    ) == (2, 1)
    assert load_star_files(spark, second_dir, output, LoadId("second")) == LoadReport()

    star = open_star(spark, output)
    assert rows(star[DIM_GENRE]) == [(1, "Drama"), (2, "drama"), (3, "Action")]
    assert rows(star[DIM_PERSON]) == [(1, "Ann"), (2, "Bo"), (3, "Cy")]
    assert rows(star[DIM_DATE].drop("full_date")) == [
        (1, 1995, 6, 5, 2, "1995-06-05"),
        (2, 1995, 6, 5, 2, "6/5/1995"),
        (3, None, None, None, None, "TBA"),
    ]
    assert rows(
        star.facts.select("movie_id", "movie_name", "director_id", "star_id")
    ) == [
        (1, "A", 1, 1),
        (2, "B", 2, None),
        (3, "B", 2, None),
        (4, "C", 2, 3),
        (5, "A", 1, None),
    ]
    quality_checks(spark, output, fail=True)


def test_header_only_file_creates_empty_tables(spark, tmp_path, output):
    report = load_star_files(
        spark, write_files(tmp_path / "csv", a=["name,genre"]), output
    )
    assert report.n_records == 0
    assert collect_star_rows(open_star(spark, output)) == {
        table.name: [] for table in MOVIE_STAR.tables
    }


def test_retry_completes_load_after_fact_write_failure(spark, awkward, output):
    original_files = snapshot_files(awkward)
    original_tables = collect_star_rows(open_star(spark, awkward))
    records_df = to_movie_records(read_feed(spark, awkward))
    with failing_writes("fact_movies"):
        open_warehouse(spark, awkward, output).append(records_df, LoadId("feed"))

    after_failure = collect_star_rows(open_star(spark, output))
    assert after_failure["fact_movies"] == original_tables["fact_movies"]
    assert len(after_failure["dim_person"]) > len(original_tables["dim_person"])

    for _ in range(2):
        open_warehouse(spark, awkward, output).append(records_df, LoadId("feed"))
    after_retry = collect_star_rows(open_star(spark, output))
    assert (
        len(after_retry["fact_movies"])
        == len(original_tables["fact_movies"]) + records_df.count()
    )
    assert all(
        after_retry[table][: len(old_rows)] == old_rows
        for table, old_rows in original_tables.items()
    )
    assert all(
        after_retry[table.name] == after_failure[table.name]
        for table in MOVIE_STAR.dimensions
    )
    assert snapshot_files(awkward) == original_files


@pytest.mark.parametrize("method", ["append_new", "upsert"])
def test_merge_is_idempotent(spark, awkward, output, method):
    records_df = to_movie_records(read_feed(spark, awkward))

    def merge():
        return getattr(open_warehouse(spark, awkward, output), method)(
            records_df, NATURAL_KEY
        )

    assert merge().n_inserted > 0
    merged_tables = collect_star_rows(open_star(spark, output))
    replay_report = merge()
    assert (replay_report.n_records, replay_report.n_inserted) == (
        records_df.count(),
        0,
    )
    assert collect_star_rows(open_star(spark, output)) == merged_tables


def test_repeated_dimension_upsert_preserves_surrogate_keys(spark, small, output):
    members = rows(dimension_upsert(spark, small, f"{output}/names").drop("stored_id"))
    assert (
        rows(dimension_upsert(spark, small, f"{output}/names").drop("member_id"))
        == members
    )
    dates_df = date_dimension_upsert(spark, small, f"{output}/dates")
    rerun_df = date_dimension_upsert(spark, small, f"{output}/dates")
    assert rows(rerun_df) == rows(dates_df.withColumn("is_new", F.lit(False)))


def test_job_requires_exactly_its_own_input_tables(spark, tmp_path, output):
    write_table(
        tmp_path / "movie_feed.parquet",
        FEED,
        build_feed_records({"release_date": "TBA"}),
    )
    write_table(tmp_path / "dim_date.parquet", DIM_DATE, [{"date_id": -5}])
    dates_df = date_dimension_upsert(spark, tmp_path).select(
        "date_id", "release_label", "is_new"
    )
    assert rows(dates_df) == [(-5, None, False), (-4, "TBA", True)]
    with pytest.raises(FileNotFoundError, match="dim_genre"):
        dimension_upsert(spark, tmp_path, output)


def test_pipeline_resumes_without_loading_duplicates(spark, tmp_path, output):
    special_char_title = '#"A\r\0\\"'
    lines = [line.replace("Suffix", special_char_title) for line in RAW_FILE]
    raw_dir = write_files(tmp_path / "raw", movies=lines)
    with pytest.raises(LookupError, match="not been cleaned"):
        Delivery(spark, raw_dir, output).load_star()
    with failing_writes("movies"):
        run_top_grossing_pipeline(spark, raw_dir, output, flat=True)

    top_movies_df = run_top_grossing_pipeline(spark, raw_dir, output, flat=True)
    assert rows(
        top_movies_df.select("place", "movie_name", "director", "release_year", "gross")
    ) == [
        (1, "Plain", "Dir A", 1990, 900),
        (2, special_char_title, "Dir D", 1993, 50),
        (3, "Yearly", "not mentioned", None, 0),
    ]
    store = TableStore(spark, output)
    assert store.read("fact_movies").count() == store.read("movies").count() == 4
    assert Delivery(spark, raw_dir, output).cleaned.read("rejected_lines").count() == 1


@pytest.mark.parametrize("job", [build_star_schema, star_append_load])
def test_insert_only_load_materializes_batch_twice(spark, small, job):
    with recording_writes(lambda df: df.columns) as writes:
        job(spark, small)
    assert sum("gross" in columns for columns in writes) == 2
