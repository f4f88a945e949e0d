"""Tests that large star schemas load and flatten without shuffling full fact rows per dimension."""

from unittest.mock import patch

import pytest

from starforge.jobs import JOBS
from starforge.operators.dimensions import MEMBER, lookup_member_ids
from starforge.operators.joins import join_lookup_tables
from starforge.operators.key_sets import (
    count_distinct_keys,
    semi_join_on_key,
    anti_join_on_key,
)
from starforge.plans.inputs import open_warehouse
from tests.support import (
    GROWING_LINKS,
    assert_same_rows,
    rows,
    run_with_large_table_plan,
    session_settings,
    shuffles,
    sql,
    write_tables,
)


def assert_correct_with_narrow_shuffles(spark, data_dir, job_name):
    result, shuffle_keys = run_with_large_table_plan(spark, JOBS[job_name], data_dir)
    assert_same_rows(result, sql(data_dir, "{{" + job_name + "}}"))
    assert not GROWING_LINKS & set(shuffle_keys)
    return shuffle_keys


@pytest.mark.parametrize("most_words", [0, 100])
def test_key_set_joins_match_native_semi_and_anti_joins(spark, most_words):
    keys = [None, -(2**63), -65, -64, -1, 0, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]
    all_keys_df, subset_df = (
        spark.createDataFrame(zip(values), "id long") for values in (keys, keys[::2])
    )
    with patch("starforge.operators.key_sets._MAX_BROADCAST_WORDS", most_words):
        assert rows(semi_join_on_key(all_keys_df, subset_df, "id")) == rows(
            all_keys_df.join(subset_df, "id", "left_semi")
        )
        assert rows(anti_join_on_key(all_keys_df, subset_df, "id")) == rows(
            all_keys_df.join(subset_df, "id", "left_anti")
        )
    assert count_distinct_keys(all_keys_df, "id") == 12


@pytest.mark.parametrize("ids", [(1, 2, 3), (1, 1, 3), (None, 2, 3)])
def test_join_lookup_tables_matches_chained_joins_with_duplicate_or_null_ids(
    spark, ids
):
    input_df = spark.createDataFrame(
        zip(ids, (1, 2, None), (2, 9, 1)), "id long, a long, b long"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (2, "y"), (2, "z"), (None, "n")], "k long, v string"
    )
    lookups = {key: lookup_df.toDF(key, f"{key}_name") for key in "ab"}
    expected_df = input_df.join(lookups["a"], "a", "left").join(
        lookups["b"], "b", "left"
    )
    with patch("starforge.operators.joins._MIN_ROWS_TO_JOIN_APART", 0):
        assert rows(
            join_lookup_tables(input_df, "id", lookups)[expected_df.columns]
        ) == rows(expected_df)


def test_upsert_avoids_shuffling_fact_rows_by_dimension_key(spark, awkward):
    shuffle_keys = assert_correct_with_narrow_shuffles(
        spark, awkward, "incremental_upsert"
    )
    assert (
        shuffle_keys.count("movie_id") == 3
    ), "to compare, to flatten and to meet the log, not to rewrite"


def test_append_avoids_shuffling_fact_rows_by_dimension_key(spark, awkward):
    assert_correct_with_narrow_shuffles(spark, awkward, "star_append_load")


def test_dedup_drops_existing_movies_without_shuffling_records(spark, awkward):
    shuffle_keys = assert_correct_with_narrow_shuffles(
        spark, awkward, "incremental_dedup"
    )
    assert (
        shuffle_keys.count("row_id") == 1
    ), "only to look up the keys of the new movies"


def test_streaming_load_avoids_shuffling_fact_rows_by_dimension_key(spark, awkward):
    result, shuffle_keys = run_with_large_table_plan(
        spark, JOBS["stream_star_load"], awkward
    )
    assert_same_rows(
        result.drop_columns("movie_id"), sql(awkward, "{{streamed_facts}}")
    )
    assert not GROWING_LINKS & set(shuffle_keys)


def test_key_lookup_avoids_shuffling_full_records_by_dimension_key(spark, awkward):
    assert_correct_with_narrow_shuffles(spark, awkward, "build_fact")


def test_table_sizes_are_exact_without_shuffling_every_key(spark, tmp_path, output):
    facts = [{"movie_id": key} for key in (None, -(2**63), -1, 1, 1, 63, 64, 2**63 - 1)]
    data_dir = write_tables(tmp_path / "star", fact_movies=facts)
    sizes_df = open_warehouse(spark, data_dir, output).table_sizes()
    assert rows(sizes_df)[-2:] == [("dim_rating", 0, 0), ("fact_movies", 8, 6)]
    assert "movie_id" not in dict(shuffles(sizes_df))


def test_member_id_lookup_shuffles_each_side_once_for_large_batch(spark):
    incoming_df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2)], [*MEMBER, "first_seen"]
    )
    members = [("a", "x", 7), ("a", "x", 9), ("b", "y", 3)]
    existing_df = spark.createDataFrame(members, [*MEMBER, "member_id"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch("starforge.operators.dimensions._MAX_SMALL_DELIVERY", 1):
            result_df = lookup_member_ids(incoming_df, existing_df)
        assert len(shuffles(result_df)) == 2
    assert (
        rows(result_df)
        == rows(lookup_member_ids(incoming_df, existing_df))
        == [("a", "x", 1, 9), ("a", "y", 2, None)]
    )


def test_append_assigns_fact_ids_without_extra_shuffle(spark, awkward):
    shuffle_keys = assert_correct_with_narrow_shuffles(
        spark, awkward, "star_append_load"
    )
    # Joins to the small lookup dimensions only shuffle because this test disables broadcast joins.
    other_keys = [
        key
        for key in shuffle_keys
        if not key.startswith(("genre", "rating", "country"))
    ]
    assert sorted(other_keys) == [
        "movie_id",
        "row_id",
    ], "to flatten, and to look up the keys"
