"""Check physical plans for scalability: scans, shuffles, pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from starforge.jobs import JOBS
from starforge.movies import FACT_MOVIES
from starforge.operators.joins import null_safe_join
from starforge.plans.inputs import open_warehouse
from tests.support import (
    build_fact_rows,
    build_feed_records,
    recording_writes,
    session_settings,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["raw_line_rejects", "budget_vs_gross"],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small, name):
    assert not re.search("Exchange|Python", plan(JOBS[name](spark, small)))


@pytest.mark.parametrize(
    "name",
    [
        "approx_measure_quantiles",
        "budget_gross_fit",
        "company_performance",
        "dashboard_cube",
        "genre_average_score",
        "genre_score_trend",
        "person_trends",
        "top_grossing_by_period",
        "unused_members",
    ],
)
def test_reports_scan_fact_table_once_without_forcing_broadcast(spark, small, name):
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        plan_text = plan(JOBS[name](spark, small))
    assert plan_text.count("fact_movies.parquet") == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        plan_text = plan(JOBS["budget_gross_fit"](spark, small))
    assert "GreaterThan(budget,0), GreaterThan(gross,0)" in plan_text
    assert "ReadSchema: struct<genre_id:bigint,budget:bigint,gross:bigint>" in plan_text


@pytest.mark.parametrize("name", ["top_grossing_by_period", "preview_raw_files"])
def test_window_group_limit_is_applied_before_shuffle(spark, small, name):
    assert re.search("WindowGroupLimit .*Partial", plan(JOBS[name](spark, small)))


def test_skew_join_optimization_applies_when_other_side_is_aggregated(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    facts_df = spark.range(60_000, numPartitions=12).select(
        key, F.sha1(F.hex("id")).alias("text")
    )
    key_counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined_df = null_safe_join(facts_df, key_counts_df, ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan(joined_df)


def final_plan(frame):
    frame.collect()
    return plan(frame).partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_placeholder(spark, tmp_path_factory):
    """A feed and a multi-file star schema where a third of the facts share a placeholder title."""
    base_dir = tmp_path_factory.mktemp("hot")
    titles = [f"Movie {n}" if n % 3 else "Untitled Project" for n in range(30_000)]
    facts = build_fact_rows(
        *[{"movie_name": title, "director_id": 1} for title in titles]
    )
    feed = build_feed_records(
        *[{"movie_name": title, "director": "Ann"} for title in set(titles)]
    )
    data_dir = write_tables(
        base_dir, fact_movies=facts, movie_feed=feed, dim_person=[(1, "Ann")]
    )
    warehouse = open_warehouse(spark, data_dir, str(base_dir / "star"))
    warehouse.revise({FACT_MOVIES: warehouse.star.facts.repartition(8)})
    warehouse.store.commit(
        replace={"movie_feed": spark.read.parquet(f"{data_dir}/movie_feed.parquet")}
    )
    return warehouse.store.location


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("incremental_upsert", "movie_name"),
        ("fact_compaction", "movie_name"),
        ("duplicate_movie_clusters", "title"),
    ],
)
def test_skew_join_optimization_applies_to_placeholder_title(
    spark, hot_placeholder, name, key
):
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        with recording_writes(final_plan) as plans:
            JOBS[name](spark, hot_placeholder)
    joins = re.findall(rf"Join\S* \[coalesce\({key}#.*", "".join(plans))
    assert joins and [join for join in joins if "skew=true" not in join] == []


def test_quality_checks_avoid_shuffling_fact_rows_per_failed_column(spark, awkward):
    with session_settings(spark, NO_BROADCAST_CONF), recording_writes(plan) as plans:
        JOBS["quality_checks"](spark, awkward)
    generators = re.findall(r"Generate stack.*", "".join(plans))
    assert (
        sum("genre_id#" in line for line in generators) == 2
    ), "to count, and to find the rows"
    assert not any(re.search(r"\b(row|movie_name|gross)#", line) for line in generators)
