"""Idempotent incremental loads that match on the natural key: title, director and release label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_nan
from starforge.functions.text import join_true_condition_names
from starforge.movies import LINKS, MEASURES, MOVIE_STAR, NATURAL_KEY
from starforge.operators.ranking import keep_last
from starforge.plans.inputs import (
    read_feed_records,
    to_movie_records,
    open_star,
    open_warehouse,
    read_feed,
)
from starforge.scratch import materialize


def incremental_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    use_aliases: bool = False,
) -> DataFrame:
    """Append only the feed's new movies to a copy of the star schema, and return the new facts.

    The feed is deduplicated to the first record per movie. Records for existing movies are ignored
    even if their measures differ, so reloading a feed adds nothing.
    """
    warehouse = open_warehouse(spark, data_dir, output)
    start_version = warehouse.store.version
    report = warehouse.append_new(
        read_feed_records(warehouse, data_dir, use_aliases), NATURAL_KEY
    )
    inserted_df = warehouse.star.flatten(warehouse.newest_facts(report.n_inserted))
    with_lineage_df = inserted_df.join(warehouse.changes(start_version), "movie_id")
    return with_lineage_df.select("movie_id", "row_id", *MOVIE_STAR.record_columns)


def incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    use_aliases: bool = False,
) -> DataFrame:
    """Upsert the feed into a copy of the star schema, and return all facts with their ``action``.

    The action is ``kept``, ``updated`` or ``inserted``. The last record per movie overwrites every
    value of the matching facts, even with nulls. Existing facts keep their IDs.
    """
    warehouse = open_warehouse(spark, data_dir, output)
    start_version = warehouse.store.version
    warehouse.upsert(read_feed_records(warehouse, data_dir, use_aliases), NATURAL_KEY)
    flat_df = warehouse.star.flatten()
    facts_df = flat_df.join(
        warehouse.changes(start_version), "movie_id", "left"
    ).withColumns(
        {"action": F.coalesce("action", F.lit("kept")), "score": null_if_nan("score")}
    )
    return facts_df.select("movie_id", "action", *MOVIE_STAR.record_columns)


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert: classify incoming movies as new, changed or unchanged.

    Each movie's last record is compared with its most recently loaded fact, and any differences are
    listed in ``changed_columns``.
    """
    star = open_star(spark, data_dir)
    records_df = to_movie_records(read_feed(spark, data_dir))
    incoming_df = materialize(keep_last(records_df, NATURAL_KEY, "row_id"))
    latest_matches_df = materialize(
        star.latest_matches(incoming_df, NATURAL_KEY, "row_id")
    )
    links = [link for link in LINKS if link.value not in NATURAL_KEY]
    compared_columns = {link.name: link.value for link in links} | {
        name: name for name in MEASURES
    }
    existing_df = (
        star.join(star.facts.join(latest_matches_df, "movie_id"), links, "left")
        .withColumn("score", null_if_nan("score"))
        .select(
            "row_id", "movie_id", F.struct(*compared_columns.values()).alias("stored")
        )
    )
    change_conditions = {
        name: F.isnotnull("movie_id")
        & ~F.col(column).eqNullSafe(F.col("stored")[column])
        for name, column in compared_columns.items()
    }
    status = (
        F.when(F.isnull("movie_id"), "new")
        .when(F.col("changed_columns") == "", "unchanged")
        .otherwise("changed")
    )
    return (
        incoming_df.join(existing_df, "row_id", "left")
        .withColumn("changed_columns", join_true_condition_names(change_conditions))
        .select("row_id", "movie_id", status.alias("status"), "changed_columns")
    )
