"""Fact deduplication: remove exact duplicates and cluster likely duplicates for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_nan
from starforge.movies import (
    DATE,
    DIM_DATE,
    DIM_PERSON,
    DIRECTOR,
    FACT_MOVIES,
    MEASURES,
    NATURAL_KEY,
    STAR,
)
from starforge.operators.columns import stack_rows
from starforge.operators.graph import connected_components
from starforge.operators.joins import null_safe_join
from starforge.operators.ranking import map_duplicates_to_survivors
from starforge.plans.inputs import open_star, open_warehouse, read_known_members
from starforge.scratch import materialize, scratch_scope

_MATCH_COLUMNS = (DIRECTOR.key, STAR.key, "day")


def fact_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate facts by natural key and return the latest per movie with its copy count.

    The ``removed_facts`` table, written alongside the star schema, maps each removed ID to its
    surviving ID.
    """
    warehouse = open_warehouse(
        spark, data_dir, output, needed=[DIM_PERSON, DIM_DATE, FACT_MOVIES]
    )
    star = warehouse.star
    with scratch_scope(spark) as keep:
        fact_keys = star.join(star.facts, [DIRECTOR, DATE], "left").select(
            "movie_id", *NATURAL_KEY
        )
        duplicates = keep(
            map_duplicates_to_survivors(materialize(fact_keys), "movie_id", NATURAL_KEY)
        )
    deduplicated_facts = star.facts.join(duplicates, "movie_id", "left_anti")
    warehouse.revise(
        {FACT_MOVIES: deduplicated_facts}, logs={"removed_facts": duplicates}
    )

    duplicate_stats = duplicates.groupBy(F.col("survivor_id").alias("movie_id")).agg(
        F.min("movie_id").alias("first_removed"), F.count("*").alias("n_removed")
    )
    return (
        warehouse.star.facts.join(duplicate_stats, "movie_id", "left")
        .withColumn("score", null_if_nan("score"))
        .select(
            "movie_id",
            "movie_name",
            F.coalesce("first_removed", "movie_id").alias("first_movie_id"),
            F.coalesce(F.col("n_removed") + 1, F.lit(1)).alias("n_copies"),
            *MEASURES,
        )
    )


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facts that share a case-insensitive title and a director, star or release date.

    This finds duplicates that compaction misses because their labels or credits differ. Nulls and
    the unknown person never match. Each cluster is identified by its lowest movie ID, and
    unmatched facts are excluded.
    """
    star = open_star(spark, data_dir)
    titled_facts = star.facts.withColumn("title", F.lower("movie_name")).where(
        F.isnotnull("title")
    )
    # Most titles are unique, so filter their facts out early.
    duplicate_titles = titled_facts.groupBy("title").count().where(F.col("count") > 1)
    candidates = materialize(
        star.join(
            null_safe_join(titled_facts, duplicate_titles, ["title"], "left_semi"),
            [DATE],
            "left",
        )
        .withColumn("day", F.unix_date("full_date").cast("long"))
        .select("movie_id", "title", *_MATCH_COLUMNS)
    )
    unpivot_expr = stack_rows(
        ["clue", "value"], [(name, F.col(name)) for name in _MATCH_COLUMNS]
    )
    match_values = candidates.select("movie_id", "title", unpivot_expr).where(
        F.isnotnull("value")
    )

    match_keys = ["title", "clue", "value"]
    groups = (
        match_values.groupBy(*match_keys)
        .agg(F.min("movie_id").alias("first_id"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .join(
            read_known_members(star, DIM_PERSON),
            F.col("value") == F.col("person_id"),
            "left",
        )
        .where((F.col("clue") == "day") | F.isnotnull("person_id"))
    )
    # Link each fact to its group's lowest ID to connect the group without generating all pairs.
    edges = null_safe_join(match_values, groups, match_keys, "inner").select(
        "movie_id", "first_id"
    )
    return connected_components(edges).toDF("movie_id", "cluster_id", "cluster_size")
