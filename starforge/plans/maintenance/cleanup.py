"""Cleanup of the orphan foreign keys and unused dimension rows that integrity checks report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.movies import FACT_MOVIES, LINKS, MOVIE_STAR
from starforge.operators.dimensions import (
    find_orphan_keys,
    unpivot_foreign_keys,
    count_member_references,
)
from starforge.plans.inputs import open_warehouse
from starforge.scratch import materialize


def clear_dangling_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set orphan foreign keys to null and return the cleared keys.

    Reports treat orphan and null keys the same, so this makes the foreign key checks pass without
    changing any report. The keys are logged to ``cleared_keys`` in case the missing dimension rows
    arrive later.
    """
    warehouse = open_warehouse(spark, data_dir, output)
    star = warehouse.star
    orphan_keys = materialize(find_orphan_keys(star))
    cleared_keys = materialize(
        star.facts.select("movie_id", unpivot_foreign_keys(LINKS))
        .join(orphan_keys, ["column_name", "member_id"], "left_semi")
        .select("movie_id", "column_name", "member_id")
    )
    cleared_by_fact = cleared_keys.groupBy("movie_id").agg(
        F.collect_list("column_name").alias("cleared")
    )
    key_updates = {
        link.key: F.when(F.array_contains("cleared", link.key), None).otherwise(
            F.col(link.key)
        )
        for link in LINKS
    }
    facts = star.facts.join(cleared_by_fact, "movie_id", "left").withColumns(
        key_updates
    )
    warehouse.revise({FACT_MOVIES: facts}, logs={"cleared_keys": cleared_keys})
    return cleared_keys


def prune_unused_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete unreferenced dimension rows and return each table's row count before and after."""
    warehouse = open_warehouse(spark, data_dir, output)
    star = warehouse.star
    sizes_before = warehouse.table_sizes()
    members = count_member_references(star, MOVIE_STAR.dimensions)
    unused = materialize(members.where(F.col("n_references") == 0))
    pruned_dimensions = {}
    for table in MOVIE_STAR.dimensions:
        is_unused = (F.col("table_name") == table.name) & (
            F.col("member_id") == F.col(table.key)
        )
        pruned_dimensions[table] = star[table].join(unused, is_unused, "left_anti")
    warehouse.revise(pruned_dimensions)
    return sizes_before.select("table_name", F.col("n_rows").alias("n_before")).join(
        warehouse.table_sizes().select("table_name", F.col("n_rows").alias("n_after")),
        "table_name",
    )
