"""Standalone load steps: dimension upserts and surrogate key lookups."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import fold_name
from starforge.movies import (
    DATE,
    DIM_DATE,
    FACT_MOVIES,
    LINKS,
    MOVIE_STAR,
    NAME_DIMENSIONS,
    NAME_LINKS,
)
from starforge.operators.dimensions import (
    get_distinct_members,
    lookup_member_ids,
    lookup_keys,
    read_dimension_members,
)
from starforge.plans.inputs import (
    to_movie_records,
    open_star,
    open_warehouse,
    read_feed,
)
from starforge.scratch import materialize


def new_member_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names the feed would add, each with any existing name it may duplicate.

    ``similar_id`` is the lowest key among members that differ only in case, spacing or accents.
    Correcting these names before the load is much cheaper than merging members afterwards.
    """
    existing_df = read_dimension_members(open_star(spark, data_dir), NAME_DIMENSIONS)
    incoming_df = get_distinct_members(
        to_movie_records(read_feed(spark, data_dir)), NAME_LINKS, "row_id"
    )
    match_key = fold_name("member_name").alias("folded")
    similar_df = existing_df.groupBy("table_name", match_key).agg(
        F.min("member_id").alias("similar_id"),
        F.min_by("member_name", "member_id").alias("similar_name"),
    )
    return (
        lookup_member_ids(incoming_df, existing_df)
        .where(F.isnull("member_id"))
        .select(
            "table_name",
            "member_name",
            F.col("first_seen").alias("first_row_id"),
            match_key,
        )
        .join(similar_df, ["table_name", "folded"], "left")
        .drop("folded")
    )


def dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the feed's new names into copies of the five name dimensions and return all members.

    ``stored_id`` is a member's key before the load, or null for a new member.
    """
    warehouse = open_warehouse(spark, data_dir, output, needed=NAME_DIMENSIONS)
    existing_df = read_dimension_members(warehouse.star, NAME_DIMENSIONS)
    warehouse.add_members(to_movie_records(read_feed(spark, data_dir)), NAME_LINKS)
    # New keys exceed all existing keys, so each table's previous maximum identifies new members.
    max_keys_df = existing_df.groupBy("table_name").agg(
        F.max("member_id").alias("last_stored")
    )
    stored_id = F.when(F.col("member_id") <= F.col("last_stored"), F.col("member_id"))
    return (
        read_dimension_members(warehouse.star, NAME_DIMENSIONS)
        .join(F.broadcast(max_keys_df), "table_name", "left")
        .select("table_name", "member_name", stored_id.alias("stored_id"), "member_id")
    )


def date_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the feed's new release labels into a copy of the date dimension and return it.

    Keys are assigned in order of first appearance. Labels that are not valid dates still get a row.
    """
    warehouse = open_warehouse(spark, data_dir, output, needed=[DIM_DATE])
    max_existing_key = warehouse.star[DIM_DATE].agg(F.max("date_id")).scalar()
    warehouse.add_members(to_movie_records(read_feed(spark, data_dir)), [DATE])
    is_new = F.coalesce(F.col("date_id") > max_existing_key, F.lit(True))
    return warehouse.star[DIM_DATE].withColumn("is_new", is_new)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the feed using only existing members, and count lookup misses.

    No members are added and no rows are dropped: an unmatched value gets a null key and is counted
    in ``n_misses``. A label stored under multiple keys resolves to the highest.
    """
    records_df = materialize(to_movie_records(read_feed(spark, data_dir)))
    existing_df = read_dimension_members(
        open_star(spark, data_dir), MOVIE_STAR.dimensions
    )
    keys_df = materialize(
        lookup_member_ids(
            get_distinct_members(records_df, LINKS, "row_id"), existing_df
        )
    )
    # Count non-null values first to avoid carrying the value columns through the lookups.
    n_values = reduce(add, [F.isnotnull(link.value).cast("int") for link in LINKS])
    n_keys = reduce(add, [F.isnotnull(link.key).cast("int") for link in LINKS])
    return lookup_keys(
        records_df.withColumn("n_values", n_values), keys_df, LINKS
    ).select(
        "row_id",
        *FACT_MOVIES.columns[1:],
        (F.col("n_values") - n_keys).alias("n_misses"),
    )
