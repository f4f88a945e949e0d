"""Dimension member extraction, surrogate key assignment and key lookup.

Members of all dimensions share one DataFrame, distinguished by ``table_name``. A batch is therefore
scanned and shuffled once, regardless of how many dimensions and roles it populates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.model import Dimension, DimensionLink
from starforge.operators.columns import stack_rows, union_all
from starforge.operators.joins import (
    join_lookup_tables,
    null_safe_join,
    with_reference_count,
)
from starforge.operators.ordering import with_row_numbers
from starforge.operators.star import Star
from starforge.scratch import materialize_counted, materialize_with_metrics

MEMBER = ["table_name", "member_name"]
_MEMBER_KEY = ["table_name", "member_id"]

# Roughly the number of member names that fit in Spark's default 10 MB broadcast threshold.
_MAX_SMALL_DELIVERY = 500_000


@dataclass(frozen=True)
class KeyedMembers:
    """A batch's members with their ``member_id``, and member counts per dimension."""

    all: DataFrame
    new: DataFrame
    n_delivered: Mapping[str, int]
    n_new: Mapping[str, int]


def unpivot_member_values(links: Iterable[DimensionLink]) -> Column:
    """Return a generator column that emits ``table_name`` and ``member_name`` for each link."""
    return stack_rows(
        MEMBER, [(link.dimension.name, F.col(link.value)) for link in links]
    )


def get_distinct_members(
    df: DataFrame, links: Iterable[DimensionLink], order_by: str
) -> DataFrame:
    """Return each dimension's distinct non-null values, with the minimum ``order_by`` as ``first_seen``.

    Values are deduplicated across the roles of a role-playing dimension.
    """
    return (
        df.select(order_by, unpivot_member_values(links))
        .where(F.col("member_name").isNotNull())
        .groupBy(*MEMBER)
        .agg(F.min(order_by).alias("first_seen"))
    )


def read_dimension_members(star: Star, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return all rows of the dimensions as ``table_name``, ``member_id`` and ``member_name``."""
    return union_all(
        star[dimension].select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.key).alias("member_id"),
            F.col(dimension.member).alias("member_name"),
        )
        for dimension in dimensions
    )


def unpivot_foreign_keys(links: Iterable[DimensionLink]) -> Column:
    """Return a generator column that emits ``column_name``, ``table_name`` and ``member_id`` per link."""
    foreign_keys = [(link.key, link.dimension.name, F.col(link.key)) for link in links]
    return stack_rows(["column_name", *_MEMBER_KEY], foreign_keys)


def count_member_references(star: Star, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return :func:`read_dimension_members` with ``n_references`` from facts, across all roles."""
    links = [link for link in star.spec.links if link.dimension in dimensions]
    references_df = star.facts.select(unpivot_foreign_keys(links))
    return with_reference_count(
        read_dimension_members(star, dimensions),
        references_df,
        _MEMBER_KEY,
        "n_references",
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Return each ``member_id`` with no dimension row, per ``column_name``, with its ``n_facts``."""
    members_df = read_dimension_members(star, star.spec.dimensions).withColumn(
        "is_stored", F.lit(True)
    )
    return (
        star.facts.select(unpivot_foreign_keys(star.spec.links))
        .where(F.isnotnull("member_id"))
        .groupBy("column_name", *_MEMBER_KEY)
        .agg(F.count("*").alias("n_facts"))
        .join(members_df, _MEMBER_KEY, "left")
        .where(F.isnull("is_stored"))
        .select("column_name", "member_id", "n_facts")
    )


def lookup_member_ids(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add each incoming member's highest existing ``member_id``, or null for a new member."""
    incoming_df, n_incoming = materialize_counted(incoming_df)
    max_id = F.max("member_id").alias("member_id")
    if n_incoming > _MAX_SMALL_DELIVERY:
        return incoming_df.join(
            existing_df.groupBy(*MEMBER).agg(max_id), MEMBER, "left"
        )
    # Spark broadcasts a small batch once its size is known, so large dimensions are not shuffled.
    matched_df = existing_df.join(incoming_df, MEMBER)
    return (
        matched_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*incoming_df.columns)
        .agg(max_id)
    )


def assign_surrogate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, max_keys: Mapping[str, int]
) -> KeyedMembers:
    """Assign surrogate keys to the output of :func:`get_distinct_members`.

    Existing members keep their keys. New members get consecutive keys after their dimension's
    entry in ``max_keys``, in order of first appearance.
    """
    is_new = F.isnull("member_id")

    def count_per_table(condition: Column) -> Column:
        predicates = {
            table: condition & (F.col("table_name") == table) for table in max_keys
        }
        return F.struct(
            *[
                F.count_if(predicate).alias(table)
                for table, predicate in predicates.items()
            ]
        )

    resolved_df, counts = materialize_with_metrics(
        lookup_member_ids(incoming_df, existing_df),
        all=count_per_table(F.lit(True)),
        new=count_per_table(is_new),
    )
    n_delivered = counts["all"].asDict()
    n_new = counts["new"].asDict()

    # Number new members across all dimensions at once, then offset into each dimension's key range.
    offset_entries, total_new = [], 0
    for table in sorted(max_keys):
        offset_entries += [
            F.lit(table),
            F.lit(max_keys[table] - total_new).cast("long"),
        ]
        total_new += n_new[table]
    new_df = resolved_df.where(is_new)
    if total_new:
        new_df = with_row_numbers(
            new_df, "member_id", ["table_name", "first_seen", "member_name"]
        )
        key_offset = F.create_map(*offset_entries)[F.col("table_name")]
        new_df = new_df.withColumn("member_id", F.col("member_id") + key_offset)
    return KeyedMembers(
        resolved_df.where(~is_new).unionByName(new_df), new_df, n_delivered, n_new
    )


def build_dimension_rows(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table's rows from its keyed members."""
    lookup_df = _build_dimension_lookup(
        members_df, dimension, dimension.key, dimension.member
    )
    return (dimension.describe(lookup_df) if dimension.describe else lookup_df).select(
        *dimension.columns
    )


def lookup_keys(
    df: DataFrame,
    members_df: DataFrame,
    links: Sequence[DimensionLink],
    row_id: str = "row_id",
    numbers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each link's surrogate key to materialized records; null or unknown values get a null key.

    For ``numbers``, see :func:`join_lookup_tables`.
    """
    links = links[::-1]
    lookups = {
        link: _build_dimension_lookup(members_df, link.dimension, link.key, link.value)
        for link in links
    }
    unbounded_lookups = {
        link.value: lookups[link] for link in links if not link.dimension.code_list
    }
    keyed_df = join_lookup_tables(df, row_id, unbounded_lookups, numbers)
    # Join the code lists last, by which point Spark knows they are small enough to broadcast.
    for link in links:
        if link.dimension.code_list:
            keyed_df = null_safe_join(keyed_df, lookups[link], [link.value])
    return keyed_df.select(*df.columns, *[link.key for link in links], *(numbers or ()))


def _build_dimension_lookup(
    members_df: DataFrame, dimension: Dimension, key_column: str, value_column: str
) -> DataFrame:
    return members_df.where(F.col("table_name") == dimension.name).select(
        F.col("member_id").alias(key_column), F.col("member_name").alias(value_column)
    )
