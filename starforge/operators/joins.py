"""Skew-tolerant joins against aggregated data.

No join in this library forces a broadcast of an unbounded table. Spark broadcasts a side when its
size is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it shuffles both sides, and
adaptive query execution (AQE) splits skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.key_sets import count_distinct_keys

# Below this row count, the overhead of extra stages outweighs the shuffle savings.
_MIN_ROWS_TO_JOIN_APART = 100_000
# A task sorts its rows and all their lookup results at once; many more would spill to disk.
_MAX_ROWS_PER_TASK = 500_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``keys`` using null-safe equality.

    Also use this for non-null keys when ``right_df`` comes directly from a ``groupBy`` on them.
    A plain join would reuse the aggregation's partitioning, and AQE splits skewed partitions only
    when each side has its own shuffle. Null-safe keys force that shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup_tables(
    df: DataFrame,
    row_id: str,
    lookups: Mapping[str, DataFrame],
    numbers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join each lookup table on its key in ``lookups``, shuffling full rows only once.

    Chained joins would shuffle increasingly wide rows for every table. Instead, each table is
    joined to just the integer ``row_id`` and its join key, and the results are joined back on
    ``row_id``. ``df`` is read once per table, so it should be materialized. Small inputs, or those
    with duplicate or null ids, fall back to chained joins with the same result.

    ``numbers`` are extra columns that depend only on ``row_id`` but need their own shuffle, such as
    row numbers. They are also computed separately and joined back.
    """
    n_rows = df.count() if len(lookups) > 1 else 0
    join_separately = (
        n_rows >= _MIN_ROWS_TO_JOIN_APART and count_distinct_keys(df, row_id) == n_rows
    )
    joined_df = _repartition_for_join(df, row_id, n_rows) if join_separately else df
    for join_key, lookup_df in lookups.items():
        if join_separately:
            keys_df = df.select(row_id, join_key).where(F.isnotnull(join_key))
            joined_df = joined_df.join(
                keys_df.join(lookup_df, join_key, "left").drop(join_key), row_id, "left"
            )
        else:
            joined_df = joined_df.join(lookup_df, join_key, "left")
    if numbers and join_separately:
        return joined_df.join(df.select(row_id).withColumns(numbers), row_id, "left")
    return joined_df.withColumns(numbers or {})


def remap_keys(
    df: DataFrame, columns: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Replace keys in ``columns`` using an (old key, new key) mapping; unmapped keys are unchanged."""
    for column in columns:
        joined_df = null_safe_join(df, mapping_df.toDF(column, "_new_key"), [column])
        df = joined_df.withColumn(column, F.coalesce("_new_key", column)).drop(
            "_new_key"
        )
    return df


def with_reference_count(
    members_df: DataFrame,
    references_df: DataFrame,
    keys: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add each member's count of rows in ``references_df`` that match on ``keys``, or zero if none."""
    counts_df = references_df.groupBy(*keys).agg(F.count("*").alias(output_column))
    return members_df.join(counts_df, list(keys), "left").fillna(0, [output_column])


def _repartition_for_join(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key`` if the session has too few shuffle partitions for ``n_rows``."""
    n_tasks = ceil(n_rows / _MAX_ROWS_PER_TASK)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_tasks, key) if n_tasks > n_partitions else df
