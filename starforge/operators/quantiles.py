"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.columns import stack_rows
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import sort_within_groups
from starforge.scratch import materialize

# Buckets per unit of asinh(value). No double exceeds 711 units, which bounds the histogram size.
_RESOLUTION = 256


def compute_order_statistics(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with the value of ``value_col`` at each named rank.

    Values must be finite. Ranks are 1-based, ascending and computed from the group size. A
    histogram locates the narrow bucket containing each rank, so only those buckets are sorted.
    Spark's exact ``percentile`` would instead collect all of a group's values in one task.
    """
    bucket = F.floor(F.asinh(value_col) * _RESOLUTION).alias("bucket")
    values = frame.select(*keys, value_col, bucket).where(F.isnotnull(value_col))

    group_window = Window.partitionBy(*keys)
    histogram = (
        values.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "n_below", F.sum("n").over(group_window.orderBy("bucket")) - F.col("n")
        )
        .withColumn("n_group", F.sum("n").over(group_window))
    )
    bucket_ranks = [
        (name, rank_fn(F.col("n_group")) - F.col("n_below"))
        for name, rank_fn in ranks.items()
    ]
    targets = histogram.select(
        *keys, "bucket", "n", stack_rows(["statistic", "rank"], bucket_ranks)
    )
    targets = materialize(targets.where(F.col("rank").between(1, F.col("n"))).drop("n"))

    candidates = (
        null_safe_join(values, targets, [*keys, "bucket"], "inner")
        .groupBy(*keys, "statistic", "rank", value_col)
        .agg(F.count("*").alias("n"))
    )
    cumulative = sort_within_groups(candidates, [*keys, "statistic"], [value_col]).scan(
        {"up_to": F.col("n")}
    )
    agg_exprs = [
        F.max(F.when(F.col("statistic") == name, F.col(value_col))).alias(name)
        for name in ranks
    ]
    return (
        cumulative.rows.where(
            F.col("rank").between(F.col("up_to") - F.col("n") + 1, F.col("up_to"))
        )
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
