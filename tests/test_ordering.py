"""Distributed row numbering, scans and ranking match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.ordering import (
    with_row_numbers,
    sort_within_groups,
    build_row_number_column,
)
from starforge.operators.quantiles import compute_order_statistics
from starforge.operators.ranking import (
    keep_first,
    keep_last,
    map_duplicates_to_survivors,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Half the rows are in one group, a quarter have a null key, and many values are tied."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 37).cast("string")
    )
    return spark.range(4000).select(
        F.xxhash64("id").alias("id"),
        group.alias("group"),
        (row_id * row_id % 101).alias("value"),
    )


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_row_numbers_do_not_depend_on_partitioning(skewed, n_partitions):
    order_by = [F.desc("value"), "id"]
    numbered_df = with_row_numbers(
        skewed.repartition(n_partitions), "key", order_by, start=2**40
    )
    expected_df = skewed.withColumn(
        "key", F.row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    )
    assert rows(numbered_df) == rows(expected_df)


def test_row_numbering_handles_empty_input(skewed):
    assert rows(with_row_numbers(skewed.where("value < 0"), "key", ["id"])) == []


def test_skewed_group_is_split_across_ranges(skewed):
    range_sizes_df = (
        sort_within_groups(skewed, ["group"], ["value", "id"])
        .ranged.groupBy("_range")
        .count()
    )
    assert max(size for _, size in rows(range_sizes_df)) < 1000


@pytest.mark.parametrize("kept", ["true", "value = 0 or value > 96"])
def test_scan_matches_window_functions_across_range_boundaries(skewed, kept):
    value, key = F.col("value"), F.col("id")
    scanned = (
        sort_within_groups(skewed, ["group"], ["value", "id"])
        .where(F.expr(kept))
        .scan(
            totals={"total": value}, previous={"before": key}, following={"after": key}
        )
    )
    window = Window.partitionBy("group").orderBy("value", "id")
    expected_df = skewed.where(kept).select(
        "*",
        F.sum(value).over(window),
        F.lag(key).over(window),
        F.lead(key).over(window),
    )
    assert rows(scanned.rows) == rows(expected_df)


@pytest.mark.parametrize("spread", [1e-9, 1.0, -1e12])
def test_order_statistics_are_exact_regardless_of_value_spread(skewed, spread):
    values_df = skewed.select("group", (1 + F.col("value") * spread).alias("value"))
    ranks = {
        "first": lambda n: F.lit(1),
        "middle": lambda n: F.ceil(n / 2),
        "last": lambda n: n,
    }
    values_by_group = {}
    for group, value in rows(values_df):
        values_by_group.setdefault(group, []).append(value)
    expected = [
        (group, v[0], v[(len(v) - 1) // 2], v[-1])
        for group, v in values_by_group.items()
    ]
    assert (
        rows(compute_order_statistics(values_df, ["group"], "value", ranks)) == expected
    )


def test_deduplication_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 2, "b"), (None, 1, None), ("x", 3, "c"), (None, 4, "d")],
        ["key", "id", "note"],
    )
    assert rows(keep_first(df, ["key"], "id")) == [(None, 1, None), ("x", 3, "c")]
    last_df = keep_last(df, ["key"], "id", F.count("*").alias("n"))
    assert rows(last_df) == [(None, 4, "d", 3), ("x", 3, "c", 1)]
    assert rows(map_duplicates_to_survivors(df, "id", ["key"])) == [(1, 4), (2, 4)]


def test_row_number_column_balances_partitions_despite_sort_key_gaps(spark):
    sort_key = F.when(F.col("id") < 150_000, F.col("id") - 2**40).otherwise(
        F.col("id") * F.col("id")
    )
    df = spark.range(200_000).withColumn("order", sort_key)
    numbered_df = df.withColumn(
        "number", build_row_number_column(df, 200_000, "order", start=2**33)
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("number") != F.col("id") + 2**33)
    )
    assert all(
        n_rows < 150_000 and not n_mismatches
        for _, n_rows, n_mismatches in rows(partition_stats_df)
    )
