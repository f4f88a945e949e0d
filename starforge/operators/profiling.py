"""Data profiling for tables of string columns. Each function makes a single pass over its input."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import parse_decimal, parse_integer
from starforge.operators.columns import stack_rows


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` of each non-null value, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), column)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return each ``value`` whose share of its column's non-null values exceeds ``support``.

    False positives are possible, but none below ``support / 2``. ``n_estimate`` is the value's
    approximate count and ``n_values`` is the column's exact non-null count. Each task keeps one
    fixed-size sketch per column, so the raw values are never shuffled.
    """
    # At most 2 / support values reach support / 2. A sketch with ten times as many counters has an
    # error below support / 4, so a cutoff at 0.75 * support satisfies both guarantees.
    k = math.ceil(2 / support)
    top_k = F.call_function("approx_top_k", F.col("value"), F.lit(k), F.lit(10 * k))
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .where(F.isnotnull("value"))
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("n_values"))
        .select("column_name", F.inline("top").alias("value", "n_estimate"), "n_values")
        .where(F.col("n_estimate") >= 0.75 * support * F.col("n_values"))
    )


def count_per_column(
    df: DataFrame,
    columns: Sequence[str],
    predicates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Count the rows that satisfy each predicate, per ``column_name``."""
    counts = [
        (name, *[F.count_if(predicate(name)) for predicate in predicates.values()])
        for name in columns
    ]
    return df.agg(stack_rows(["column_name", *predicates], counts))


def infer_column_types(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each string column, per group."""
    unpivoted_df = df.select(*keys, *columns).unpivot(
        list(keys), None, "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy(*keys, "column_name").agg(
        F.count("value").alias("n_values"),
        F.count(parse_integer("value")).alias("n_integer"),
        F.count(parse_decimal("value")).alias("n_number"),
    )
    n_values = F.col("n_values")
    return counts_df.withColumn(
        "type_name",
        F.when(n_values == 0, "empty")
        .when(n_values == F.col("n_integer"), "bigint")
        .when(n_values == F.col("n_number"), "double")
        .otherwise("string"),
    )
