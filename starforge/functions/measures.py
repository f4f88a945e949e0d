"""Expressions for measures whose unknown values are stored as null, zero, a negative or NaN."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def is_known(measure: str) -> Column:
    """Check that a measure is finite and positive. Spark orders NaN above infinity."""
    return (F.col(measure) > 0) & (F.col(measure) < math.inf)


def all_known(*measures: str) -> Column:
    """Check that all the measures are finite and positive."""
    return reduce(and_, map(is_known, measures))


def null_if_unknown(measure: str) -> Column:
    """Replace unknown values with null so that aggregates ignore them."""
    return F.when(is_known(measure), F.col(measure))


def null_if_nan(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def null_unless_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def total(amount: Column | str) -> Column:
    """Return the exact sum, or zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def try_total(measure: str) -> Column:
    """Sum the known values as ``total_<measure>``, returning null on 64-bit overflow.

    With :func:`checked_total`, an overflow fails a job only if the affected group is in its output.
    """
    return F.try_sum(F.zeroifnull(null_if_unknown(measure))).alias(f"total_{measure}")


def checked_total(measure: str) -> Column:
    """Return the result of :func:`try_total`, raising an error if it overflowed."""
    total_col = f"total_{measure}"
    overflow_error = F.raise_error(
        f"[ARITHMETIC_OVERFLOW] {total_col} overflows 64 bits."
    )
    return F.coalesce(total_col, overflow_error).alias(total_col)


def partial_mean_aggs(measure: str) -> list[Column]:
    """Aggregate a measure's known values into ``<measure>_sum`` and ``<measure>_count``.

    Unlike a mean, these are additive, so facts can be pre-aggregated before a join. The sum is
    a double because it can overflow a 64-bit integer even when the mean does not.
    """
    value = null_if_unknown(measure)
    return [
        F.sum(value.cast("double")).alias(f"{measure}_sum"),
        F.count(value).alias(f"{measure}_count"),
    ]


def merge_partial_means(measure: str, window: WindowSpec | None = None) -> Column:
    """Compute the mean from the :func:`partial_mean_aggs` columns, over a group or a window."""
    aggs = [F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")]
    return F.try_divide(*[agg.over(window) if window else agg for agg in aggs])
