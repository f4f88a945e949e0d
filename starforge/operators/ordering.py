"""Row numbers, running totals and lag/lead values over groups of any size.

A window function processes a whole group in one task. Here, rows are instead sorted into evenly
sized range partitions, so a large group spans many of them. Each range is processed independently,
and only one summary per range crosses partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.numbers import long_array
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize

_RANGE, _OFFSET = "_range", "_offset"

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_OFFSET_MASK = (1 << 33) - 1

_MIN_RANGE_ROWS = 50_000
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 20


def with_row_numbers(
    df: DataFrame, output_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order, suitable for surrogate keys.

    The numbers are independent of input partitioning and remain stable across task
    retries.
    """
    partitioned_df = _range_partition_and_sort(df, order_by)
    row_number = (
        _get_range_offset(partitioned_df, F.col(_RANGE)) + F.col(_OFFSET) + start
    )
    return partitioned_df.withColumn(output_column, row_number).drop(_RANGE, _OFFSET)


def build_row_number_column(
    df: DataFrame, n_rows: int, order_by: str, start: int = 1
) -> Column:
    """Return a column that numbers rows like :func:`with_row_numbers`, without rematerializing.

    ``df`` must already be materialized. ``order_by`` is a unique integer column, and the only one
    read to determine range boundaries and sizes. The expression works on any DataFrame with the
    same values in that column, so numbering can be deferred until the rows are written.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_boundaries = min(n_rows // _MIN_RANGE_ROWS, _RANGES_PER_PARTITION * n_partitions)
    boundaries = []
    if n_boundaries:
        fraction = min(1.0, _SAMPLES_PER_RANGE * (n_boundaries + 1) / n_rows)
        sample = (
            df.select(order_by).dropna().sample(fraction, seed=0).toArrow()[order_by]
        )
        boundaries = sorted(sample.to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    range_id = _search_range_boundaries(F.col(order_by), boundaries)
    local_row_number = (
        F.row_number().over(Window.partitionBy(range_id).orderBy(order_by)).cast("long")
    )
    return (
        local_row_number
        + (_get_range_offset(df, range_id) if boundaries else 0)
        + (start - 1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows, sorted within each group; created by :func:`sort_within_groups`."""

    ranged: DataFrame
    keys: Sequence[str]
    spanning: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.ranged.drop(_RANGE, _OFFSET)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; subsequent scans see only the matching rows."""
        return replace(self, ranged=self.ranged.where(condition))

    def scan(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running total, lag and lead columns per group. Input values must be non-null.

        ``totals`` are cumulative sums including the current row. ``previous`` and ``following``
        are lag and lead values, which are null at group boundaries.
        """
        within_range = Window.partitionBy(_RANGE, *self.keys).orderBy(_OFFSET)
        across_ranges = Window.partitionBy(*self.keys).orderBy(_RANGE)
        range_aggs, carry_exprs, output_exprs = [], {}, {}
        for name, value in (totals or {}).items():
            carry = f"_carried_{name}"
            range_aggs.append(F.sum(value).alias(carry))
            carry_exprs[carry] = F.sum(carry).over(
                across_ranges.rowsBetween(Window.unboundedPreceding, -1)
            )
            running_total = F.sum(value).over(
                within_range.rowsBetween(Window.unboundedPreceding, 0)
            )
            output_exprs[name] = running_total + F.coalesce(carry, F.lit(0))
        for values, boundary_agg, shift_fn in (
            (previous, F.max_by, F.lag),
            (following, F.min_by, F.lead),
        ):
            for name, value in (values or {}).items():
                carry = f"_carried_{name}"
                range_aggs.append(boundary_agg(value, _OFFSET).alias(carry))
                carry_exprs[carry] = shift_fn(carry).over(across_ranges)
                output_exprs[name] = F.coalesce(
                    shift_fn(value).over(within_range), carry
                )

        # Only the first and last group of a range can cross its boundaries, so the size of both
        # broadcasts is bounded by the number of ranges.
        carry_df = (
            null_safe_join(
                self.ranged, F.broadcast(self.spanning), self.keys, "left_semi"
            )
            .groupBy(_RANGE, *self.keys)
            .agg(*range_aggs)
            .withColumns(carry_exprs)
        )
        joined_df = null_safe_join(
            self.ranged, F.broadcast(carry_df), [_RANGE, *self.keys]
        )
        return replace(
            self, ranged=joined_df.withColumns(output_exprs).drop(*carry_exprs)
        )


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort the rows of each group for :meth:`OrderedGroups.scan`; null keys form a group too."""
    partitioned_df = _range_partition_and_sort(df, [*keys, *order_by])
    # A group that spans several ranges includes the first row of each range it continues into.
    return OrderedGroups(
        partitioned_df,
        keys,
        spanning=partitioned_df.where(F.col(_OFFSET) == 0).select(*keys),
    )


def _get_range_offset(df: DataFrame, range_id: Column) -> Column:
    sizes = dict(df.groupBy(range_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    return long_array(offsets)[range_id]


def _search_range_boundaries(value: Column, boundaries: Sequence[int]) -> Column:
    """Binary search ascending boundaries for the range index of ``value``; null maps to range 0."""
    steps = long_array(
        1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))
    )

    def advance(n_below: Column, step: Column) -> Column:
        boundary = F.get(
            long_array(boundaries).cast("array<long>"), (n_below + step - 1).cast("int")
        )
        return F.when(boundary < value, n_below + step).otherwise(n_below)

    return F.aggregate(steps, F.lit(0).cast("long"), advance)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result before anything depends on them.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        _RANGE: F.spark_partition_id(),
        _OFFSET: F.monotonically_increasing_id().bitwiseAND(_OFFSET_MASK),
    }
    return materialize(sorted_df.withColumns(position_columns))
