"""HyperLogLog sketches for approximate distinct counts in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets use at most 16 KB, with a relative error of about 0.8%.
_BUCKET_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a sketch that can be stored and merged with others."""
    return F.hll_sketch_agg(value, _BUCKET_BITS)


def merged_distinct_count(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
