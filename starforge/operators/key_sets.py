"""Exact sets of integer keys, stored as bitmaps with one 64-bit word per row.

A bitmap never has more rows than keys. Surrogate keys are dense, so their bitmap is far smaller and
can be broadcast to filter a large table without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.measures import total
from starforge.scratch import materialize_counted

_WORD, _BITS = "_word", "_bits"

# 32 MB of bitmap data. Larger bitmaps are joined without a broadcast hint.
_MAX_BROADCAST_WORDS = 2_000_000


def count_distinct_keys(df: DataFrame, key: str) -> int:
    """Count the distinct non-null values of an integer column."""
    return count_rows_and_keys(df, key).select("n_keys").first()[0]


def count_rows_and_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_keys``, the count of distinct non-null ``key`` values."""
    return _words(df, F.col(key), F.count("*").alias("n_rows")).agg(
        total("n_rows").alias("n_rows"), total(F.bit_count(_BITS)).alias("n_keys")
    )


def semi_join_on_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` is in ``right_df`` (left semi join)."""
    return _filter_by_key_bitmap(left_df, right_df, F.col(key), keep_found=True)


def anti_join_on_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` is not in ``right_df`` (left anti join)."""
    return _filter_by_key_bitmap(left_df, right_df, F.col(key), keep_found=False)


def prefilter_for_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Prefilter ``left_df`` for a join on all columns of ``right_df``.

    Every row with a null-safe match is kept, along with a few false positives from hash collisions.
    """
    join_keys = [
        F.col(name).try_cast(left_df.schema[name].dataType) for name in right_df.columns
    ]
    hash_bucket = F.pmod(F.xxhash64(*join_keys), F.lit(64 * _MAX_BROADCAST_WORDS))
    return _filter_by_key_bitmap(left_df, right_df, hash_bucket, keep_found=True)


def _filter_by_key_bitmap(
    left_df: DataFrame, right_df: DataFrame, key: Column, keep_found: bool
) -> DataFrame:
    bitmap_df, n_words = materialize_counted(_words(right_df, key))
    if n_words <= _MAX_BROADCAST_WORDS:
        bitmap_df = F.broadcast(bitmap_df)
    is_found = F.getbit(_BITS, _bit_position(key)).eqNullSafe(1)
    joined_df = left_df.join(bitmap_df, _word(key) == F.col(_WORD), "left")
    return joined_df.where(is_found if keep_found else ~is_found).drop(_WORD, _BITS)


def _words(df: DataFrame, key: Column, *extra_aggs: Column) -> DataFrame:
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(key))
    return df.groupBy(_word(key).alias(_WORD)).agg(
        F.bit_or(bit_mask).alias(_BITS), *extra_aggs
    )


def _word(key: Column) -> Column:
    return F.shiftright(key, 6)


def _bit_position(key: Column) -> Column:
    return key.bitwiseAND(63).cast("int")
