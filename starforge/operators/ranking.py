"""Top-k selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_join


def top_k(frame: DataFrame, rank_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``rank_by``, nulls last, ranked in ``place``.

    Each task emits only its local top ``k``, and only the final rows are numbered.
    """
    top_rows = frame.orderBy(*[column.desc() for column in rank_by]).limit(k)
    entries = top_rows.select(
        F.struct(F.struct(*rank_by), F.struct("*").alias("row")).alias("entry")
    )
    ranked = entries.agg(F.posexplode(F.sort_array(F.collect_list("entry"), asc=False)))
    return ranked.select("col.row.*", (F.col("pos") + 1).alias("place"))


def top_k_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key sends only ``k`` rows
    per task. It does so up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).where(F.col("place") <= k)


def keep_first(
    frame: DataFrame, keys: Sequence[str], order: Column | str, *figures: Column
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key, adding any aggregates in ``figures``."""
    return _deduplicate_by_key(frame, keys, F.min_by, order, figures)


def keep_last(
    frame: DataFrame, keys: Sequence[str], order: Column | str, *figures: Column
) -> DataFrame:
    """Keep the row with the highest ``order`` per key, adding any aggregates in ``figures``."""
    return _deduplicate_by_key(frame, keys, F.max_by, order, figures)


def map_duplicates_to_survivors(
    frame: DataFrame, key: str, match_cols: Sequence[str]
) -> DataFrame:
    """Map each ``key`` to ``survivor_id``, the highest key among rows with equal ``match_cols``.

    The comparison is null-safe. The survivors themselves are excluded.
    """
    survivors = (
        frame.groupBy(*match_cols)
        .agg(F.max(key).alias("survivor_id"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    key_mapping = null_safe_join(frame, survivors, match_cols, "inner").select(
        key, "survivor_id"
    )
    return key_mapping.where(F.col(key) != F.col("survivor_id"))


def _deduplicate_by_key(
    frame: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column, Column | str], Column],
    order: Column | str,
    figures: Sequence[Column],
) -> DataFrame:
    # Unlike a window, partial aggregation reduces a hot key in every task before the shuffle.
    non_key_cols = [name for name in frame.columns if name not in keys]
    deduplicated = frame.groupBy(*keys).agg(
        agg_fn(F.struct(*non_key_cols), order).alias("_kept"), *figures
    )
    return deduplicated.select(*keys, "_kept.*", *deduplicated.columns[len(keys) + 1 :])
