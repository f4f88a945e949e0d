"""Performance reports for directors and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import (
    checked_total,
    partial_mean_aggs,
    merge_partial_means,
    total,
    try_total,
)
from starforge.movies import DATE, DIM_PERSON, DIRECTOR, NOT_MENTIONED, STAR
from starforge.operators.joins import null_safe_join
from starforge.plans.inputs import open_star, read_known_members, unpivot_role_credits
from starforge.scratch import materialize


def director_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare director-star pairs that share at least two movies with the director's other movies.

    ``other_score`` is the director's mean score without that star, and serves as a baseline for
    the pair's ``mean_score``.
    """
    star = open_star(spark, data_dir)
    pair_stats = materialize(
        star.facts.where(F.isnotnull("director_id"))
        .groupBy("director_id", "star_id")
        .agg(
            F.count("*").alias("n_movies"),
            try_total("gross"),
            *partial_mean_aggs("score"),
        )
        .fillna(0, ["score_sum"])
    )
    # Subtracting a pair's sum from the director's total causes catastrophic cancellation if that
    # pair dominates the total. Only the largest sum can, so the others are summed without it.
    sort_key = F.struct("score_sum", "star_id")
    largest_pairs = pair_stats.groupBy("director_id").agg(
        F.max(sort_key).alias("largest")
    )
    pair_stats = null_safe_join(pair_stats, largest_pairs, ["director_id"]).withColumn(
        "lesser_sum", F.when(sort_key < F.col("largest"), F.col("score_sum"))
    )
    director_totals = pair_stats.groupBy("director_id").agg(
        total("lesser_sum").alias("lesser_sums"), F.sum("score_count").alias("n_scores")
    )
    other_score_sum = F.coalesce(
        F.col("lesser_sums") - F.col("lesser_sum") + F.col("largest.score_sum"),
        "lesser_sums",
    )

    repeat_pairs = pair_stats.where(
        (F.col("director_id") != F.col("star_id")) & (F.col("n_movies") >= 2)
    )
    return (
        null_safe_join(
            star.join(repeat_pairs, [STAR, DIRECTOR]), director_totals, ["director_id"]
        )
        .where((F.col("director") != NOT_MENTIONED) & (F.col("star") != NOT_MENTIONED))
        .select(
            "director",
            "star",
            "n_movies",
            checked_total("gross"),
            F.try_divide("score_sum", "score_count").alias("mean_score"),
            F.try_divide(
                other_score_sum, F.col("n_scores") - F.col("score_count")
            ).alias("other_score"),
        )
    )


def prior_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time director and star statistics for each movie with a release date.

    Only strictly earlier releases count. Same-day releases are excluded, so the statistics can be
    used as forecasting features without data leakage.
    """
    star = open_star(spark, data_dir)
    dated_facts = star.join(star.facts, [DATE]).where(F.isnotnull("full_date"))
    role_credits = unpivot_role_credits(
        dated_facts, [DIRECTOR, STAR], "movie_id", "full_date", "gross", "score"
    )

    # Pre-aggregate by day so window partition size is bounded by the number of dates, not movies.
    daily_keys = ["person_id", "role", "full_date"]
    person_window = Window.partitionBy("person_id", "role").orderBy("full_date")
    prior_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_stats = (
        role_credits.groupBy(*daily_keys)
        .agg(
            F.count("*").alias("n"),
            *partial_mean_aggs("gross"),
            *partial_mean_aggs("score"),
        )
        .join(read_known_members(star, DIM_PERSON), "person_id")
        .select(
            *daily_keys,
            F.coalesce(F.sum("n").over(prior_window), F.lit(0)).alias("n_prior"),
            merge_partial_means("gross", prior_window).alias("prior_mean_gross"),
            merge_partial_means("score", prior_window).alias("prior_mean_score"),
            F.datediff("full_date", F.lag("full_date").over(person_window)).alias(
                "days_since_last"
            ),
        )
    )
    return null_safe_join(role_credits, prior_stats, daily_keys, "inner").select(
        "movie_id", "role", "person_id", *prior_stats.columns[len(daily_keys) :]
    )
