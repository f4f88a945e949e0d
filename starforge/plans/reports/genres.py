"""Genre reports: score trends, measure distributions and distinct counts of credited people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import (
    is_known,
    null_if_unknown,
    partial_mean_aggs,
    merge_partial_means,
)
from starforge.functions.sketches import distinct_sketch, merged_distinct_count
from starforge.movies import DIM_PERSON, GENRE, MEASURES, ROLES
from starforge.operators.columns import stack_rows
from starforge.operators.star import Star
from starforge.plans.inputs import (
    open_star,
    read_known_members,
    unpivot_role_credits,
    with_release_year,
)
from starforge.sources.store import publish

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def genre_score_trend(
    spark: SparkSession, data_dir: str, trailing_years: int = 5
) -> DataFrame:
    """Compute each genre's yearly and trailing mean scores, and the yearly mean across genres.

    The trailing window spans ``trailing_years`` calendar years and weights every scored movie
    equally.
    """
    star = open_star(spark, data_dir)
    scored_facts = with_release_year(star, star.facts.where(is_known("score")))
    yearly_stats = scored_facts.groupBy("genre_id", "release_year").agg(
        *partial_mean_aggs("score")
    )
    genre_window = Window.partitionBy("genre_id").orderBy("release_year")
    return star.join(yearly_stats, [GENRE]).select(
        "genre_name",
        "release_year",
        F.col("score_count").alias("n_scored"),
        (F.col("score_sum") / F.col("score_count")).alias("mean_score"),
        merge_partial_means(
            "score", genre_window.rangeBetween(1 - trailing_years, 0)
        ).alias("trailing_score"),
        merge_partial_means("score", Window.partitionBy("release_year")).alias(
            "all_genres_score"
        ),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure's known values per genre, for distribution charts.

    Each estimate is an observed value with a rank error of at most 0.1 percentage points.
    """
    star = open_star(spark, data_dir)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    measure_aggs = [
        (
            measure,
            F.count(null_if_unknown(measure)),
            F.percentile_approx(
                null_if_unknown(measure).cast("double"), probabilities, _RANK_ACCURACY
            ),
        )
        for measure in MEASURES
    ]
    quantiles = star.facts.groupBy("genre_id").agg(
        stack_rows(["measure", "n_known", "at"], measure_aggs)
    )
    estimates = [
        (percentile, F.col("at")[index]) for index, percentile in enumerate(PERCENTILES)
    ]
    return (
        star.join(quantiles.where(F.col("n_known") > 0), [GENRE])
        .select("*", stack_rows(["percentile", "estimate"], estimates))
        .select("genre_name", "measure", "percentile", "n_known", "estimate")
    )


def people_sketches(star: Star) -> DataFrame:
    """Build a bounded-size distinct-count sketch of credited people per genre and year."""
    dated_facts = with_release_year(star, star.facts)
    role_credits = unpivot_role_credits(
        dated_facts, ROLES, "genre_id", "release_year"
    ).join(read_known_members(star, DIM_PERSON), "person_id", "left_semi")
    sketches = role_credits.groupBy("genre_id", "release_year").agg(
        F.count("*").alias("n_credits"), distinct_sketch("person_id").alias("people")
    )
    return star.join(sketches, [GENRE]).select(
        "genre_name", "release_year", "n_credits", "people"
    )


def merge_sketches_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`people_sketches` by year, by decade and over all years."""
    year = F.col("release_year")
    decade = F.concat(year - F.pmod(year, 10), F.lit("s"))
    return (
        sketches.withColumn(
            "period", F.explode(F.array(year.cast("string"), decade, F.lit("all")))
        )
        .groupBy("genre_name", "period")
        .agg(
            F.sum("n_credits").alias("n_credits"),
            merged_distinct_count("people").alias("n_people"),
        )
    )


def approx_people_by_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish mergeable sketches and use them to estimate distinct people per genre and period."""
    store = publish(
        spark, output, people_sketches=people_sketches(open_star(spark, data_dir))
    )
    return merge_sketches_by_period(store.read("people_sketches"))
