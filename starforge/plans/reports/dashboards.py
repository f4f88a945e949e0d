"""The five dashboard datasets, their atomic refresh, and the cube backing the dashboard filters.

Non-positive and NaN measures are treated as unknown: the movie is counted, but the value is
excluded from sums and means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import (
    checked_total,
    is_known,
    null_if_unknown,
    partial_mean_aggs,
    merge_partial_means,
    total,
    try_total,
)
from starforge.movies import (
    COUNTRY,
    DATE,
    DIM_COMPANY,
    DIM_PERSON,
    DIRECTOR,
    GENRE,
    RATING,
    STAR,
)
from starforge.operators.columns import union_all
from starforge.operators.ranking import top_k_per_group
from starforge.operators.star import Star
from starforge.plans.inputs import (
    open_star,
    read_known_members,
    unpivot_role_credits,
    with_release_year,
)
from starforge.sources.store import TableStore


def period_leaders(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by gross per release ``period``, such as 1995 or 1995-Q2."""
    order_by = [F.desc("gross"), F.asc("movie_id")]
    dated_facts = star.join(star.facts, [DATE]).where(
        (F.col("gross") > 0) & F.isnotnull("release_year")
    )
    # A year's top k is a subset of its quarters' top k, so the fact table is ranked only once.
    candidates = top_k_per_group(dated_facts, ["release_year", "quarter"], order_by, k)
    year = F.col("release_year").cast("string")
    period = F.explode(
        F.array_compact(F.array(year, F.concat(year, F.lit("-Q"), "quarter")))
    )
    ranked = top_k_per_group(
        candidates.withColumn("period", period), ["period"], order_by, k
    )
    return ranked.select("period", "place", "movie_id", "movie_name", "gross")


def genre_scores(star: Star) -> DataFrame:
    """Compute movie counts, mean score and vote-weighted mean score per genre."""
    score = null_if_unknown("score")
    weight = F.when(is_known("score"), null_if_unknown("votes").cast("double"))
    scores = star.facts.groupBy("genre_id").agg(
        F.count("*").alias("n_movies"),
        F.count(score).alias("n_scored"),
        F.avg(score).alias("mean_score"),
        (F.sum(score * weight) / F.sum(weight)).alias("weighted_score"),
    )
    return star.join(scores, [GENRE]).select("genre_name", *scores.columns[1:])


def movie_profits(star: Star) -> DataFrame:
    """Compute profit and return on budget for each movie with a known budget and gross."""
    return (
        star.facts.where((F.col("budget") > 0) & (F.col("gross") > 0))
        .select("movie_id", "movie_name", "budget", "gross")
        .withColumn("profit", F.col("gross") - F.col("budget"))
        .withColumn("return_on_budget", F.col("profit") / F.col("budget"))
    )


def company_results(star: Star) -> DataFrame:
    """Aggregate by company. Return on budget uses only movies with a known budget and gross."""
    profit = (null_if_unknown("gross") - null_if_unknown("budget")).cast("double")
    eligible_budget = F.when(
        is_known("gross"), null_if_unknown("budget").cast("double")
    )
    totals = star.facts.groupBy("company_id").agg(
        F.count("*").alias("n_movies"),
        try_total("budget"),
        try_total("gross"),
        F.avg(null_if_unknown("score")).alias("mean_score"),
        (F.sum(profit) / F.sum(eligible_budget)).alias("return_on_budget"),
    )
    return totals.join(read_known_members(star, DIM_COMPANY), "company_id").select(
        "company_name",
        "n_movies",
        checked_total("budget"),
        checked_total("gross"),
        "mean_score",
        "return_on_budget",
    )


def person_years(star: Star) -> DataFrame:
    """Aggregate directors and stars by year, with the gross change since their last active year."""
    dated_facts = with_release_year(star, star.facts)
    yearly_stats = (
        unpivot_role_credits(
            dated_facts, [DIRECTOR, STAR], "release_year", "gross", "score"
        )
        .groupBy("role", "person_id", "release_year")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum(null_if_unknown("gross")).alias("total_gross"),
            F.avg(null_if_unknown("score")).alias("mean_score"),
        )
    )
    person_window = Window.partitionBy("person_id", "role").orderBy("release_year")
    return yearly_stats.join(read_known_members(star, DIM_PERSON), "person_id").select(
        "role",
        "person_name",
        *yearly_stats.columns[2:],
        F.lag("release_year").over(person_window).alias("previous_year"),
        (F.col("total_gross") - F.lag("total_gross").over(person_window)).alias(
            "gross_change"
        ),
    )


# (dataset name, builder function, column summed for the control total)
DATASETS = (
    ("top_grossing_by_period", period_leaders, "gross"),
    ("genre_average_score", genre_scores, "n_movies"),
    ("budget_vs_gross", movie_profits, "profit"),
    ("company_performance", company_results, "total_gross"),
    ("person_trends", person_years, "total_gross"),
)


def refresh_dashboards(star: Star, store: TableStore) -> DataFrame:
    """Publish all datasets in one commit, then read back their row counts and control totals."""
    store.commit(replace={name: build(star) for name, build, _ in DATASETS})
    return union_all(
        store.read(name).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("n_rows"),
            total(control_col).alias("control_total"),
        )
        for name, _, control_col in DATASETS
    )


def top_grossing_by_period(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-grossing movies per release year and per quarter."""
    return period_leaders(open_star(spark, data_dir), k)


def genre_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean audience score per genre."""
    return genre_scores(open_star(spark, data_dir))


def budget_vs_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and return on budget for each movie with a known budget and gross."""
    return movie_profits(open_star(spark, data_dir))


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie count, total budget and gross, mean score and return on budget per company.

    Excludes the unknown member of the company dimension. Fails if a total overflows 64 bits.
    """
    return company_results(open_star(spark, data_dir))


def person_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly movie count, total gross and mean score of each director and star.

    The grain is one row per role, person and year with a release. ``gross_change`` is relative to
    ``previous_year``, the latest earlier year with a release, regardless of the gap.
    """
    return person_years(open_star(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the five dashboard datasets from one star schema snapshot and publish atomically.

    Readers never see a mix of old and new datasets, even if the refresh fails. Returns each
    published table's row count and control total.
    """
    return refresh_dashboards(open_star(spark, data_dir), TableStore(spark, output))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of movie aggregates over year, genre, rating and country.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (year 8, genre 4,
    rating 2, country 1). It distinguishes a subtotal from a group whose dimension value is null.
    """
    star = open_star(spark, data_dir)
    dim_links = [GENRE, RATING, COUNTRY]
    # The cube expands each input row 16 times, so pre-aggregate to its finest grain first.
    pre_aggregated = (
        star.join(star.facts, [DATE], "left")
        .groupBy("release_year", *[link.key for link in dim_links])
        .agg(
            F.count("*").alias("n_movies"),
            F.sum(null_if_unknown("budget")).alias("budget"),
            F.sum(null_if_unknown("gross")).alias("gross"),
            *partial_mean_aggs("score"),
        )
    )
    cube_cols = ["release_year", *[link.value for link in dim_links]]
    cube = (
        star.join(pre_aggregated, dim_links, "left")
        .cube(*cube_cols)
        .agg(
            F.sum("n_movies").alias("n_movies"),
            total("budget").alias("total_budget"),
            total("gross").alias("total_gross"),
            merge_partial_means("score").alias("mean_score"),
            F.grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return cube.select("rolled_up", *cube.columns[:-1])
