"""Reports on gross versus budget by genre, and on company market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import first_true_condition_name
from starforge.movies import DIM_COMPANY, GENRE
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import sort_within_groups
from starforge.operators.quantiles import compute_order_statistics
from starforge.operators.star import Star
from starforge.plans.inputs import open_star, read_known_members, with_release_year
from starforge.scratch import materialize

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 1.5


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and pooled gross-to-budget multiple per genre and budget band.

    ``band_from`` is the budget rounded down to a power of ten.
    """
    star = open_star(spark, data_dir)
    band_from = F.rpad(F.lit("1"), F.length(F.col("budget").cast("string")), "0").cast(
        "long"
    )
    banded_facts = _get_facts_with_multiple(star).withColumn("band_from", band_from)
    group_keys = ["genre_id", "band_from"]
    median_bounds = compute_order_statistics(
        banded_facts,
        group_keys,
        "multiple",
        {"lower": lambda n: F.ceil(n / 2), "upper": lambda n: F.floor(n / 2) + 1},
    )
    # Sum as doubles: the totals may overflow a bigint and are only used in a ratio.
    total_gross, total_budget = (
        F.sum(F.col(column).cast("double")) for column in ("gross", "budget")
    )
    totals = banded_facts.groupBy(*group_keys).agg(
        F.count("*").alias("n_movies"),
        F.count_if(F.col("gross") > F.col("budget")).alias("n_profitable"),
        (total_gross / total_budget).alias("pooled_multiple"),
    )
    return star.join(totals.join(median_bounds, group_keys), [GENRE]).select(
        "genre_name",
        "band_from",
        "n_movies",
        "n_profitable",
        ((F.col("lower") + F.col("upper")) / 2).alias("median_multiple"),
        "pooled_multiple",
    )


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose multiple is an outlier in their genre, using log-scale Tukey's fences.

    The multiple is gross divided by budget; ``q1`` and ``q3`` are its exact quartiles per genre.
    An outlier may be a hit, a flop or a data entry error.
    """
    star = open_star(spark, data_dir)
    facts = _get_facts_with_multiple(star)
    ranks = {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)}
    quartiles = compute_order_statistics(facts, ["genre_id"], "multiple", ranks)
    fence_factor = F.pow(F.col("q3") / F.col("q1"), _IQR_MULTIPLIER)
    fences = quartiles.withColumns(
        {"low": F.col("q1") / fence_factor, "high": F.col("q3") * fence_factor}
    )
    multiple = F.col("multiple")
    outlier_side = first_true_condition_name(
        {"low": multiple < F.col("low"), "high": multiple > F.col("high")}
    )
    return (
        facts.join(materialize(star.join(fences, [GENRE])), "genre_id")
        .select(
            "movie_id", "genre_name", "multiple", "q1", "q3", outlier_side.alias("side")
        )
        .where(F.isnotnull("side"))
    )


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log gross on log budget for each genre with varying budgets.

    A ``slope`` above 1 means that gross grows faster than budget. ``r_squared`` is null when all
    movies in a genre have the same gross.
    """
    star = open_star(spark, data_dir)
    y, x = F.log("gross"), F.log("budget")
    fits = (
        _get_facts_with_multiple(star)
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("n_movies"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.when(F.min("gross") < F.max("gross"), F.regr_r2(y, x)).alias("r_squared"),
            (F.min("budget") < F.max("budget")).alias("has_line"),
        )
    )
    genre_fits = star.join(fits.where("has_line"), [GENRE])
    return genre_fits.select(
        "genre_name", "n_movies", "slope", "intercept", "r_squared"
    )


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by their share of each year's gross and compute the cumulative share.

    The faster ``cumulative_share`` approaches 1, the more concentrated the market. Ties are broken
    by ascending company key. The unknown member of the company dimension is excluded.
    """
    star = open_star(spark, data_dir)
    company_gross = (
        with_release_year(star, star.facts.where(F.col("gross") > 0))
        .groupBy("release_year", "company_id")
        .agg(F.sum("gross").alias("total_gross"))
        .join(read_known_members(star, DIM_COMPANY), "company_id")
    )
    # Each year has a row for nearly every company, and its total may overflow a bigint.
    gross = F.col("total_gross").cast("decimal(28, 0)")
    ordered = sort_within_groups(
        company_gross, ["release_year"], [F.desc("total_gross"), "company_id"]
    )
    ranked = ordered.scan(totals={"place": F.lit(1), "gross_so_far": gross}).rows
    yearly_totals = ordered.rows.groupBy("release_year").agg(
        F.sum(gross).cast("double").alias("market")
    )
    return null_safe_join(ranked, yearly_totals, ["release_year"]).select(
        "release_year",
        "company_name",
        "total_gross",
        (F.col("total_gross") / F.col("market")).alias("share"),
        F.col("place").cast("int"),
        (F.col("gross_so_far") / F.col("market")).alias("cumulative_share"),
    )


def _get_facts_with_multiple(star: Star) -> DataFrame:
    """Return facts with a genre key and known amounts, adding gross / budget as ``multiple``."""
    is_valid = F.isnotnull("genre_id") & (F.col("budget") > 0) & (F.col("gross") > 0)
    return star.facts.where(is_valid).withColumn(
        "multiple", F.col("gross") / F.col("budget")
    )
