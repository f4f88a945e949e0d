"""Imputation of missing budgets."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_unknown
from starforge.movies import DATE
from starforge.operators.columns import union_all
from starforge.operators.regression import EffectModel, Features
from starforge.plans.inputs import open_star
from starforge.scratch import materialize
from starforge.session import run_concurrently

_OTHER_MEASURES = ("score", "votes", "gross", "runtime")
_FEATURES = Features(
    numeric=[*[f"log_{measure}" for measure in _OTHER_MEASURES], "release_year"],
    categorical=["director_id", "company_id", "genre_id"],
)
_N_FOLDS = 5
_RIDGE_PENALTY = 0.001
# Estimates are clamped to [1, e^43] so that they fit in a 64-bit integer.
_MAX_LOG_BUDGET = 43.0


def budget_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every movie's budget and impute missing budgets with the estimate.

    Movies are split in two by title hash, and each half is predicted by a model trained on the
    other. This prevents target leakage, even through duplicates, so the known budgets measure the
    out-of-sample error.
    """
    star = open_star(spark, data_dir)
    split_hash = F.xxhash64(
        F.coalesce(F.lower("movie_name"), F.col("movie_id").cast("string"))
    )
    movies = materialize(
        star.join(star.facts.withColumn("draw", split_hash), [DATE], "left").select(
            "movie_id",
            "release_year",
            *_FEATURES.categorical,
            *[
                F.log(null_if_unknown(measure)).alias(f"log_{measure}")
                for measure in _OTHER_MEASURES
            ],
            null_if_unknown("budget").alias("budget"),
            F.log(null_if_unknown("budget")).alias("label"),
            F.pmod("draw", 2).alias("half"),
            F.pmod("draw", _N_FOLDS).alias("fold"),
        )
    )
    predictions = run_concurrently(
        spark, [partial(_predict_budgets_for_half, movies, half) for half in (0, 1)]
    )
    clamped_log_budget = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_BUDGET)
    )
    estimate = F.when(F.isnotnull("prediction"), F.exp(clamped_log_budget))
    return union_all(predictions).select(
        "movie_id",
        F.isnull("budget").alias("is_imputed"),
        estimate.alias("estimate"),
        F.coalesce("budget", F.ceil(estimate)).alias("filled_budget"),
    )


def _predict_budgets_for_half(movies: DataFrame, half: int) -> DataFrame:
    holdout_df = movies.where(F.col("half") == half)
    train_df = movies.where((F.col("half") != half) & F.isnotnull("label"))
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    if model := EffectModel.fit(train_df, _FEATURES, regression):
        return model.predict(holdout_df).select("movie_id", "budget", "prediction")

    # All known budgets are in this half, so fall back to its leave-one-out mean.
    log_sum, n_known = holdout_df.agg(F.sum("label"), F.count("label")).first()
    leave_one_out_mean = F.try_divide(
        F.lit(log_sum) - F.coalesce("label", F.lit(0.0)),
        n_known - F.isnotnull("label").cast("int"),
    )
    return holdout_df.select(
        "movie_id", "budget", leave_one_out_mean.alias("prediction")
    )
