"""Box office forecasting from pre-release features.

Both models are trained on movies released before a cutoff year and evaluated on the rest. They
never use a test movie's gross, or any movie's score or votes.
"""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_unknown
from starforge.movies import DATE
from starforge.operators.regression import EffectModel, Features
from starforge.operators.star import Star
from starforge.plans.inputs import open_star
from starforge.sources.store import TableStore

_log = logging.getLogger(__name__)

PRE_RELEASE_FEATURES = Features(
    numeric=["log_budget", "log_runtime", "release_year"],
    categorical=[
        "director_id",
        "star_id",
        "company_id",
        "country_id",
        "genre_id",
        "rating_id",
        "release_month",
    ],
)

_N_FOLDS = 5
_RIDGE_PENALTY = 0.001
# Clamp the predicted ln(gross / budget) to this magnitude to keep forecasts finite.
_MAX_LOG_MULTIPLE = 20.0


def build_release_features(star: Star) -> DataFrame:
    """Build features and the ``log_multiple`` target for facts with a known budget and year."""
    movies = star.join(star.facts, [DATE]).where(
        (F.col("budget") > 0) & F.isnotnull("release_year")
    )
    return movies.withColumns(
        {
            "log_budget": F.log("budget"),
            "log_runtime": F.log(null_if_unknown("runtime")),
            "log_multiple": F.log(null_if_unknown("gross") / F.col("budget")),
            # Duplicates share a release year, so assigning folds by year prevents target leakage.
            "fold": F.pmod("release_year", _N_FOLDS),
        }
    )


def forecast_gross(movies: DataFrame, model: EffectModel | None) -> DataFrame:
    """Add ``predicted_gross`` to the output of :func:`build_release_features`.

    Falls back to the budget if there is no model.
    """
    if model is None:
        return movies.withColumn("predicted_gross", F.col("budget").cast("double"))
    bound = F.lit(_MAX_LOG_MULTIPLE)
    multiple = F.exp(F.greatest(F.least("prediction", bound), -bound))
    return model.predict(movies).withColumn(
        "predicted_gross", F.col("budget") * multiple
    )


def predict_profit_probability(
    movies: DataFrame, model: EffectModel | None
) -> DataFrame:
    """Add the ``probability`` of a profit to the output of :func:`build_release_features`.

    Falls back to 0.5 if there is no model.
    """
    if model is None:
        return movies.withColumn("probability", F.lit(0.5))
    return model.predict(movies).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def gross_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 2018,
) -> DataFrame:
    """Forecast the gross of movies released in or after ``first_year``.

    Saves the model with the ``predictions`` and ``metrics`` tables. The metrics are the RMSE of log
    gross for the model and for a baseline that multiplies each budget by the training set's
    geometric mean gross-to-budget ratio.
    """
    store = TableStore(spark, output)
    train_df, test_df = _split_train_test(open_star(spark, data_dir), first_year)
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    model = _train_and_save(train_df, F.col("log_multiple"), regression, store)
    columns = ["movie_id", "budget", "gross", "predicted_gross"]
    store.commit(
        replace={"predictions": forecast_gross(test_df, model).select(*columns)}
    )
    predictions = store.read("predictions")

    baseline_multiple = F.exp(
        F.coalesce(train_df.agg(F.avg("log_multiple")).scalar(), F.lit(0.0))
    )
    residuals = predictions.where(F.col("gross") > 0).select(
        F.log(F.col("predicted_gross") / F.col("gross")).alias("model"),
        F.log(F.col("budget") * baseline_multiple / F.col("gross")).alias("baseline"),
    )
    rmse_exprs = [
        F.sqrt(F.avg(F.col(name) ** 2)).alias(f"{name}_error")
        for name in residuals.columns
    ]
    _log_metrics(store, residuals.agg(F.count("*").alias("n_movies"), *rmse_exprs))
    return predictions.drop("budget")


def profit_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_year: int = 2018,
) -> DataFrame:
    """Predict the probability that gross exceeds budget for movies from ``first_year`` onward.

    Saves the model with the ``predictions`` table and a ``metrics`` table containing the ROC AUC.
    """
    store = TableStore(spark, output)
    train_df, test_df = _split_train_test(open_star(spark, data_dir), first_year)
    is_profitable = null_if_unknown("gross") > F.col("budget")
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial")
    model = _train_and_save(train_df, is_profitable.cast("double"), regression, store)
    probabilities = predict_profit_probability(test_df, model).select(
        "movie_id", is_profitable.alias("profitable"), "probability"
    )
    store.commit(replace={"predictions": probabilities})
    predictions = store.read("predictions")
    _log_metrics(store, _compute_roc_auc(predictions))
    return predictions


def _split_train_test(star: Star, first_year: int) -> tuple[DataFrame, DataFrame]:
    movies = build_release_features(star)
    is_test = F.col("release_year") >= first_year
    return movies.where(~is_test & (F.col("gross") > 0)), movies.where(is_test)


def _train_and_save(
    movies: DataFrame, label: Column, estimator: Estimator, store: TableStore
) -> EffectModel | None:
    """Train, save and reload the model so that predictions use the persisted version."""
    model = EffectModel.fit(
        movies.withColumn("label", label), PRE_RELEASE_FEATURES, estimator
    )
    if model is None:
        return None
    model.save(store)
    return EffectModel.load(store, PRE_RELEASE_FEATURES, type(model.weights))


def _compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the row count and ROC AUC for movies with a known outcome."""
    outcomes = predictions.select(
        F.col("profitable").cast("double").alias("label"), "probability"
    )
    outcomes = outcomes.where(F.isnotnull("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        outcomes
    )
    has_both_classes = F.min("label") < F.max("label")
    return outcomes.agg(
        F.count("*").alias("n_movies"),
        F.when(has_both_classes, auc).alias("area_under_curve"),
    )


def _log_metrics(store: TableStore, metrics: DataFrame) -> None:
    store.commit(replace={"metrics": metrics})
    _log.info(
        "Held-out metrics in %s: %s",
        store.location,
        store.read("metrics").first().asDict(),
    )
