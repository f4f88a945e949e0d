"""Evaluate models on held-out movies or against an exact solution."""

from math import inf
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel

from starforge.movies import MEASURES
from starforge.operators.regression import EffectModel
from starforge.plans.inputs import open_star
from starforge.plans.models.forecasts import (
    PRE_RELEASE_FEATURES,
    forecast_gross,
    gross_forecast,
    profit_classifier,
    build_release_features,
)
from starforge.plans.models.imputation import budget_imputation
from starforge.plans.models.peers import (
    assign_segments,
    comparable_movies,
    movie_segments,
)
from starforge.plans.models.ratings import director_star_effects
from starforge.sources.store import TableStore
from tests.support import assert_same_rows, build_fact_rows, rows, sql, write_tables

DIM_DATE_ROWS = [{"date_id": year, "release_year": year} for year in (2000, 2020)]


def load_wide_facts(data_dir):
    return (
        sql(data_dir, "{{wide_facts}}").to_pandas().set_index("movie_id").sort_index()
    )


def to_pandas_by_movie_id(df):
    return df.toPandas().set_index("movie_id").sort_index()


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def write_modified_facts(data_dir, output_dir, get_overrides):
    def read_rows(table):
        return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()

    facts = [{**fact, **get_overrides(fact)} for fact in read_rows("fact_movies")]
    return write_tables(output_dir, fact_movies=facts, dim_date=read_rows("dim_date"))


def test_gross_forecast_beats_baseline_and_saves_model(spark, medium, output):
    facts = load_wide_facts(medium).query("budget > 0")
    train = facts.query("release_year < 2018 and gross > 0")
    holdout = facts.query("release_year >= 2018")
    forecast_df = gross_forecast(spark, medium, output)
    predicted = to_pandas_by_movie_id(forecast_df).predicted_gross
    assert list(predicted.index) == list(holdout.index)

    labeled = holdout.query("gross > 0")
    rmse = root_mean_square(np.log(predicted[labeled.index] / labeled.gross))
    mean_log_ratio = np.log(train.gross / train.budget).mean()
    baseline_rmse = root_mean_square(
        np.log(labeled.budget / labeled.gross) + mean_log_ratio
    )
    assert rmse <= 0.95 * baseline_rmse

    store = TableStore(spark, output)
    assert rows(store.read("metrics")) == [
        pytest.approx((len(labeled), rmse, baseline_rmse))
    ]
    model = EffectModel.load(store, PRE_RELEASE_FEATURES, LinearRegressionModel)
    rescored_df = forecast_gross(
        build_release_features(open_star(spark, medium)).where("release_year >= 2018"),
        model,
    )
    assert_same_rows(rescored_df.select(*forecast_df.columns), forecast_df)


def test_gross_forecast_has_no_target_leakage(spark, small, tmp_path):
    holdout_ids = set(load_wide_facts(small).query("release_year >= 2018").index)
    overrides = {"gross": 1, "score": 1.0, "votes": 1}
    modified_dir = write_modified_facts(
        small,
        tmp_path,
        lambda fact: overrides if fact["movie_id"] in holdout_ids else {},
    )
    assert_same_rows(
        *[
            gross_forecast(spark, data_dir).drop("gross")
            for data_dir in (modified_dir, small)
        ]
    )


def test_profit_classifier_meets_auc_threshold_and_is_calibrated(spark, medium, output):
    scored = to_pandas_by_movie_id(profit_classifier(spark, medium, output)).dropna()
    positives, negatives = (
        scored.probability[scored.profitable == label].values for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= 0.70
    assert scored.probability.mean() == pytest.approx(
        len(positives) / len(scored), abs=0.1
    )
    metrics = TableStore(spark, output).read("metrics").first()
    assert metrics.area_under_curve == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize(
    ("n_earlier", "gross", "chance"), [(0, 50.0, 0.5), (1, 100.0, 1.0)]
)
def test_forecasts_handle_zero_or_one_training_row(
    spark, tmp_path, n_earlier, gross, chance
):
    train_rows = [{"date_id": 2000, "budget": 10, "gross": 20}] * n_earlier
    facts = build_fact_rows({"date_id": 2020, "budget": 50}, *train_rows)
    data_dir = write_tables(tmp_path, dim_date=DIM_DATE_ROWS, fact_movies=facts)
    assert rows(gross_forecast(spark, data_dir)) == [(1, None, pytest.approx(gross))]
    assert rows(profit_classifier(spark, data_dir)) == [
        (1, None, pytest.approx(chance))
    ]


def test_budget_imputation_beats_mean_baseline_and_fills_only_missing_values(
    spark, small
):
    budget = load_wide_facts(small).budget
    result = to_pandas_by_movie_id(budget_imputation(spark, small))
    is_known = budget > 0
    assert list(result.is_imputed) == list(~is_known)
    assert list(result.filled_budget) == list(
        budget.where(is_known, np.ceil(result.estimate))
    )
    rmse = root_mean_square(np.log(result.estimate[is_known] / budget[is_known]))
    assert rmse <= 0.75 * np.log(budget[is_known]).std()


def test_budget_imputation_has_no_target_leakage(spark, small, tmp_path):
    movie_id = load_wide_facts(small).query("budget > 0").index[0]
    modified_dir = write_modified_facts(
        small,
        tmp_path,
        lambda fact: {"budget": 10**17} if fact["movie_id"] == movie_id else {},
    )
    before, after = (
        to_pandas_by_movie_id(budget_imputation(spark, data_dir)).estimate
        for data_dir in (small, modified_dir)
    )
    assert after[movie_id] == pytest.approx(before[movie_id], rel=1e-9)
    assert not np.allclose(before, after)


@pytest.mark.parametrize("titles", ["AAA", "ABC"])
def test_two_known_budgets_are_estimated_from_each_other(spark, tmp_path, titles):
    facts = [
        {"movie_name": name, "budget": budget}
        for name, budget in zip(titles, (100, 400, 0))
    ]
    data_dir = write_tables(tmp_path, fact_movies=build_fact_rows(*facts))
    first, second, imputed = to_pandas_by_movie_id(
        budget_imputation(spark, data_dir)
    ).estimate
    assert (first, second) == pytest.approx((400, 100))
    assert 99 < imputed < 401


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_effects_match_closed_form_ridge_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    facts = load_wide_facts(data_dir).dropna(subset=["director", "star"])
    facts = facts[facts.score.between(0, inf, "neither")]
    facts = facts.query("director != 'not mentioned' and star != 'not mentioned'")
    levels = [
        [(role, int(key)) for key in facts[f"{role}_id"]]
        for role in ("director", "star")
    ]
    column_index = {
        level: n for n, level in enumerate(sorted({*levels[0], *levels[1]}))
    }
    design = np.zeros((len(facts), len(column_index)))
    for role_levels in levels:
        design[
            np.arange(len(facts)), [column_index[level] for level in role_levels]
        ] = 1
    mean = facts.score.mean()
    regularized_gram = design.T @ design + 5 * np.eye(len(column_index))
    effects = np.linalg.solve(regularized_gram, design.T @ (facts.score - mean))

    assert rows(director_star_effects(spark, data_dir)) == [
        (*level, design[:, n].sum(), pytest.approx(mean + effects[n], rel=0.002))
        for level, n in column_index.items()
    ]


def test_comparable_movies_approximate_exact_nearest_neighbors(spark, medium):
    eligible = load_wide_facts(medium).query("budget > 0 and score > 0 and runtime > 0")
    eligible = eligible.dropna(subset=["genre_id", "release_year"])
    neighbors = (
        comparable_movies(spark, medium).toPandas().sort_values(["movie_id", "place"])
    )
    assert neighbors.equals(neighbors.sort_values(["movie_id", "distance", "other_id"]))
    n_checked = n_in_top_k = 0
    for _, movies in eligible.groupby("genre_id"):
        features = [
            np.log(movies.budget),
            movies.score,
            movies.runtime / 30,
            movies.release_year / 10,
        ]
        distances = np.sqrt(
            sum(
                np.subtract.outer(feature.values, feature.values) ** 2
                for feature in features
            )
        )
        k = min(5, len(movies) - 1)
        pairs = neighbors[neighbors.movie_id.isin(movies.index)]
        movie_idx, neighbor_idx = (
            movies.index.get_indexer(pairs[key]) for key in ("movie_id", "other_id")
        )
        assert list(pairs.place) == list(range(1, k + 1)) * len(movies)
        assert (neighbor_idx >= 0).all() and (movie_idx != neighbor_idx).all()
        assert pairs.distance.values == pytest.approx(
            distances[movie_idx, neighbor_idx]
        )
        n_in_top_k += (
            pairs.distance.values <= np.sort(distances)[movie_idx, k] + 1e-9
        ).sum()
        n_checked += len(pairs)
    assert n_checked == len(neighbors) and n_in_top_k >= 0.9 * n_checked


def test_segments_are_compact_and_saved_model_assigns_nearest_centroid(
    spark, medium, output
):
    complete_facts = load_wide_facts(medium).query(
        " and ".join(f"{name} > 0" for name in MEASURES)
    )
    points = complete_facts[list(MEASURES)].astype(float)
    points[["votes", "budget", "gross"]] = np.log(points[["votes", "budget", "gross"]])
    points = (points - points.mean()) / points.std(ddof=0)

    result = to_pandas_by_movie_id(movie_segments(spark, medium, output))
    centroids = points.groupby(result.segment).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert list(result.index) == list(points.index) and list(centroids.index) == list(
        range(1, 9)
    )
    assigned_distances = distances[range(len(points)), result.segment - 1]
    assert result.distance.values == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (result.distance**2).mean() <= 2.1

    assignments = to_pandas_by_movie_id(
        assign_segments(open_star(spark, medium).facts, TableStore(spark, output))
    )
    assert list(assignments.segment) == list(distances.argmin(axis=1) + 1)


def test_identical_movies_form_one_segment(spark, tmp_path):
    facts = build_fact_rows(
        *[dict.fromkeys(MEASURES, 7)] * 3, dict.fromkeys(MEASURES, 0)
    )
    result_df = movie_segments(spark, write_tables(tmp_path, fact_movies=facts))
    assert rows(result_df) == [(1, 1, 0.0), (2, 1, 0.0), (3, 1, 0.0)]
