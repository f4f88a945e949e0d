"""Document quality scoring with boosted trees over full-text statistics.

Executors extract features from a bounded sample of labelled documents, which are used to fit the
trees. Scoring is a single pass with no shuffle. A document's score depends only on its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import list_array, make_text_udf
from starforge.llm.boosted_trees import (
    BoostingParams,
    BoostedTreesModel,
    fit_boosted_trees,
)
from starforge.llm.frames import bounded_sample, expand_struct
from starforge.llm.text_statistics import compute_text_statistics
from starforge.scratch import materialize, scratch_scope


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTreesModel:
    """Fit a classifier for ``labels.quality`` (1 = good, 0 = bad) on at most ``max_rows`` texts.

    Null labels and labels with no matching document are ignored, and multiple labels for a document
    are averaged. Duplicate ids count once. With no training data, the model always predicts 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = _to_feature_matrix(compute_text_statistics(texts))
        return list_array(features.ravel(), np.full(len(features), features.shape[1]))

    valid_labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    with scratch_scope(docs.sparkSession):
        matched_targets = materialize(
            targets.join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_targets = F.broadcast(
            bounded_sample(matched_targets, max_rows, "doc_id")
        )
        statistics = make_text_udf(extract_features, pa.list_(pa.float32()))(
            "text"
        ).alias("statistics")
        featurized = (
            docs.select("doc_id", "text")
            .join(sampled_targets, "doc_id")
            .select("*", statistics)
        )
        deduplicated = featurized.groupBy("doc_id", "quality").agg(
            F.max("statistics").alias("row")
        )
        sample = deduplicated.toArrow().sort_by("doc_id")
    features = np.array(list(sample["row"].to_numpy()))
    return fit_boosted_trees(features, sample["quality"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: BoostedTreesModel, min_score: float = 0.5
) -> DataFrame:
    """Add a 0-to-1 ``score`` for each ``text``, and ``predicted``, 1 if ``score >= min_score``.

    Null, empty or blank texts score 0. Identical texts get the same score, and duplicate rows are
    preserved. Texts are never truncated. Empty input returns an empty result, and other columns
    pass through unless an output column has the same name.
    """

    def predict(texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        return pa.array(
            model.probabilities(_to_feature_matrix(statistics))
            * (statistics["n_words"] > 0)
        )

    score = make_text_udf(predict, pa.float64())("text")
    scored = expand_struct(docs, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _to_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(list(statistics.values())).astype(np.float32)
