"""Tests for text statistics against hand-computed values and boosted trees on held-out data."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.llm.boosted_trees import BoostingParams, fit_boosted_trees, sigmoid
from starforge.llm.quality import fit_quality_model, score_quality
from starforge.llm.queries import quality_scores
from starforge.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_junk_text,
    prose,
    make_dataframe,
    with_extra_columns,
)
from tests.support import rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_statistics_are_computed_independently_per_text():
    texts = pa.array(
        ["skipped", "a b", "A b a b.\nA b a b.\né", "", "a b"], pa.large_string()
    )
    stats = compute_text_statistics(texts[1:])
    expected = {
        "n_bytes": 20,
        "n_words": 9,
        "n_lines": 3,
        "upper_case_share": 2 / 20,
        "non_ascii_share": 2 / 20,
        "mean_word_length": 12 / 9,
        "repeated_word_share": 5 / 9,
        "top_word_share": 3 / 9,
        "repeated_3gram_share": 2 / 9,
        "repeated_5gram_share": 0,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[2] == 0 and values[0] == values[3] for values in stats.values())


def test_text_length_does_not_inflate_repeated_word_share():
    stats = compute_text_statistics(
        pa.array([prose(1, 1000), prose(2, 100_000)], pa.large_string())
    )
    short_text_share, long_text_share = stats["repeated_word_share"]
    assert long_text_share == pytest.approx(short_text_share, abs=0.03)


def test_trees_learn_interaction_and_scores_match_recursive_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = ((points[:, 0] > 0.2) != (points[:, 1] > -0.3)).astype(float)
    ensemble = fit_boosted_trees(
        points[:3000], labels[:3000], BoostingParams(n_trees=30, depth=3)
    )
    scores = ensemble.probabilities(points[3000:])
    assert np.mean((scores >= 0.5) == labels[3000:]) > 0.97

    def get_leaf_value(point, tree, node=0):
        if node >= 7:
            return ensemble.leaves[tree, node - 7]
        goes_right = (
            point[ensemble.features[tree, node]] > ensemble.thresholds[tree, node]
        )
        return get_leaf_value(point, tree, 2 * node + 1 + goes_right)

    leaf_sums = [
        sum(get_leaf_value(point, tree) for tree in range(30))
        for point in points[3000:3050]
    ]
    assert scores[:50] == pytest.approx(sigmoid(ensemble.base + np.array(leaf_sums)))


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    scores = rows(quality_scores(spark, medium))
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in scores
    )
    held_out_predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in scores if held_out
    }
    labels = pq.read_table(f"{medium}/labels.parquet").to_pandas()
    held_out = labels.doc_id.isin(held_out_predictions)
    assert (labels.doc_id.map(held_out_predictions) == labels.quality)[
        held_out
    ].mean() > 0.92

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert rows(quality_scores(spark, str(tmp_path))) == scores


def test_handles_edge_case_rows_and_extra_columns(spark):
    training_df = make_documents(
        spark, [*(make_junk_text(n) if n % 2 else prose(n) for n in range(200)), None]
    )
    labels = [(n, 1 - n % 2) for n in range(201)] * 2 + [(0, None), (None, 0), (999, 0)]
    model = fit_quality_model(
        with_extra_columns(training_df.union(training_df), "quality"),
        make_dataframe(spark, LABEL_SCHEMA, labels),
        150,
    )
    input_rows = [
        (None, prose(300)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, make_junk_text(301)),
        (4, make_junk_text(301)),
    ]
    input_rows.append((5, prose(302) + " BUY!!" * 200_000))
    scored_df = score_quality(
        with_extra_columns(make_documents(spark, input_rows), "score"), model
    )
    actual = rows(scored_df.select("doc_id", "predicted", "score"))
    assert [predicted for _, predicted, _ in actual] == [1, 0, 0, 0, 0, 0, 0]
    assert [score for _, _, score in actual[1:4]] == [0, 0, 0] and actual[4] == actual[
        5
    ]
    assert_extra_columns_preserved(scored_df)


def test_handles_empty_tables(spark):
    model = fit_quality_model(
        make_documents(spark, []), make_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert rows(score_quality(make_documents(spark, ["text"]), model)) == [
        (0, "text", 0.5, 1)
    ]
    assert rows(score_quality(make_documents(spark, []), model)) == []
