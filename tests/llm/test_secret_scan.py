"""Tests for secret scanning: base patterns, network gradients and held-out performance.

All credentials in this file are synthetic test data.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.boosted_trees import sigmoid
from starforge.llm.char_network import CharNetwork, Sample, initialize_weights
from starforge.llm.queries import secret_spans
from starforge.llm.secret_scan import (
    BASE_KINDS,
    calibrate,
    find_candidate_spans,
    fit_secret_model,
    find_recall_threshold,
    scan_secrets,
)
from starforge.llm.starter_findings import generate_synthetic_findings
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [*"=: '\"é😀ſ", "Token", "ecret", "API_key", "AKIA", "12" * 4, "abc"]
SAMPLES = [
    Sample("key = ", "aB3dE5gH", " and"),
    Sample("", "é", ""),
    Sample("x" * 40, "01", "y"),
]


def find_reference_spans(text, group=1):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [(assignment_pattern, 6), ("(AKIA[A-Z0-9]+)", 20), ("([0-9a-f]+)", 24)]
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        generate_synthetic_findings(make_documents(spark, map(prose, range(100))))
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments) * 3
    [spans] = find_candidate_spans(pa.array([text]))
    assert [span for span in spans if span.kind in BASE_KINDS] == find_reference_spans(
        text
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight + 0.01 * rng.standard_normal(weight.shape)
        for name, weight in initialize_weights(rng).items()
    }
    output_gradients = np.array([1.0, -2.0, 0.5])
    log_odds, backward = CharNetwork(weights).forward(SAMPLES)
    for name, gradient in backward(output_gradients).items():
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed_log_odds, _ = CharNetwork(
            {**weights, name: weights[name] + perturbation}
        ).forward(SAMPLES)
        assert (perturbed_log_odds - log_odds) @ output_gradients == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_batch_scores_match_individual_scores():
    network = CharNetwork(initialize_weights(np.random.default_rng(0)))
    individual_scores = [network.log_odds([sample])[0] for sample in SAMPLES]
    assert network.log_odds(SAMPLES) == pytest.approx(individual_scores, abs=1e-5)


def test_calibration_recovers_true_odds_and_threshold_meets_min_recall():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 6, 40_000)
    is_secret = rng.random(len(log_odds)) < sigmoid(0.5 * log_odds - 1)
    assert calibrate(log_odds, is_secret) == pytest.approx((0.5, -1), abs=0.05)
    assert 0.08 < find_recall_threshold(np.linspace(0, 1, 1000), min_recall=0.9) < 0.1
    assert find_recall_threshold(np.full(10, 0.99), min_recall=0.9) == 0.5


def test_recall_and_false_positive_rate_on_held_out_findings(spark, model):
    findings = rows(
        generate_synthetic_findings(
            make_documents(spark, map(prose, range(200, 250))), 3000, seed=9
        )
    )
    flagged = (
        model.probabilities([Sample(*row[:3]) for row in findings]) >= model.threshold
    )
    is_secret = np.array([row[3] for row in findings])
    assert flagged[is_secret].mean() >= 0.97
    assert flagged[~is_secret].mean() <= 0.03


def test_network_detects_secrets_missed_by_base_patterns(spark, model):
    secrets = {
        "push it with {} to the server": "ghp_u8Kq2LmZx7Rt4VbN9cWd3EfH6jYs1PaG5oTi",
        "Authorization: Bearer {}": "Zk3pQ9vXr2LtB7mWc4YhN8sD1gJf6AeU",
        "open mysql://admin:{}@db.example.com": "Tr4ub7Xq9z",
        'signing_key = "{}"': "9F3A71C0B2E84D56A1C7",
    }
    benign_texts = [
        'request_id = "9F3A71C0B2E84D56A1C7"',
        "see AbstractConnectionFactoryBuilder and library/config/Default2.py",
        "write to ann.34@mail7.example.com about the basic principles",
    ]
    texts = [context.format(value) for context, value in secrets.items()] + benign_texts
    redacted = rows(
        scan_secrets(make_documents(spark, texts), model)["doc_id", "redacted_text"]
    )
    masked_texts = [context.format("[SECRET]") for context in secrets]
    assert [text for _, text in redacted] == masked_texts + benign_texts


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    multi_match_text = f"😀 token: {'ab' * 12};"
    filler = "word " * 200_000
    input_rows = [
        (None, "secret=changeme"),
        (1, None),
        (2, ""),
        (3, multi_match_text),
        (3, multi_match_text),
    ]
    input_rows.append((4, filler + "0" * 100_000))
    scanned_df = scan_secrets(
        with_extra_columns(make_documents(spark, input_rows), "findings"),
        model,
        mask="*",
    )
    assert rows(
        scanned_df.select("doc_id", "redacted_text", "findings.kind", "findings.start")
    ) == [
        (None, "secret=*", ["assign"], [7]),
        (1, None, [], []),
        (2, "", [], []),
        *[(3, "😀 token: *;", ["assign", "hex"], [9, 9])] * 2,
        (4, filler + "*", ["hex"], [len(filler)]),
    ]
    assert_extra_columns_preserved(scanned_df)


def test_handles_empty_tables(spark, model):
    assert rows(scan_secrets(make_documents(spark, []), model)) == []
    findings_df = generate_synthetic_findings(make_documents(spark, []), 40)
    with pytest.raises(ValueError, match="more findings"):
        fit_secret_model(findings_df.where("is_secret"))


def test_stored_documents_yield_all_base_spans_and_few_extra_spans(spark, medium):
    texts = (
        pq.read_table(f"{medium}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = rows(secret_spans(spark, medium))
    n_docs_with_extra_spans = 0
    for text, (_, *counts, digest, reported_spans) in zip(texts, actual, strict=True):
        spans = find_reference_spans(text, group=0)
        base_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(reported_spans.split(","))
        n_docs_with_extra_spans += reported_spans != ",".join(base_spans)
    assert n_docs_with_extra_spans <= 0.005 * len(texts)


def test_reported_spans_cover_full_assignments_and_are_sorted_by_start(spark, tmp_path):
    texts = [
        f"😀 Token = '{'ab' * 12}'",
        f"AKIA{'X' * 16}SECRET=changeme",
        "token=short",
        None,
    ]
    table = pa.table({"doc_id": range(104), "text": [*texts, *map(prose, range(100))]})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = ["assign:2:35,hex:11:35", "access:0:26,assign:20:35", "", ""]
    for (*_, digest, reported_spans), base_spans in zip(
        rows(secret_spans(spark, str(tmp_path))), expected
    ):
        assert digest == sha256(base_spans.encode()).hexdigest()
        assert (
            ",".join(
                span
                for span in reported_spans.split(",")
                if span.startswith(BASE_KINDS)
            )
            == base_spans
        )
