"""Tests that raked probabilities and the resulting sample match the target marginals."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.mixing import (
    Marginal,
    fit_mixture,
    mix_to_targets,
    with_tokens_and_topic,
)
from starforge.llm.raking import RakingParams, rake
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_dataframe,
    with_extra_columns,
)
from tests.support import rows

TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "lang": pa.string(),
        "topic": pa.int32(),
        "n_tokens": pa.int64(),
    }
)


def test_matches_three_marginals_simultaneously(spark):
    rng, input_rows = Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "code" else [6, 4])[0]
        input_rows.append((doc_id, source, lang, rng.randrange(2), rng.randint(1, 400)))
    targets = {
        "source": {"web": 0.5, "books": 0.3, "code": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.4, "1": 0.6},
    }
    marginals = [Marginal(column, shares) for column, shares in targets.items()]
    mixed_pdf = (
        mix_to_targets(
            make_dataframe(spark, TOKEN_COUNT_SCHEMA, input_rows), marginals, 0.3
        )
        .toArrow()
        .to_pandas()
    )

    token_budget = 0.3 * mixed_pdf.n_tokens.sum()
    for column, shares in targets.items():
        values = mixed_pdf[column].astype(str)
        expected_shares = (mixed_pdf.n_tokens * mixed_pdf.probability).groupby(
            values
        ).sum() / token_budget
        sampled_shares = (mixed_pdf.n_tokens * mixed_pdf.sampled).groupby(
            values
        ).sum() / token_budget
        assert expected_shares.to_dict() == pytest.approx(shares, abs=1e-6)
        assert sampled_shares.to_dict() == pytest.approx(shares, abs=0.03)
    assert mixed_pdf.probability.between(0, 1).all()


def test_raking_preserves_odds_ratio():
    tokens = np.array([40.0, 10, 20, 30])
    equal_shares = np.array([0.5, 0.5])
    weights, gap = rake(
        tokens,
        [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])],
        [equal_shares] * 2,
        0.2,
    )
    a, b, c, d = tokens * weights
    assert gap < 1e-8
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((10, 10, 6))


def test_raking_caps_weights_and_redistributes_shortfall():
    shares = np.array([0.5, 0.4, 0.1])
    weights, _ = rake(np.array([5.0, 100, 95]), [np.arange(3)], [shares], 0.5)
    assert weights == pytest.approx([1, 0.76, 0.2])


def test_raking_reports_gap_for_conflicting_targets():
    category_codes = np.arange(2)
    shares = [np.array([0.9, 0.1]), np.array([0.1, 0.9])]
    assert rake(np.array([50.0, 50]), [category_codes, category_codes], shares, 0.1)[
        1
    ] == pytest.approx(0.8)


def test_unlisted_and_null_values_share_one_bucket(spark):
    tokens_by_source = {"big": 900, "a": 100, "b": 100, None: 100}
    docs_df = make_dataframe(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(0, source, None, None, n) for source, n in tokens_by_source.items()],
    )
    mixture = fit_mixture(docs_df, [Marginal("source", {"big": 0.5})], 0.25)
    assert sorted(mixture.cells.collect(), key=lambda cell: cell.n_tokens) == [
        (None, 300, pytest.approx(1 / 2)),
        ("big", 900, pytest.approx(1 / 6)),
    ]


def test_matches_per_source_targets_at_high_cardinality(spark):
    input_rows = [(n, f"host{n}", "en", 0, (100 + n) ** 2) for n in range(3000)]
    mixed_table = mix_to_targets(
        make_dataframe(spark, TOKEN_COUNT_SCHEMA, input_rows), token_fraction=0.01
    ).toArrow()
    tokens = mixed_table["n_tokens"].to_numpy()
    targets = 0.01 * tokens.sum() * np.sqrt(tokens) / np.sqrt(tokens).sum()
    assert tokens * mixed_table["probability"].to_numpy() == pytest.approx(targets)


def test_distributed_raking_matches_local_raking(spark):
    rng = Random(2)
    input_rows = [
        (
            n,
            rng.choice([None, "hot", f"host{n % 40}"]),
            rng.choice(["en", "de", "xx"]),
            0,
            n,
        )
        for n in range(400)
    ]
    docs_df = make_dataframe(spark, TOKEN_COUNT_SCHEMA, input_rows)
    marginals = [
        Marginal("source", exponent=0.3),
        Marginal("lang", {"en": 0.6, "de": 0.4}),
    ]
    local, distributed = (
        fit_mixture(
            docs_df, marginals, 0.3, RakingParams(max_sweeps=2, max_local_bytes=n_bytes)
        )
        for n_bytes in (1 << 20, 0)
    )
    expected = {cell[:2]: cell.probability for cell in local.cells.collect()}
    assert {
        cell[:2]: cell.probability for cell in distributed.cells.collect()
    } == pytest.approx(expected)
    assert distributed.gap == pytest.approx(local.gap)
    assert {lang for _, lang in expected} == {"en", "de"}
    assert min(expected.values()) < max(expected.values()) == 1


def test_handles_nulls_duplicates_and_extra_columns(spark):
    input_rows = [(1, None, None, None, 10)] * 4 + [(None, None, None, None, 10)]
    input_rows += [(2, "web", "en", 1, 0), (3, "web", "en", 1, None)]
    docs_df = with_extra_columns(
        make_dataframe(spark, TOKEN_COUNT_SCHEMA, input_rows),
        "pull",
        "value",
        "probability",
    )
    mixed_df = mix_to_targets(docs_df)
    probabilities = rows(mixed_df.select("doc_id", "probability"))
    assert probabilities == [(None, 0.6), *[(1, 0.6)] * 4, (2, 0.0), (3, 0.0)]
    assert mixed_df.where("doc_id = 1").select("sampled").distinct().count() == 1
    assert_extra_columns_preserved(mixed_df, "pull", "value")


def test_handles_empty_table(spark):
    assert rows(mix_to_targets(make_dataframe(spark, TOKEN_COUNT_SCHEMA, []))) == []


def test_topic_uses_keyword_from_full_text(spark):
    texts = [
        "Volcanoes, volcanoes! Elephants.",
        "a " * 400_000 + "volcanoes",
        "a b",
        "",
        None,
    ]
    actual = rows(
        with_tokens_and_topic(make_documents(spark, texts), n_topics=1000).drop("text")
    )
    assert [n_tokens for _, n_tokens, _ in actual] == [3, 400_001, 2, 0, 0]
    topic = actual[0][2]
    assert topic is not None and [row[2] for row in actual] == [
        topic,
        topic,
        None,
        None,
        None,
    ]


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="Shares of lang"):
        Marginal("lang", {"en": 0.7, "de": 0.7})
