"""Bayesian language identification for web pages using text, markup and URL signals.

A page's posterior is the product of three terms:

* the likelihood of its main text;
* the likelihood of the language declared in its markup, estimated from crawl-wide agreement between
  declarations and text, since templates often declare the wrong language;
* a hierarchical prior from the other pages on its host. The host is smoothed towards the rest of
  its domain, the domain towards the rest of its top-level domain (TLD), and the TLD towards the
  crawl-wide distribution and the TLD's default language.

The text likelihood dominates for long texts; the other terms disambiguate short and empty ones.
Only a few numbers per page are stored and shuffled, and every sum uses map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import list_array, make_text_udf
from starforge.llm.html_extraction import extract_main_text
from starforge.llm.language_model import LanguageModel
from starforge.llm.url_filter import url_host
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Country-code TLDs grouped by their default language.
_COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "de": "at ch de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Assumed accuracy of a TLD or declared language before observing the crawl.
_TRUST = 0.8
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
_DECLARATIONS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*?(?:content-language|og:locale["'\s]))"""
    r"""[^<>]*?content\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    The result also includes ``host``, ``declared_language`` and ``text_language`` (the text-only
    prediction); other input columns are ignored. ``smoothing`` is the weight of each level's prior,
    as a pseudo-count of pages.

    A null URL, null HTML or a declared language the model does not support provides no signal. A
    page with no signal gets ``und`` and null confidence, as does every page if the model has no
    languages. Ties are broken alphabetically. Duplicate rows are preserved, and each counts towards
    its host's prior. Texts are never truncated, and empty input produces an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive.")
    languages = model.languages or (UNDETERMINED,)
    with scratch_scope(pages.sparkSession) as keep:
        signals = materialize(_extract_signals(pages, model, languages))
        global_prior, confusion_matrix = _compute_crawl_statistics(
            signals, languages, smoothing
        )
        host_priors = _compute_host_priors(signals, languages, global_prior, smoothing)

        other_votes = F.zip_with(
            "votes", "vote", lambda host_total, page_vote: host_total - page_vote
        )
        prior = F.coalesce(
            _smooth_votes(other_votes, F.col("prior"), smoothing),
            F.lit(global_prior.tolist()),
        )
        declared_likelihoods = [
            F.when(F.col("declared_language") == language, F.lit(likelihoods.tolist()))
            for language, likelihoods in zip(languages, confusion_matrix)
        ]
        declared_likelihoods = F.coalesce(
            *declared_likelihoods, F.lit([1.0] * len(languages))
        )
        log_context = F.zip_with(
            prior, declared_likelihoods, lambda p, likelihood: F.log(p * likelihood)
        )
        log_joint = F.zip_with("log_likelihoods", log_context, lambda x, y: x + y)
        scored = null_safe_join(signals, host_priors, ["host"]).withColumn(
            "joint", log_joint
        )

        has_signal = F.isnotnull("text_language") | F.isnotnull("votes")
        has_signal |= F.col("declared_language").isin(*languages)
        has_signal &= F.lit(bool(model.languages))
        return keep(
            scored.select(
                "page_id",
                "url",
                "host",
                "declared_language",
                "text_language",
                F.when(has_signal, _most_likely_language(F.col("joint"), languages))
                .otherwise(UNDETERMINED)
                .alias("language"),
                F.when(has_signal, F.array_max(_softmax(F.col("joint")))).alias(
                    "confidence"
                ),
            )
        )


def _extract_signals(
    pages: DataFrame, model: LanguageModel, languages: Sequence[str]
) -> DataFrame:
    """Extract each page's host, declared language, log-likelihoods and text-only soft ``vote``."""

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = (
            model.log_likelihoods(texts)
            if model.languages
            else np.zeros((len(texts), 1))
        )
        return list_array(scores.ravel(), np.full(len(texts), len(languages)))

    tags = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    ]
    signals = extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id",
        "url",
        F.regexp_replace(url_host("url"), r"^.*@|\.?(:\d*+)?$", "").alias("host"),
        F.lower(F.coalesce(*tags)).alias("declared_language"),
        make_text_udf(score_texts, pa.list_(pa.float64()))("text").alias(
            "log_likelihoods"
        ),
    )
    log_likelihoods = F.col("log_likelihoods")
    has_text = F.array_min(log_likelihoods) < 0
    return signals.withColumns(
        {
            "text_language": F.when(
                has_text, _most_likely_language(log_likelihoods, languages)
            ),
            "vote": F.when(has_text, _softmax(log_likelihoods)).otherwise(
                F.lit([0.0] * len(languages))
            ),
        }
    )


def _compute_crawl_statistics(
    signals: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global prior and the likelihood of each declaration (row) by language (column)."""
    n = len(languages)
    # Row 0 holds pages that declare no supported language.
    row_index = F.zeroifnull(
        F.array_position(F.lit(list(languages)), F.col("declared_language"))
    )
    votes = np.zeros((n + 1, n))
    for declared_index, sums in (
        signals.groupBy(row_index).agg(_sum_votes("vote", n)).collect()
    ):
        votes[declared_index] = sums
    global_prior = (votes.sum(axis=0) + smoothing / n) / (votes.sum() + smoothing)
    smoothed_counts = votes[1:] + smoothing * (_TRUST * np.eye(n) + (1 - _TRUST) / n)
    return global_prior, smoothed_counts / smoothed_counts.sum(axis=0)


def _compute_host_priors(
    signals: DataFrame,
    languages: Sequence[str],
    global_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each host's summed page ``votes`` and a ``prior`` from pages on other hosts."""
    vote_sums = _sum_votes("votes", len(languages))
    hosts = (
        signals.where(F.col("host") != "")
        .groupBy("host")
        .agg(_sum_votes("vote", len(languages)))
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    hosts = materialize(hosts.withColumn("domain", domain))
    domains = hosts.groupBy("domain").agg(vote_sums)
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))

    tld_priors = [
        F.when(
            F.col("suffix").isin(_COUNTRY_TLDS[language].split()),
            F.lit((_TRUST * one_hot + (1 - _TRUST) * global_prior).tolist()),
        )
        for language, one_hot in zip(languages, np.eye(len(languages)))
        if language in _COUNTRY_TLDS
    ]
    level = domains.groupBy("suffix").agg(vote_sums)
    level = level.withColumn(
        "prior", F.coalesce(*tld_priors, F.lit(global_prior.tolist()))
    )
    for join_key, children in (("suffix", domains), ("domain", hosts)):
        parents = level.select(join_key, F.col("votes").alias("group_votes"), "prior")
        sibling_votes = F.zip_with(
            "group_votes", "votes", lambda parent, child: parent - child
        )
        level = null_safe_join(children, parents, [join_key], "inner")
        level = level.withColumn(
            "prior", _smooth_votes(sibling_votes, F.col("prior"), smoothing)
        )
    return level.select("host", "votes", "prior")


def _sum_votes(column: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)]).alias("votes")


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    """Return the Dirichlet posterior mean, clamping negative votes from rounding error to zero."""
    counts = F.zip_with(
        votes, prior, lambda n, p: F.greatest(n, F.lit(0.0)) + smoothing * p
    )
    return _normalize(counts)


def _softmax(logits: Column) -> Column:
    max_logits = F.array_repeat(F.array_max(logits), F.size(logits))
    return _normalize(
        F.zip_with(
            logits, max_logits, lambda logit, max_logit: F.exp(logit - max_logit)
        )
    )


def _normalize(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _most_likely_language(scores: Column, languages: Sequence[str]) -> Column:
    return F.lit(list(languages))[
        (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    ]
