"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark sums tokens per cell (combination of values), with no limit on cardinality. Iterative
proportional fitting (raking) then adjusts one weight per cell until every marginal is met, and each
document is sampled with its cell's weight as the probability. Documents are not shuffled as long as
Spark can broadcast the weights; otherwise, adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import ALPHANUMERIC_TABLE, split_words, make_text_udf
from starforge.llm.frames import join_results, deterministic_rand, expand_struct
from starforge.llm.raking import RakingParams, rake_table
from starforge.scratch import materialize, scratch_scope

_PROFILE = pa.struct([("n_tokens", pa.int64()), ("topic", pa.int32())])
_MIN_KEYWORD_BYTES = 7


@dataclass(frozen=True)
class Marginal:
    """The target distribution of sampled tokens over the values of one column.

    ``shares`` maps values, as strings, to target shares. Null and unlisted values form a catch-all
    group that gets the remaining share. Without ``shares``, each value's share is proportional to
    its token count raised to ``exponent``: 1 preserves the corpus distribution and 0 makes it
    uniform. In that case every value, including null, has its own target.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares and (
            min(self.shares.values()) < 0 or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"Shares of {self.column} must not be negative or add up to over 1."
            )

    def value(self) -> Column:
        """Return a document's grouping key as a string, or null for the catch-all group."""
        value = F.col(self.column).cast("string")
        return (
            value
            if self.shares is None
            else F.when(value.isin(list(self.shares)), value)
        )

    def share(self, value: Column, n_tokens: Column) -> Column:
        """Return the unnormalized target share for a value with ``n_tokens`` tokens."""
        if self.shares is None:
            return F.pow(n_tokens, self.exponent)
        explicit_shares = [
            F.when(value == name, float(share)) for name, share in self.shares.items()
        ]
        return F.coalesce(
            *explicit_shares,
            F.lit(max(0.0, round(1.0 - sum(self.shares.values()), 12))),
        )


# Upweight underrepresented sources, languages and topics.
BALANCED_MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.7),
)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities.

    ``cells`` has one row per combination of values to sample, with its ``n_tokens`` and
    ``probability``. ``gap`` is the maximum deviation from a feasible target, as a share of the
    sample; it stays large if targets conflict.
    """

    marginals: Sequence[Marginal]
    cells: DataFrame
    gap: float


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to documents that lack both columns.

    Each word counts as a token. The topic is a hash of the text's keyword (its most frequent long
    word), so texts on the same subject share a topic. A text with no long word has a null topic,
    and a null or empty text also has no tokens.
    """

    def profile_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        doc_terms = words.owners << 32 | (words.hashes() >> np.uint64(32)).astype(
            np.int64
        )
        doc_terms, counts = np.unique(
            doc_terms[words.lengths() >= _MIN_KEYWORD_BYTES], return_counts=True
        )
        keyword = np.zeros(len(texts), np.int64)
        np.maximum.at(keyword, doc_terms >> 32, counts << 32 | doc_terms & 0xFFFFFFFF)
        topics = pa.array(
            (keyword & 0xFFFFFFFF) % n_topics, pa.int32(), mask=keyword == 0
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), topics], fields=_PROFILE
        )

    return expand_struct(docs, make_text_udf(profile_texts, _PROFILE)("text"))


def mix_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal] = BALANCED_MARGINALS,
    token_fraction: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Fit the target mixture and add each document's ``probability`` and ``sampled`` flag.

    ``docs`` must have ``doc_id``, ``n_tokens`` and each marginal's column. The expected sample size
    is ``token_fraction`` of all tokens. Sampling is without replacement: a value with fewer tokens
    than its target is included in full, and the shortfall is redistributed proportionally.

    The random draw depends only on ``doc_id`` and ``seed``, so duplicate rows share the same draw,
    as do rows with a null id. Rows with null or zero ``n_tokens`` have probability zero. Documents
    are never split or truncated. Empty input produces an empty result, and other columns pass
    through unless an output column has the same name.
    """
    return sample_mixture(docs, fit_mixture(docs, marginals, token_fraction), seed)


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_fraction: float,
    raking: RakingParams = RakingParams(),
) -> Mixture:
    """Aggregate token counts in one pass and rake the cell weights to match the marginals."""
    if not 0 < token_fraction <= 1:
        raise ValueError("token_fraction must be above 0 and at most 1.")
    marginals_by_key = {f"value_{i}": marginal for i, marginal in enumerate(marginals)}
    group_keys = [
        marginal.value().alias(key) for key, marginal in marginals_by_key.items()
    ]
    token_sum = F.sum("n_tokens")
    with scratch_scope(docs.sparkSession) as keep:
        grouped = docs.where(F.col("n_tokens") > 0).groupBy(*group_keys)
        totals = materialize(grouped.agg(token_sum.alias("n_tokens")))
        shares = {
            key: totals.groupBy(key).agg(
                marginal.share(F.col(key), token_sum).alias("share")
            )
            for key, marginal in marginals_by_key.items()
        }
        cells, gap = rake_table(totals, shares, token_fraction, raking)
        columns = [marginal.column for marginal in marginals]
        return Mixture(
            marginals, keep(cells.toDF(*columns, "n_tokens", "probability")), gap
        )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``probability`` and ``sampled``; combinations unseen during fitting are not sampled."""
    join_keys = {marginal.column: marginal.value() for marginal in mixture.marginals}
    joined, result_col = join_results(docs, mixture.cells, join_keys)
    probability = F.coalesce(
        F.when(F.col("n_tokens") > 0, F.col(result_col).probability), F.lit(0.0)
    )
    is_sampled = deterministic_rand("doc_id", seed=seed) < probability
    return joined.withColumns({"probability": probability, "sampled": is_sampled}).drop(
        result_col
    )
