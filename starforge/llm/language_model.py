"""Naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import ALPHANUMERIC_TABLE, chunk_slices, utf8_bytes
from starforge.llm.frames import deterministic_rand

_BUCKET_BITS = 16
_PSEUDO_COUNT = 0.1
_MAX_LANGUAGES = 250
_SPACE = ord(" ")
_LETTERS = np.array(
    [_SPACE if b in b"0123456789" else b for b in ALPHANUMERIC_TABLE], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of each trigram bucket, per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return each full text's log-likelihood per language, or zeros if it has no letters.

        Each byte appears in three trigrams, so the sum is divided by three to avoid overcounting.
        """
        text_indices, buckets = _hash_trigrams(texts)
        sums = [
            np.bincount(text_indices, row[buckets], len(texts))
            for row in self.log_probabilities
        ]
        return np.reshape(sums, (len(self.languages), len(texts))).T / 3


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 20_000
) -> LanguageModel:
    """Fit a trigram model on a sample of about ``docs_per_language`` full texts per ``lang``.

    Trigrams are counted per partition and then summed. Rows with no language or no letters are
    ignored; if none remain, the model has no languages. Raises ``ValueError`` if there are more
    than 250 languages.
    """
    labelled = docs.select("doc_id", F.lower("lang").alias("lang"), "text").where(
        "lang != ''"
    )
    doc_counts = labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {_MAX_LANGUAGES} languages.")
    sample_rates = [
        F.when(F.col("lang") == lang, docs_per_language / n_docs)
        for lang, n_docs in doc_counts
    ]
    sampled = labelled.where(
        deterministic_rand("doc_id") < F.coalesce(*sample_rates, F.lit(0.0))
    )
    partial_counts = sampled.dropna(subset="text").mapInArrow(
        _count_trigrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    smoothed = counts + _PSEUDO_COUNT
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Ignore unseen trigrams, which would bias scores towards the language with the least data.
    log_probabilities[:, ~counts.any(axis=0)] = 0
    return LanguageModel(
        tuple(languages.to_pylist()), log_probabilities.astype(np.float32)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], lang))
                .cast(pa.large_string())
            )
            for chunk in chunk_slices(texts):
                counts[lang] += np.bincount(
                    _hash_trigrams(texts[chunk])[1], minlength=1 << _BUCKET_BITS
                )
    for lang, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        langs = pa.repeat(pa.scalar(lang), len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": langs,
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )


def _hash_trigrams(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each trigram centred on a letter byte."""
    data, offsets = utf8_bytes(texts)
    letters = np.insert(_LETTERS[data], offsets, _SPACE).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)[
        : len(trigrams)
    ]
    is_letter = letters[1:-1] != _SPACE
    return text_indices[is_letter], trigrams[is_letter] * np.uint32(0x9E3779B1) >> (
        32 - _BUCKET_BITS
    )
