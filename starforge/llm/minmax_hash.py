"""Word shingling and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
permutation. Their mean has lower variance than that of two minima, since they never come from the
same element.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from starforge.llm.batches import (
    LOWERCASE_TABLE,
    list_array,
    splitmix64,
    split_words,
    make_text_udf,
)

_HASHES_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "buckets": _HASHES_TYPE}
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a signature into ``n_bands`` bands of ``band_size`` values."""

    n_bands: int
    band_size: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, max_bands: int = 40
    ) -> Banding:
        """Choose the largest band size that meets the target ``miss_rate`` at ``similarity``."""
        for band_size in range(16, 0, -1):
            band_miss_rate = 1 - similarity**band_size
            n_bands = (
                ceil(log(miss_rate) / log(band_miss_rate)) if band_miss_rate else 1
            )
            if n_bands <= max_bands:
                break
        return cls(n_bands + n_bands % 2, band_size)


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        return list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    return make_text_udf(hash_shingles, _HASHES_TYPE)(text)


def sketch(text: Column | str, shingle_size: int, banding: Banding) -> Column:
    """Return the size, 128-bit fingerprint and per-band LSH buckets of a text's shingle set."""
    n_bands = banding.n_bands
    band_size = banding.band_size

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        bands = compute_signatures(sets, n_bands * band_size // 2).reshape(
            len(sets), n_bands, band_size
        )
        buckets = np.arange(n_bands, dtype=np.uint64)
        for offset in range(band_size):
            buckets = splitmix64(buckets * _ODD_MULTIPLIER + bands[:, :, offset])
        fields = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                pa.binary(),
            ),
            list_array(buckets.ravel().view(np.int64), np.full(len(sets), n_bands)),
        ]
        return pa.StructArray.from_arrays(fields, fields=_SKETCH_TYPE)

    return make_text_udf(compute_sketches, _SKETCH_TYPE)(text)


def shingle_sets(texts: pa.LargeStringArray, shingle_size: int) -> list[np.ndarray]:
    """Hash each text's distinct shingles of ``shingle_size`` words.

    A text with fewer words produces one shingle, and an empty text produces none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    # Zero-pad each text to complete short shingles and keep shingles from crossing text boundaries.
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[np.arange(len(words.ids)) + words.owners * shingle_size] = words.hashes()
    combined = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        combined = combined * _ODD_MULTIPLIER + padded[offset : offset + len(combined)]
    shingles = splitmix64(combined)

    starts = np.cumsum(words.counts + shingle_size) - (words.counts + shingle_size)
    ends = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return each set's per-permutation minima followed by its maxima, or zeros if it is empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    elements = np.concatenate(sets).astype(np.uint32)
    # An odd multiplier permutes the 32-bit integers, and the elements are already uniform.
    multipliers = (
        splitmix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((2, n_permutations, len(sets)), np.uint32)
    for i, multiplier in enumerate(multipliers):
        permuted = elements * multiplier
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(sets)).T


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
