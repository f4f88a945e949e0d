"""Binary vector quantization with an error bound, based on RaBitQ (Gao and Long, SIGMOD 2024).

Each unit vector is randomly rotated and encoded as the sign bits of its components. Combined with
a stored correction factor (the inner product of the code and the vector), a code gives an unbiased
estimate of the cosine similarity to any other vector, with known variance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_BITS = 64
_PROBE_STEPS = 127


@dataclass(frozen=True)
class QuantizedVectors:
    """A batch of quantized vectors, one per row.

    ``signs`` holds the packed sign bits and ``factor`` the correction factor. ``probe`` is the
    rotated vector quantized to int8 with scale ``step``, used as the query against other codes.
    """

    signs: np.ndarray
    factor: np.ndarray
    probe: np.ndarray
    step: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(
            self.signs[rows], self.factor[rows], self.probe[rows], self.step[rows]
        )


def random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniform rotation, padding the output dimension to a multiple of 8 (at least 64)."""
    n_bits = max(_MIN_BITS, -(-n_dimensions // 8) * 8)
    gaussian = np.random.default_rng(seed).standard_normal((n_bits, n_dimensions))
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors in double precision without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(unit_vectors: np.ndarray, rotation: np.ndarray) -> QuantizedVectors:
    """Rotate and quantize unit vectors."""
    rotated = unit_vectors @ rotation
    factor = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    step = np.abs(rotated).max(axis=1) / _PROBE_STEPS
    probe = np.rint(rotated / step[:, None]).astype(np.int8)
    signs = np.packbits(rotated > 0, axis=1)
    return QuantizedVectors(
        signs, factor.astype(np.float32), probe, step.astype(np.float32)
    )


def estimate_cosines(codes: QuantizedVectors, probes: QuantizedVectors) -> np.ndarray:
    """Estimate pairwise cosine similarities between the rows of ``codes`` and ``probes``."""
    signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
    corrected = signs / (codes.factor[:, None] * signs.shape[1] ** 0.5)
    return corrected @ (probes.probe * probes.step[:, None]).T


def may_reach_threshold(
    codes: QuantizedVectors,
    probes: QuantizedVectors,
    min_cosine: float,
    n_deviations: float,
) -> np.ndarray:
    """Flag pairs whose upper confidence bound is at least ``min_cosine``, which must be positive.

    The error comes from the probe's component orthogonal to the encoded vector, which is small
    for pairs that reach ``min_cosine``. Quantizing the probe adds a small rounding error.
    """
    n_bits = 8 * codes.signs.shape[1]
    code_variance = (
        np.maximum(1 - codes.factor**2, 0) * (1 - min_cosine**2) / (n_bits - 1)
    )
    rounding_variance = probes.step.max(initial=0) ** 2 / 12
    margin = n_deviations * np.sqrt(code_variance + rounding_variance) / codes.factor
    return estimate_cosines(codes, probes) >= (min_cosine - margin)[:, None]
