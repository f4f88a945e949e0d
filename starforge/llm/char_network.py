"""A small character-level CNN, in NumPy, that scores a candidate in its context.

Characters are embedded and convolved, then max- and mean-pooled separately over the left context,
the candidate and the right context. A hidden layer maps the pooled features to log-odds.
Variable-length samples are concatenated, which avoids padding them to the longest.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starforge.llm.boosted_trees import sigmoid

CHARS_BEFORE, CHARS_AFTER = 28, 10

_N_CODES = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_PADDING = "\0" * (_KERNEL // 2)
_SCORING_BATCH_SIZE = 256

type _Weights = dict[str, np.ndarray]


class Sample(NamedTuple):
    """A candidate with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN with weights keyed by name."""

    weights: _Weights

    def log_odds(self, samples: Sequence[Sample]) -> np.ndarray:
        """Score samples in batches. Each sample's ``value`` must be non-empty."""
        starts = range(0, len(samples), _SCORING_BATCH_SIZE)
        scores = [
            self.forward(samples[start : start + _SCORING_BATCH_SIZE])[0]
            for start in starts
        ]
        return np.concatenate([np.zeros(0), *scores])

    def forward(
        self, samples: Sequence[Sample]
    ) -> tuple[np.ndarray, Callable[..., _Weights]]:
        """Return log-odds and a backward function that maps their gradients to weight gradients."""
        w = self.weights
        codes, sizes = _encode(samples)
        starts = np.cumsum(sizes) - sizes
        scales = (1 / sizes[:, None]).astype(w["filters"].dtype)
        windows = w["embedding"][sliding_window_view(codes, _KERNEL)].reshape(
            sizes.sum(), -1
        )
        conv = np.maximum(windows @ w["filters"] + w["filter_bias"], 0)
        maxima = np.maximum.reduceat(conv, starts)
        means = np.add.reduceat(conv, starts) * scales
        pooled = np.hstack([maxima, means]).reshape(len(samples), -1)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)

        def backward(d_output: np.ndarray) -> _Weights:
            d_hidden = (
                d_output[:, None].astype(hidden.dtype) * w["output"] * (hidden > 0)
            )
            d_maxima, d_means = np.hsplit(
                (d_hidden @ w["hidden"].T).reshape(len(sizes), -1), 2
            )
            is_max = (conv == np.repeat(maxima, sizes, axis=0)).astype(conv.dtype)
            d_maxima = d_maxima / np.add.reduceat(is_max, starts)
            d_conv = np.repeat(d_maxima, sizes, axis=0) * is_max
            d_conv = (d_conv + np.repeat(d_means * scales, sizes, axis=0)) * (conv > 0)
            d_windows = (d_conv @ w["filters"].T).reshape(-1, _KERNEL, _EMBEDDING)
            d_embedded = np.zeros((len(codes), _EMBEDDING), conv.dtype)
            for offset in range(_KERNEL):
                d_embedded[offset : offset + len(d_windows)] += d_windows[:, offset]
            d_embedding_table = [
                np.bincount(codes, column, _N_CODES) for column in d_embedded.T
            ]
            return {
                "embedding": np.column_stack(d_embedding_table),
                "filters": windows.T @ d_conv,
                "filter_bias": d_conv.sum(axis=0),
                "hidden": pooled.T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": hidden.T @ d_output,
                "output_bias": d_output.sum(keepdims=True),
            }

        return hidden @ w["output"] + w["output_bias"], backward


def train_network(
    samples: Sequence[Sample],
    labels: np.ndarray,
    n_steps: int = 800,
    batch_size: int = 48,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> CharNetwork:
    """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = CharNetwork(initialize_weights(rng))
    moment1 = {name: np.zeros_like(weight) for name, weight in network.weights.items()}
    moment2 = {name: np.zeros_like(weight) for name, weight in network.weights.items()}
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(samples), size=batch_size)
        log_odds, backward = network.forward([samples[i] for i in batch])
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * (1 - step / (n_steps + 1)) * bias_correction
        for name, gradient in backward(
            (sigmoid(log_odds) - labels[batch]) / batch_size
        ).items():
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            network.weights[name] -= (
                step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
            )
    return network


def initialize_weights(rng: np.random.Generator) -> _Weights:
    """Initialize random weights, with similar embeddings within digits, lowercase and uppercase."""

    def init_layer(n_inputs: int, *shape: int) -> np.ndarray:
        return rng.standard_normal((n_inputs, *shape)) / n_inputs**0.5

    embedding = 0.7 * rng.standard_normal((_N_CODES, _EMBEDDING))
    for char_class in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        embedding[list(char_class.encode())] += 0.7 * rng.standard_normal(_EMBEDDING)
    weights = {
        "embedding": embedding,
        "filters": init_layer(_KERNEL * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": init_layer(len(Sample._fields) * 2 * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": init_layer(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def _encode(samples: Sequence[Sample]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated ASCII codes and segment lengths, with padding to separate samples."""
    segments = [
        segment
        for before, value, after in samples
        for segment in (
            _PADDING + before[-CHARS_BEFORE:],
            value,
            after[:CHARS_AFTER] + _PADDING,
        )
    ]
    text = "".join([_PADDING, *segments, _PADDING]).encode("ascii", errors="replace")
    return np.frombuffer(text, np.uint8), np.array(
        [len(segment) for segment in segments]
    )
