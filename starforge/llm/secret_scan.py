"""Credential detection in documents.

Matches of the three base patterns are always reported. Much looser patterns generate additional
candidates, which a character-level network classifies using their surrounding context. Its output
is calibrated on held-out findings, which are also used to choose a threshold that meets a target
recall. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import decode_strings, make_text_udf
from starforge.llm.boosted_trees import sigmoid
from starforge.llm.char_network import (
    CHARS_AFTER,
    CHARS_BEFORE,
    CharNetwork,
    Sample,
    train_network,
)
from starforge.llm.frames import bounded_sample, expand_struct

BASE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"

# Longer candidates are scored in chunks of this size and take the maximum chunk probability.
_PIECE_CHARS = 128
_CALIBRATION_SHARE = 0.25
_RECALL_DEVIATIONS = 1.645

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    [("findings", pa.list_(_FINDING_TYPE)), ("redacted_text", pa.string())]
)


class _Pattern(NamedTuple):
    """A regex whose ``value`` group yields a span of ``kind`` if at least ``min_chars`` long."""

    kind: str
    expression: str
    min_chars: int


_BASE_PATTERNS = (
    _Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    _Pattern("access", r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    _Pattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)

# Candidate secrets, in order of precedence: a private key body, a password in a URL, a value after
# a credential keyword, or any long token that is not made of plain words.
_CANDIDATE_PATTERNS = (
    _Pattern(
        LEARNED_KIND, r"PRIVATE KEY-----\s*(?P<value>[\w+/=]+(?:\s+[\w+/=]+)*)", 16
    ),
    _Pattern(LEARNED_KIND, r"://[^\s/:@]*:(?P<value>[^\s/@]+)@", 4),
    _Pattern(
        LEARNED_KIND,
        r"""(?i:(?:pass|password|passwd|passphrase|pwd|secret|token|key|auth|credentials?)["']?"""
        r"""(?: *(?:=>|:=|[:=])| is )|bearer |basic )[ \t]*["']?(?P<value>[!#-&*+\--:=?-~]+)""",
        6,
    ),
    _Pattern(LEARNED_KIND, r"(?P<value>[A-Za-z0-9_][A-Za-z0-9+/_.-]{15,}={0,2})", 16),
)
_PLAIN_WORDS = re.compile(
    r"(?:[A-Z]?[a-z]*+[._/-])*+[A-Z]?[a-z]*+|[A-Z._/-]*+|[0-9._/-]*+"
)


class Span(NamedTuple):
    """A text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """A network with its log-odds calibration (``scale``, ``shift``) and decision threshold."""

    network: CharNetwork
    scale: float
    shift: float
    threshold: float

    def probabilities(self, samples: Sequence[Sample]) -> np.ndarray:
        """Return the calibrated probability that each sample is a secret."""
        return sigmoid(self.scale * self.network.log_odds(samples) + self.shift)


def fit_secret_model(
    findings: DataFrame, min_recall: float = 0.98, max_rows: int = 20_000
) -> SecretModel:
    """Train on at most ``max_rows`` findings (``before``, ``value``, ``after``, ``is_secret``).

    A quarter is held out to calibrate the probabilities. The threshold is 0.5, or lower if needed
    to achieve ``min_recall`` with 95% confidence. Findings without a value or label are ignored,
    and null context is treated as empty. Raises ``ValueError`` if either class has too few
    examples.
    """
    labelled = findings.select(
        *Sample._fields, F.col("is_secret").cast("int").alias("label")
    )
    labelled = labelled.where((F.length("value") > 0) & F.isnotnull("label")).fillna("")
    rows = bounded_sample(labelled, max_rows, *Sample._fields).collect()
    samples = [
        Sample(before, value[:_PIECE_CHARS], after) for before, value, after, _ in rows
    ]
    labels = np.array([row.label for row in rows])
    n_held_out = int(_CALIBRATION_SHARE * len(rows))
    if any(len(set(split)) < 2 for split in np.split(labels, [n_held_out])):
        raise ValueError(
            "Training needs more findings, both secrets and harmless ones."
        )

    network = train_network(samples[n_held_out:], labels[n_held_out:])
    log_odds = network.log_odds(samples[:n_held_out])
    is_secret = labels[:n_held_out] == 1
    scale, shift = calibrate(log_odds, is_secret)
    threshold = find_recall_threshold(
        sigmoid(scale * log_odds[is_secret] + shift), min_recall
    )
    return SecretModel(network, scale, shift, threshold)


def scan_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Scan each ``text`` and add its ``findings`` and a ``redacted_text`` with them masked.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a
    ``probability``. Base-kind findings are reported regardless of probability and may overlap:
    ``assign`` is a value assigned to a keyword such as "password", ``access`` a cloud access key id
    and ``hex`` a long hexadecimal number. The network adds findings of kind ``learned``. Findings
    are ordered by start, then by kind as listed here. Null or empty texts have no findings and are
    unchanged. Rows are scanned independently, so duplicate rows are preserved. Texts and spans may
    be of any length. Empty input returns an empty result, and other columns pass through unless an
    output column has the same name.

    ``start`` is the offset of the secret, and only the secret is masked. ``match_start`` is the
    offset of an assignment's keyword, and equals ``start`` for the other kinds.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        strings = decode_strings(texts)
        spans = [
            (row, span)
            for row, row_spans in enumerate(find_candidate_spans(texts))
            for span in row_spans
        ]
        chunks = [list(iter_span_samples(strings[row], span)) for row, span in spans]
        scores = iter(
            model.probabilities(
                [chunk for span_chunks in chunks for chunk in span_chunks]
            )
        )
        findings = [[] for _ in strings]
        assignment_rows = {row for row, span in spans if span.kind == "assign"}
        assignment_starts = {
            row: _find_assignment_starts(strings[row]) for row in assignment_rows
        }
        for (row, span), span_chunks in zip(spans, chunks):
            probability = max(next(scores) for _ in span_chunks)
            if span.kind in BASE_KINDS or probability >= model.threshold:
                match_start = assignment_starts.get(row, {}).get(span, span.start)
                findings[row].append((*span, probability, match_start))
        redacted = [
            _redact(*pair, mask) if pair[1] else None for pair in zip(strings, findings)
        ]
        return pa.array(zip(findings, redacted), _RESULT_TYPE)

    scanned = expand_struct(docs, make_text_udf(scan_batch, _RESULT_TYPE)("text"))
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def find_candidate_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's base spans and any candidates not already covered, sorted by start."""
    spans: list[list[Span]] = [[] for _ in texts]
    for pattern in (*_BASE_PATTERNS, *_CANDIDATE_PATTERNS):
        # Prefilter with Arrow's regex engine, which is much faster but cannot enumerate matches.
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern.expression))
        for row, text in zip(rows.to_pylist(), decode_strings(texts.take(rows))):
            matches = re.finditer(pattern.expression, text, re.ASCII)
            valid_matches = [
                match for match in matches if len(match["value"]) >= pattern.min_chars
            ]
            if pattern is _CANDIDATE_PATTERNS[-1]:
                valid_matches = [
                    match
                    for match in valid_matches
                    if not _PLAIN_WORDS.fullmatch(match["value"])
                ]
            new_spans = [
                Span(pattern.kind, *match.span("value")) for match in valid_matches
            ]
            spans[row] += (
                new_spans
                if pattern.kind in BASE_KINDS
                else _drop_contained_spans(new_spans, spans[row])
            )
            spans[row].sort(key=lambda span: span.start)
    return spans


def iter_span_samples(text: str, span: Span) -> Iterator[Sample]:
    """Split a span into input chunks for the network, each with its surrounding context."""
    for offset in range(span.start, span.end, _PIECE_CHARS):
        end = min(offset + _PIECE_CHARS, span.end)
        start = max(span.start, end - _PIECE_CHARS)
        before = text[max(0, start - CHARS_BEFORE) : start]
        yield Sample(before, text[start:end], text[end : end + CHARS_AFTER])


def calibrate(log_odds: np.ndarray, is_secret: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that calibrate log-odds against held-out labels (Platt, 1999)."""
    n_positive = is_secret.sum()
    n_negative = (~is_secret).sum()
    targets = np.where(
        is_secret, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def find_recall_threshold(positive_scores: np.ndarray, min_recall: float) -> float:
    """Find the highest threshold, up to 0.5, at which held-out secrets support ``min_recall``."""
    expected_misses = len(positive_scores) * (1 - min_recall)
    allowed_misses = (
        expected_misses - _RECALL_DEVIATIONS * (expected_misses * min_recall) ** 0.5
    )
    return float(min(0.5, np.sort(positive_scores)[max(int(allowed_misses) - 1, 0)]))


def _find_assignment_starts(text: str) -> dict[Span, int]:
    """Map the span of each assigned value to the start offset of its assignment."""
    kind, expression, _ = _BASE_PATTERNS[0]
    matches = re.finditer(expression, text, re.ASCII)
    return {Span(kind, *match.span("value")): match.start() for match in matches}


def _drop_contained_spans(spans: list[Span], existing_spans: list[Span]) -> list[Span]:
    """Drop spans contained in any of ``existing_spans``, which must be sorted by start."""
    starts = [existing.start for existing in existing_spans]
    max_ends = [0, *accumulate((existing.end for existing in existing_spans), max)]
    return [
        span
        for span in spans
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    ]


def _redact(text: str, findings: Iterable[tuple], mask: str) -> str:
    parts, position = [], 0
    for _, start, end, *_ in findings:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])
