"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starforge.llm.batches import (
    LOWERCASE_TABLE,
    Tokens,
    splitmix64,
    split_lines,
    split_words,
    utf8_bytes,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "quote_and_dash": b"\"'-",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 20, 30
_REPEAT_NGRAM_SIZES = (2, 3, 5)
_PASSAGE_WORDS = 128

# A text's index in its chunk is packed into the high bits of each hash, so one sort covers all texts.
_TEXT_INDEX_BITS = np.uint64(16)


def compute_text_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    """Return per-text statistics keyed by name. Lengths are in bytes; empty texts get zeros."""
    return {
        **_compute_byte_stats(texts),
        **_compute_word_stats(split_words(texts, LOWERCASE_TABLE)),
        **_compute_line_stats(split_lines(texts)),
    }


def _compute_byte_stats(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(
        len(texts), 256
    )
    ratios = counts / np.maximum(sizes, 1)[:, None]
    return {
        "n_bytes": sizes,
        "byte_entropy": -(ratios * np.log2(np.where(counts, ratios, 1))).sum(axis=1),
        **{
            f"{name}_share": ratios[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _compute_word_stats(words: Tokens) -> dict[str, np.ndarray]:
    lengths, hashes = words.lengths(), words.hashes()
    mean_length = _mean(words, lengths)
    stats = {
        "n_words": words.counts,
        "mean_word_length": mean_length,
        "word_length_variance": _mean(words, lengths**2) - mean_length**2,
        "short_word_share": _mean(words, lengths <= _SHORT_WORD),
        "long_word_share": _mean(words, lengths >= _LONG_WORD),
    }
    # Any long text repeats most of its words, so count duplicates only within a passage.
    positions = (
        np.arange(len(hashes)) - (np.cumsum(words.counts) - words.counts)[words.owners]
    )
    salted_hashes = hashes + splitmix64((positions // _PASSAGE_WORDS).astype(np.uint64))
    stats["repeated_word_share"], _ = _compute_repetition_ratios(
        words, words.owners, salted_hashes
    )
    _, stats["top_word_share"] = _compute_repetition_ratios(words, words.owners, hashes)
    ngram_hashes = hashes
    for n in range(2, max(_REPEAT_NGRAM_SIZES) + 1):
        ngram_hashes = splitmix64(ngram_hashes[:-1]) + hashes[n - 1 :]
        if n in _REPEAT_NGRAM_SIZES:
            text_indices = words.owners[n - 1 :]
            same_text = text_indices == words.owners[: len(ngram_hashes)]
            repeat_ratio, top_ratio = _compute_repetition_ratios(
                words, text_indices[same_text], ngram_hashes[same_text]
            )
            stats |= {
                f"repeated_{n}gram_share": repeat_ratio,
                f"top_{n}gram_share": top_ratio,
            }
    return stats


def _compute_line_stats(lines: Tokens) -> dict[str, np.ndarray]:
    lengths = lines.lengths()
    endings = pc.binary_slice(lines.vocabulary, -4)
    is_sentence = pc.match_substring_regex(endings, r"""[.!?]["')]?\s*$""")
    return {
        "n_lines": lines.counts,
        "mean_line_length": _mean(lines, lengths),
        "short_line_share": _mean(lines, lengths <= _SHORT_LINE),
        "sentence_line_share": _mean(
            lines, is_sentence.to_numpy(zero_copy_only=False)[lines.ids]
        ),
        "repeated_line_share": _compute_repetition_ratios(
            lines, lines.owners, lines.hashes()
        )[0],
    }


def _mean(tokens: Tokens, values: np.ndarray) -> np.ndarray:
    return tokens.total(values) / np.maximum(tokens.counts, 1)


def _compute_repetition_ratios(
    tokens: Tokens, text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicates per token, for all hashes and for the most frequent one."""
    keys = (
        text_indices.astype(np.uint64) << (np.uint64(64) - _TEXT_INDEX_BITS)
        | hashes >> _TEXT_INDEX_BITS
    )
    keys.sort()
    repeated_keys, repeat_counts = np.unique(
        keys[1:][keys[1:] == keys[:-1]], return_counts=True
    )
    repeat_text_indices = (repeated_keys >> (np.uint64(64) - _TEXT_INDEX_BITS)).astype(
        np.int64
    )
    max_repeats = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(max_repeats, repeat_text_indices, repeat_counts)
    token_counts = np.maximum(tokens.counts, 1)
    return (
        np.bincount(repeat_text_indices, repeat_counts, len(token_counts))
        / token_counts,
        max_repeats / token_counts,
    )
