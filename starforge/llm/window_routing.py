"""Routing of texts to the blocks of a large benchmark that may share a window (word n-gram).

Windows are hashed to 64 bits. A size-limited Bloom filter discards nearly all corpus windows on the
map side, and the rest are joined with the benchmark's windows. Neither step has false negatives.
An undersized filter only makes the join larger.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    ALPHANUMERIC_TABLE,
    Tokens,
    list_array,
    splitmix64,
    split_words,
    make_text_udf,
)
from starforge.llm.frames import expand_struct
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize_with_metrics

_HASHES_TYPE = pa.list_(pa.int64())
_ITEM_WINDOWS_TYPE = pa.struct({"width": pa.int64(), "windows": _HASHES_TYPE})

# The low bits of a hash select four of a slot's 64 bits, and the high bits select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24
_HASHES_PER_SLOT = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter for 64-bit hashes. It allows false positives but no false negatives."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, n_slots: int) -> BloomFilter:
        """Build a filter from a single-column DataFrame, collecting at most ``n_slots`` rows."""
        hash_column = hashes[0]
        bit_masks = F.lit(1 << np.arange(64, dtype=np.int64))
        bits = [
            bit_masks[F.shiftright(hash_column, shift).bitwiseAND(63)]
            for shift in _BIT_SHIFTS
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        slot = F.shiftrightunsigned(hash_column, _SLOT_SHIFT) % n_slots
        slot_masks = (
            hashes.groupBy(slot.alias("slot"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that the filter might contain."""
        mask = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return self.slots[(hashes >> _SLOT_SHIFT) % len(self.slots)] & mask == mask


def route_texts(
    texts: DataFrame,
    items: DataFrame,
    get_window_width: Callable[[int], int],
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the distinct candidate pairs of a text and a ``block`` of ``items`` it may match.

    Both DataFrames need a ``text`` column. The other columns of ``texts`` identify each text in the
    result. ``get_window_width`` maps an item's word count to its window width.
    """

    def hash_item_windows(item_texts: pa.Array) -> pa.Array:
        words = split_words(item_texts, ALPHANUMERIC_TABLE)
        item_widths = np.array(
            [get_window_width(n_words) for n_words in words.counts.tolist()], np.int64
        )
        window_hashes = _hash_windows(
            words,
            set(item_widths.tolist()),
            lambda width, indices, _: item_widths[indices] == width,
        )
        return pa.StructArray.from_arrays(
            [pa.array(item_widths), window_hashes], fields=_ITEM_WINDOWS_TYPE
        )

    hashed_items = expand_struct(
        items, make_text_udf(hash_item_windows, _ITEM_WINDOWS_TYPE)("text")
    )
    item_windows, metrics = materialize_with_metrics(
        hashed_items.select(
            "block", "width", F.explode("windows").alias("window")
        ).distinct(),
        n_windows=F.count("*"),
        widths=F.collect_set("width"),
    )
    n_slots = min(metrics["n_windows"] // _HASHES_PER_SLOT, max_filter_bytes // 8)
    bloom_filter = BloomFilter.of(item_windows.select("window"), max(n_slots, 1))
    widths = {*metrics["widths"]}

    def hash_candidate_windows(corpus_texts: pa.Array) -> pa.Array:
        words = split_words(corpus_texts, ALPHANUMERIC_TABLE)
        return _hash_windows(
            words, widths, lambda _, __, hashes: bloom_filter.may_hold(hashes)
        )

    candidate_hash = F.explode(
        F.array_distinct(make_text_udf(hash_candidate_windows, _HASHES_TYPE)("text"))
    )
    candidates = texts.withColumn("window", candidate_hash).drop("text")
    return (
        null_safe_join(candidates, item_windows.drop("width"), ["window"], "inner")
        .drop("window")
        .distinct()
    )


def _hash_windows(
    words: Tokens,
    widths: Collection[int],
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Hash each text's windows of ``widths``, filtered by a predicate on width, text index and hash."""
    hashes = words.hashes()
    window_hashes = np.zeros_like(hashes)
    selected_hashes = [hashes[:0]]
    selected_text_indices = [words.owners[:0]]
    for width in range(1, max(widths, default=0) + 1):
        text_indices = words.owners[width - 1 :]
        window_hashes = splitmix64(
            window_hashes[: len(text_indices)] + hashes[width - 1 :]
        )
        if width in widths:
            mask = (text_indices == words.owners[: len(text_indices)]) & predicate(
                width, text_indices, window_hashes
            )
            selected_hashes.append(window_hashes[mask])
            selected_text_indices.append(text_indices[mask])
    text_indices = np.concatenate(selected_text_indices)
    hashes_by_text = np.concatenate(selected_hashes)[
        np.argsort(text_indices, kind="stable")
    ]
    return list_array(
        hashes_by_text.view(np.int64),
        np.bincount(text_indices, minlength=len(words.counts)),
    )
