"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, which each task uses to scan its documents. A
benchmark that fits in one block needs a single pass and no shuffle. A larger one stays distributed:
each text is routed to the blocks it may share a window with, and their automata are built in the
tasks, so the corpus is read three times regardless of the number of blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from starforge.llm.batches import (
    ALPHANUMERIC_TABLE,
    Tokens,
    apply_in_chunks,
    split_words,
    make_text_udf,
)
from starforge.llm.frames import join_results, expand_struct
from starforge.llm.suffix_automaton import UNKNOWN_WORD, SuffixAutomaton
from starforge.llm.window_routing import route_texts
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, scratch_scope

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS_TYPE = pa.struct(
    [("hit_spans", _SPANS_TYPE), ("item_ids", pa.list_(pa.string()))]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        *_HITS_TYPE,
        ("clean_text", pa.string()),
    ]
)
_ROUTED_HITS_SCHEMA = pa.schema([("text_hash", pa.binary()), *_HITS_TYPE])
_WORD = re.compile(rb"[^ ]+")
# Approximate bytes of text a task scans per byte of benchmark items in its automaton.
_TEXT_PER_BLOCK = 32

type _Item = tuple[str | None, bytes]
type _Span = tuple[int, int]


@dataclass(frozen=True)
class MatchThresholds:
    """Leak thresholds: a match must reach ``n_words`` words or ``item_coverage`` of its item."""

    n_words: int = 10
    item_coverage: float = 1.0

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "n_words must be positive, and item_coverage above 0 and at most 1."
            )

    def window(self, n_item_words: int) -> int:
        """Return the number of consecutive words that count as a leak for an item this long."""
        return min(self.n_words, ceil(self.item_coverage * n_item_words))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add columns describing the overlap of ``text`` with benchmark items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. The output
    columns are ``n_words``, ``n_hit`` (number of leaked words), ``hit_spans`` (word offsets, end
    exclusive), ``item_ids`` (distinct, as sorted strings) and ``clean_text`` (the text with those
    spans removed).

    Null text has no words and stays null. Duplicate documents are preserved. An item without words
    matches nothing, and matches of an item with a null id are removed but not listed. An automaton
    holds up to about ``block_bytes`` of whole items and needs roughly 200 times that to build.
    Texts are scanned in full regardless of length, and all items that tie for a span are listed.
    Empty input gives empty output. Other columns pass through unless an output has the same name.
    """
    items = benchmark.where(F.length("text") > 0).select(
        F.col("item_id").cast("string"), "text"
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    n_blocks = ceil(items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] / block_bytes)
    if n_blocks <= 1:
        result = expand_struct(
            docs, _Matcher(_to_item_list(items.toArrow()), thresholds).findings()
        )
    else:
        hits = _find_hits_by_block(
            docs, items, thresholds, n_blocks, _TEXT_PER_BLOCK * block_bytes
        )
        joined, hits_col = join_results(docs, hits, {"text_hash": _text_hash()})
        result = expand_struct(
            joined, _Matcher([], thresholds).findings(F.col(hits_col))
        ).drop(hits_col)
    return result.withColumn("clean_text", F.coalesce("clean_text", "text"))


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = 0.2,
) -> DataFrame:
    """Remove leaks from ``text`` and drop documents with over ``max_hit_ratio`` of words leaked.

    The other :func:`find_leaks` columns are added and describe the original text.
    """
    annotated = find_leaks(docs, benchmark, thresholds)
    filtered = annotated.where(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    return filtered.withColumn("text", F.col("clean_text")).drop("clean_text")


def _find_hits_by_block(
    docs: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds,
    n_blocks: int,
    part_bytes: int,
) -> DataFrame:
    """Return hits across all item blocks for each distinct text with leaks, keyed by ``text_hash``.

    Each block's texts are salted into parts so a frequently quoted item cannot overload one task.
    """

    def search_block(item_block: pa.Table, batch: pa.Table) -> pa.Table:
        matcher = _Matcher(_to_item_list(item_block), thresholds)
        no_hits = pa.nulls(len(batch), _HITS_TYPE)
        result = apply_in_chunks(
            matcher.search, batch["text"].combine_chunks(), no_hits
        )
        hits = pa.table(
            [batch["text_hash"], *map(result.field, _HITS_TYPE.names)],
            schema=_ROUTED_HITS_SCHEMA,
        )
        return hits.filter(pc.greater(result.field("n_hit"), 0))

    texts = docs.select(_text_hash().alias("text_hash"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = materialize(items.distinct().withColumn("block", block))
        texts_with_size = texts.withColumn("n_bytes", F.octet_length("text"))
        routes = materialize(route_texts(texts_with_size, blocks, thresholds.window))
        part_counts = routes.groupBy("block").agg(
            F.ceil(F.sum("n_bytes") / part_bytes).alias("n_parts")
        )
        salt = F.pmod(F.xxhash64("text_hash"), "n_parts").alias("part")
        salted_routes = materialize(
            null_safe_join(routes, part_counts, ["block"]).select(
                "text_hash", "block", salt
            )
        )

        candidates = null_safe_join(
            texts, salted_routes.select("text_hash"), ["text_hash"], "left_semi"
        ).distinct()
        replicated_items = blocks.join(
            salted_routes.select("block", "part").distinct(), "block"
        )
        routed_texts = candidates.join(salted_routes, "text_hash")
        cogrouped = replicated_items.groupBy("block", "part").cogroup(
            routed_texts.groupBy("block", "part")
        )
        hits = cogrouped.applyInArrow(
            search_block, from_arrow_schema(_ROUTED_HITS_SCHEMA)
        )
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name) for name in _HITS_TYPE.names
        ]
        return persist_result(hits.groupBy("text_hash").agg(*agg_exprs))


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _to_item_list(items: pa.Table) -> list[_Item]:
    texts = items["text"].cast(pa.large_binary())
    return list(zip(items["item_id"].to_pylist(), texts.to_pylist()))


class _Matcher:
    """Matches texts against one block of benchmark items."""

    def __init__(self, items: list[_Item], thresholds: MatchThresholds):
        self._item_ids = [item_id for item_id, _ in items]
        words = [text.translate(ALPHANUMERIC_TABLE).split() for _, text in items]
        self._numbers = {word: i for i, word in enumerate(dict.fromkeys(chain(*words)))}
        encoded_items = [[self._numbers[word] for word in item] for item in words]
        widths = [thresholds.window(len(item)) for item in words]
        self._automaton = SuffixAutomaton(encoded_items, widths)
        self._narrowest = min(filter(None, widths), default=1)

    def findings(self, prior_hits: Column | None = None) -> Column:
        """Search the ``text`` column and merge the result with any ``prior_hits``."""
        if prior_hits is None:
            prior_hits = F.lit(None).cast(from_arrow_type(_HITS_TYPE))
        return make_text_udf(self.search, _FINDINGS_TYPE)("text", prior_hits)

    def search(self, texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        """Compute :meth:`findings` for a chunk of texts."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        spans, item_ids = self._hits(words)
        for row in pc.indices_nonzero(prior_hits.is_valid()).to_pylist():
            row_hits = prior_hits[row].as_py()
            spans[row] += [
                (span["start"], span["end"]) for span in row_hits["hit_spans"]
            ]
            item_ids[row].update(row_hits["item_ids"])

        rows = [(n_words, 0, [], [], None) for n_words in words.counts.tolist()]
        for row, row_spans in spans.items():
            merged = _merge_spans(row_spans)
            n_hit = sum(end - start for start, end in merged)
            clean_text = _remove_spans(texts[row].as_buffer().to_pybytes(), merged)
            rows[row] = (
                rows[row][0],
                n_hit,
                merged,
                sorted(item_ids[row] - {None}),
                clean_text,
            )
        return pa.array(rows, _FINDINGS_TYPE)

    def _hits(
        self, words: Tokens
    ) -> tuple[dict[int, list[_Span]], dict[int, set[str | None]]]:
        """Return matched window spans and item ids, keyed by row, for texts that have hits."""
        word_ids = [self._numbers.get(word, UNKNOWN_WORD) for word in words.distinct()]
        # Append an unknown word to each text as a sentinel so matches cannot span texts.
        stream = np.full(len(words.ids) + len(words.counts), UNKNOWN_WORD)
        stream[np.arange(len(words.ids)) + words.owners] = np.array(word_ids, np.int64)[
            words.ids
        ]
        text_starts = np.cumsum(words.counts + 1) - (words.counts + 1)

        # An unknown word resets the automaton, so runs too short for a window can be skipped.
        run_lengths = np.diff(np.flatnonzero(stream == UNKNOWN_WORD), prepend=-1)
        positions = np.flatnonzero(
            np.repeat(run_lengths > self._narrowest, run_lengths)
        )
        rows = np.searchsorted(text_starts, positions, side="right") - 1
        ends = positions - text_starts[rows] + 1

        spans = defaultdict(list)
        item_ids = defaultdict(set)
        seen = set()
        for index, width, state in self._automaton.find_windows(
            stream[positions].tolist()
        ):
            row, end = rows.item(index), ends.item(index)
            spans[row].append((end - width, end))
            seen.add((row, width, state))
        for row, width, state in seen:
            items = self._automaton.items_with(width, state)
            item_ids[row].update(self._item_ids[item] for item in items)
        return spans, item_ids


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[_Span]) -> str:
    """Remove word spans along with their trailing separators."""
    starts = [
        word.start() for word in _WORD.finditer(text.translate(ALPHANUMERIC_TABLE))
    ]
    starts.append(len(text))
    offsets = [0, *(starts[word] for span in spans for word in span), len(text)]
    clean_segments = (
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return b"".join(clean_segments).decode(errors="replace")
