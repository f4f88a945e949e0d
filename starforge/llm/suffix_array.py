"""Suffix array and longest common prefix (LCP) construction using only DataFrame operations.

Prefix doubling (Manber and Myers, 1993) sorts the suffixes by their first 4, 8, 16, ... symbols.
As in Flick and Aluru's distributed version (SC 2015), the first iteration compares symbols directly
and later ones compare rank pairs. A suffix's rank is the number of suffixes known to be smaller, so
a final rank never changes, and a sequence is dropped from the loop once all of its ranks are final.
Every iteration is materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.columns import union_all
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import sort_within_groups
from starforge.scratch import materialize, materialize_with_metrics

_INITIAL_PREFIX_LENGTH = 4
_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """A generalized suffix array over multiple sequences.

    ``suffixes`` holds the input rows, each with the ``rank`` of the suffix at that position. Equal
    suffixes share a rank. ``entries`` is deduplicated by rank: it keeps the first occurrence, with
    the occurrence count in ``copies`` and the length of the prefix shared with the previous entry
    in ``lcp``.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols: DataFrame, depth: Column | None = None) -> SuffixArray:
    """Build a suffix array over all sequences in ``symbols``.

    Each row needs a ``sequence``, a consecutive ``position``, the ``symbol`` at that position and
    the ``length`` of the suffix starting there. None may be null. Other columns are passed
    through.

    If lookups never exceed a known prefix length, pass ``depth`` to skip the iterations beyond its
    maximum. Suffixes that are still tied are then treated as equal, and their lengths are truncated
    to the compared prefix length.
    """
    prefix_window = (
        Window.partitionBy("sequence")
        .orderBy("position")
        .rowsBetween(0, _INITIAL_PREFIX_LENGTH - 1)
    )
    prefixes, metrics = materialize_with_metrics(
        symbols.withColumn(
            "opening", F.collect_list("symbol").over(prefix_window)
        ).drop("symbol"),
        depth=F.zeroifnull(F.max("length" if depth is None else depth)),
    )
    levels = _rank_by_doubling(prefixes, metrics["depth"])

    passthrough_columns = [
        name
        for name in symbols.columns
        if name not in ("sequence", "position", "symbol")
    ]
    length_limit = F.when(F.col("tied"), max(levels))
    *earlier_levels, last_level = levels.values()
    suffixes = union_all(
        level.select("rank", "sequence", "position", "tied", *passthrough_columns)
        for level in [
            *[level.where(~F.col("unfinished")) for level in earlier_levels],
            last_level,
        ]
    )
    suffixes = suffixes.withColumn("length", F.least("length", length_limit)).drop(
        "tied"
    )

    first_occurrence = F.min(
        F.struct("sequence", "position", *passthrough_columns)
    ).alias("earliest")
    deduplicated = suffixes.groupBy("rank").agg(
        first_occurrence, F.count("*").alias("copies")
    )
    entries = materialize(deduplicated.select("rank", "copies", "earliest.*"))
    return SuffixArray(suffixes, _with_lcp_lengths(entries, prefixes, levels))


def _rank_by_doubling(prefixes: DataFrame, depth: int) -> dict[int, DataFrame]:
    """Return suffix ranks by prefix length, omitting sequences resolved at an earlier level."""
    sequence_window = Window.partitionBy("sequence")
    initial_columns = {"rank": F.lit(0).cast("long"), "tied": F.lit(True)}
    suffixes = prefixes.withColumnRenamed("opening", "next").withColumns(
        initial_columns
    )
    levels, prefix_length = {}, _INITIAL_PREFIX_LENGTH
    while True:
        window_columns = {
            "next": F.lead("rank", prefix_length, _END_SENTINEL).over(
                sequence_window.orderBy("position")
            ),
            "unfinished": F.max("tied").over(sequence_window),
        }
        levels[prefix_length], metrics = materialize_with_metrics(
            _break_ties(suffixes, prefix_length).withColumns(window_columns),
            n_tied=F.count_if("tied"),
        )
        if prefix_length >= depth or not metrics["n_tied"]:
            return levels
        suffixes = levels[prefix_length].where("unfinished")
        prefix_length = 2 * prefix_length


def _break_ties(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Sort each tied group by ``next`` so that ranks reflect the first ``prefix_length`` symbols.

    Only distinct rank pairs are sorted, in balanced ranges, so frequent prefixes do not cause skew.
    """
    subgroups = (
        suffixes.where("tied")
        .groupBy("rank", "next")
        .agg(F.count("*").alias("size"), F.max("length").alias("longest"))
    )
    running_totals = sort_within_groups(subgroups, ["rank"], ["next"]).scan(
        totals={"so_far": F.col("size")}
    )
    new_ranks = running_totals.rows.select(
        "rank",
        "next",
        (F.col("rank") + F.col("so_far") - F.col("size")).alias("new_rank"),
        ((F.col("size") > 1) & (F.col("longest") > prefix_length)).alias("still_tied"),
    )
    updates = {
        "rank": F.coalesce("new_rank", "rank"),
        "tied": F.coalesce("still_tied", "tied"),
    }
    joined = null_safe_join(suffixes, new_ranks, ["rank", "next"])
    return joined.withColumns(updates).drop("new_rank", "still_tied")


def _with_lcp_lengths(
    entries: DataFrame, prefixes: DataFrame, levels: dict[int, DataFrame]
) -> DataFrame:
    """Add each entry's LCP length with its predecessor, checking the longest prefixes first.

    Equal ranks at a level extend the LCP by that level's prefix length, and the remaining symbols
    are compared directly. The top level is skipped because entries always differ there.
    """
    predecessors = entries.select(
        (F.col("rank") + F.col("copies")).alias("rank"),
        F.struct("sequence", "position", "length").alias("before"),
    )
    pairs = entries.join(predecessors, "rank", "left").withColumn("lcp", F.lit(0))
    for prefix_length in sorted(levels, reverse=True)[1:]:
        extended_lcp = F.col("lcp") + prefix_length
        can_extend = (F.col("own") == F.col("other")) & (
            extended_lcp <= F.least("length", "before.length")
        )
        pairs = _lookup_after_lcp(pairs, levels[prefix_length], "rank")
        pairs = pairs.withColumn(
            "lcp", F.when(can_extend, extended_lcp).otherwise(F.col("lcp"))
        )

    symbol_matches = F.zip_with("own", "other", lambda x, y: x.eqNullSafe(y))
    remaining_lcp = F.zeroifnull(
        F.array_position(F.array_append(symbol_matches, False), False) - 1
    )
    pairs = _lookup_after_lcp(pairs, prefixes, "opening")
    return pairs.select(
        *entries.columns, (F.col("lcp") + remaining_lcp).cast("int").alias("lcp")
    )


def _lookup_after_lcp(
    pairs: DataFrame, suffixes: DataFrame, value_column: str
) -> DataFrame:
    """Look up ``value_column`` at offset ``lcp`` in both suffixes, as ``own`` and ``other``."""
    for qualifier, output_column in (("", "own"), ("before.", "other")):
        lookup = suffixes.select("sequence", "position", value_column).toDF(
            "of", "at", output_column
        )
        join_condition = [
            F.col("of") == F.col(f"{qualifier}sequence"),
            F.col("at") == F.col(f"{qualifier}position") + F.col("lcp"),
        ]
        pairs = (
            pairs.drop(output_column)
            .join(lookup, join_condition, "left")
            .drop("of", "at")
        )
    return pairs
