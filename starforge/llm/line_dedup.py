"""Deduplicate runs of consecutive lines using only DataFrame operations.

Each line is hashed to a 128-bit id. A unique line cannot be part of a repeat, so it only splits its
document into sequences of repeated lines. In the suffix array of those sequences, the occurrences
of a run form a longest common prefix (LCP) interval, and all but the first occurrence are deleted.
Short runs can match by chance, so they are deleted only if they are frequent.
The document text is shuffled at most once, to join it with the deletions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import join_results
from starforge.llm.suffix_array import SuffixArray, build_suffix_array
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import sort_within_groups
from starforge.scratch import materialize, scratch_scope

BLANKS = " \t\r"


def remove_repeated_runs(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_frequency: int = 10
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A run of at least ``min_lines`` lines qualifies if it has at least ``min_chars`` characters or
    occurs at least ``min_frequency`` times in the corpus. This removes boilerplate but keeps rare
    short lines that match by chance. Occurrences are ordered by ``doc_id``, then by position in the
    document. Lines are trimmed before comparison. Blank lines are ignored when matching and are
    removed only inside a run, not between short lines that qualify individually.

    Adds ``deleted_runs`` (see :func:`find_repeated_runs` for its fields) and ``n_deleted_lines``.
    Every row is returned; a fully duplicated document ends up with empty text. Rows with null or
    empty text or a null id are unchanged. Rows with the same id and text are treated as one
    document and get the same result; rows that share only the id are separate documents, ordered by
    text hash. Texts and runs have no length limit. Empty input produces an empty result, and other
    columns pass through unless an output column has the same name.
    """
    runs = find_repeated_runs(docs, min_chars, min_lines, min_frequency)
    run = F.struct("first_line", "last_line", "source_doc_id")
    runs_by_doc = runs.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(run)).alias("runs"),
        F.sum(F.col("last_line") - F.col("first_line") + 1).alias("n_lines"),
    )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    joined, result_col = join_results(
        docs,
        runs_by_doc.withColumn("mask", _build_deletion_mask(F.col("runs"))),
        join_keys,
    )

    deletions = F.col(result_col)
    retained_lines = F.filter(
        F.split("text", "\n"), lambda _, i: ~F.get(deletions.mask, i).eqNullSafe(True)
    )
    output_columns = {
        "text": F.when(deletions.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "deleted_runs": F.coalesce(deletions.runs, F.array()),
        "n_deleted_lines": F.coalesce(deletions.n_lines, F.lit(0)),
    }
    return joined.withColumns(output_columns).drop(result_col)


def find_repeated_runs(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_frequency: int = 10
) -> DataFrame:
    """Find all but the first occurrence of each maximal repeated run, merging overlaps.

    Each row has the document's ``doc_id`` and ``text_hash``, the run's zero-based ``first_line``
    and ``last_line``, and the ``source_doc_id`` of an earlier occurrence of its leading lines.
    """
    if min(min_chars, min_lines, min_frequency) < 1:
        raise ValueError("min_chars, min_lines and frequent_from must be at least 1.")
    with scratch_scope(docs.sparkSession) as keep:
        sequences = _find_repeated_sequences(materialize(_explode_line_ids(docs)))
        flagged = _with_frequent_copies(sequences, min_lines, min_frequency)
        lines = _with_run_lengths(flagged, min_chars, min_lines)
        suffix_array = build_suffix_array(lines, depth=F.col("longest"))
        return keep(_merge_overlapping_runs(_find_later_copies(suffix_array)))


def _explode_line_ids(docs: DataFrame) -> DataFrame:
    def build_line_struct(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.unhex(F.md5(line)).alias("symbol"),
            F.length(line).alias("n_chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS))
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line.n_chars > 0
    )
    return (
        docs.where(F.isnotnull("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select("doc_id", "text_hash", F.posexplode(lines).alias("position", "line"))
        .select("doc_id", "text_hash", "position", "line.*")
    )


def _find_repeated_sequences(lines: DataFrame) -> DataFrame:
    """Keep lines that occur more than once and assign consecutive ones the same ``sequence``."""
    repeated = (
        lines.groupBy("symbol").count().where(F.col("count") > 1).select("symbol")
    )
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("position")
    island_id = (F.col("position") - F.row_number().over(doc_window)).alias("stretch")
    return (
        null_safe_join(lines, repeated, ["symbol"], "left_semi")
        .distinct()
        .withColumn("sequence", F.struct("doc_id", "text_hash", island_id))
        .drop("doc_id", "text_hash")
    )


def _with_frequent_copies(
    lines: DataFrame, min_lines: int, min_frequency: int
) -> DataFrame:
    """Set ``frequent_copy`` on each line that starts a duplicate of a frequent run.

    Any part of a frequent run is also frequent, so checking runs of exactly ``min_lines`` suffices.
    """
    run_window = (
        Window.partitionBy("sequence").orderBy("position").rowsBetween(0, min_lines - 1)
    )
    runs = materialize(
        lines.withColumn("run", F.collect_list("symbol").over(run_window))
    )
    start = F.struct("sequence", "position")
    frequent_runs = (
        runs.where(F.size("run") == min_lines)
        .groupBy("run")
        .agg(F.count("*").alias("copies"), F.min(start).alias("original"))
        .where(F.col("copies") >= min_frequency)
    )
    copy = F.when(F.col("original") < start, _copy_struct(F.lit(min_lines), "original"))
    return null_safe_join(runs, frequent_runs, ["run"]).select(
        *lines.columns, copy.alias("frequent_copy")
    )


def _copy_struct(n_lines: Column, start_col: str) -> Column:
    source_doc_id = F.col(f"{start_col}.sequence.doc_id").alias("source_doc_id")
    return F.struct(n_lines.alias("n_lines"), source_doc_id)


def _with_run_lengths(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add each suffix's ``length`` and the ``shortest`` and ``longest`` run lengths to look up.

    ``shortest`` is the minimum qualifying length, or null if there is none. Runs longer than
    ``longest`` still qualify without their first line, so the next suffix covers them. This bounds
    the amortized cost at two lookups per line.
    """
    sequence_window = Window.partitionBy("sequence")
    ordered_window = sequence_window.orderBy("position")
    with_offsets = lines.withColumns(
        {
            "length": F.max("position").over(sequence_window) - F.col("position") + 1,
            "offset": F.sum("n_chars").over(ordered_window) - F.col("n_chars"),
        }
    )
    remaining_chars = F.sum("n_chars").over(sequence_window) - F.col("offset")
    required_lines = F.count("*").over(
        sequence_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    meets_thresholds = (remaining_chars >= min_chars) & (F.col("length") >= min_lines)
    shortest = F.when(
        meets_thresholds, F.greatest(required_lines, F.lit(min_lines)).cast("int")
    )
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(ordered_window), "length")
    )
    with_bounds = with_offsets.withColumn("shortest", shortest).withColumn(
        "longest", longest
    )
    return with_bounds.drop("n_chars", "offset")


def _explode_lcp_intervals(entries: DataFrame) -> DataFrame:
    """Explode each suffix array entry into one row per LCP interval containing it.

    An interval ends where the LCP of adjacent entries drops below its depth. ``n_lines`` is the
    length of the prefix shared by all its members, and ``original`` is the earliest member.
    """
    entries_by_depth = entries.where(F.isnotnull("shortest")).select(
        "rank",
        "lcp",
        "length",
        F.struct("sequence", "position").alias("start"),
        F.explode(F.sequence("shortest", "longest")).alias("depth"),
    )
    is_interval_start = F.col("lcp") < F.col("depth")
    sorted_entries = sort_within_groups(entries_by_depth, ["depth"], ["rank"])
    members = materialize(
        sorted_entries.scan(totals={"interval": is_interval_start.cast("int")}).rows
    )
    intervals = members.groupBy("depth", "interval").agg(
        F.min("start").alias("original"),
        F.min(F.when(is_interval_start, F.col("length")).otherwise(F.col("lcp"))).alias(
            "n_lines"
        ),
    )
    return null_safe_join(members, intervals, ["depth", "interval"], "inner")


def _find_later_copies(suffix_array: SuffixArray) -> DataFrame:
    """Return the length and source of each suffix's duplicated prefix, if any, as ``copy``."""
    partial_copy = F.when(
        F.col("original") < F.col("start"), _copy_struct(F.col("n_lines"), "original")
    )
    copies_by_entry = (
        _explode_lcp_intervals(suffix_array.entries)
        .groupBy("rank", "start")
        .agg(F.max(partial_copy).alias("partial_copy"))
    )
    # Among identical suffixes, only the earliest needs a lookup. The rest are full duplicates.
    is_duplicate = F.col("start") < F.struct("sequence", "position")
    copy = F.when(is_duplicate, _copy_struct(F.col("length"), "start")).otherwise(
        F.col("partial_copy")
    )
    return null_safe_join(suffix_array.suffixes, copies_by_entry, ["rank"]).select(
        "sequence",
        "position",
        "line_no",
        F.coalesce(copy, "frequent_copy").alias("copy"),
    )


def _merge_overlapping_runs(suffixes: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("sequence").orderBy("position")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(F.col("position") + F.col("copy.n_lines")).over(
        preceding_window
    )
    return (
        suffixes.withColumn(
            "continues", (prev_max_end > F.col("position")).eqNullSafe(True)
        )
        .where(F.col("continues") | F.isnotnull("copy"))
        .withColumn("run", F.count_if(~F.col("continues")).over(ordered_window))
        .groupBy("sequence", "run")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min_by("copy.source_doc_id", "position").alias("source_doc_id"),
        )
        .select(
            "sequence.doc_id",
            "sequence.text_hash",
            "first_line",
            "last_line",
            "source_doc_id",
        )
    )


def _build_deletion_mask(runs: Column) -> Column:
    """Convert sorted runs to a per-line boolean mask that ends at the last deleted line."""

    def build_run_mask(run: Column, i: Column) -> Column:
        start = F.coalesce(F.get(runs, i - 1).last_line + 1, F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), run.first_line - start),
            F.array_repeat(F.lit(True), run.last_line - run.first_line + 1),
        )

    return F.flatten(F.transform(runs, build_run_mask))
