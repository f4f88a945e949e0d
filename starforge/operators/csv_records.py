"""Reassembly of multiline CSV records, whose quoted fields contain line breaks.

Spark's multiline reader uses one task per file. Here, a file of any size is read in parallel
blocks. Each block is parsed speculatively for both initial states, outside and inside a quoted
field, and per-block summaries then determine the actual state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.functions.delimited import ends_inside_quotes
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize
from starforge.sources.text_files import get_block_id, strip_carriage_return


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines, read with carriage returns preserved, into one ``line`` per record.

    A record takes the ``line_id``, ``file_id`` and ``line_no`` of its first line and keeps embedded
    line breaks. A record with an unclosed quote at the end of the file is truncated to its first
    line, which is malformed.
    """
    line = F.col("line")
    block_window = Window.partitionBy("file_id", "block").orderBy("line_id")
    # Whether the line ends inside quotes, for each initial state: outside, then inside.
    exit_states = F.array(
        *[ends_inside_quotes(text, ",") for text in (line, F.concat(F.lit('"'), line))]
    )
    annotated_df = lines_df.withColumns(
        {"block": get_block_id("line_id"), "exits": exit_states}
    )
    states_df = _with_initial_quote_states(annotated_df, block_window).withColumn(
        "n_starts",
        F.array(*[F.count_if(~F.col("entries")[n]).over(block_window) for n in (0, 1)]),
    )

    resolved_df = null_safe_join(
        states_df,
        materialize(_compute_block_states(states_df)),
        ["file_id", "block"],
        "inner",
    )
    is_continuation = F.col("entries")[F.col("case")]
    fragments_df = resolved_df.select(
        "line_id",
        "file_id",
        "line_no",
        "line",
        "unclosed",
        (F.col("records_before") + F.col("n_starts")[F.col("case")]).alias("record"),
        is_continuation.alias("continues"),
        (is_continuation | F.col("exits")[is_continuation.cast("int")]).alias(
            "is_part"
        ),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))
    multiline_df = (
        fragments_df.where("is_part AND NOT (continues AND record <=> unclosed)")
        .groupBy("file_id", "record")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    records_df = (
        fragments_df.where(~F.col("is_part"))
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.withColumn("line", strip_carriage_return(line)).drop("record")


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``case``) and record offset (``records_before``).

    Records are numbered per file. ``unclosed`` is the number of the file's last record if it is
    unterminated, and null otherwise.
    """
    exit_states = F.transform(
        "entries", lambda in_quotes: F.col("exits")[in_quotes.cast("int")]
    )
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        F.max_by(exit_states, "line_id").alias("exits"),
        F.max_by("n_starts", "line_id").alias("n_starts"),
    )
    file_window = Window.partitionBy("file_id")
    entry_state = F.col("entries")[0].cast("int")
    n_starts = F.col("n_starts")[entry_state]
    is_unclosed = F.max_by(F.col("exits")[entry_state], "block").over(file_window)
    return _with_initial_quote_states(blocks_df, file_window.orderBy("block")).select(
        "file_id",
        "block",
        entry_state.alias("case"),
        (F.sum(n_starts).over(file_window.orderBy("block")) - n_starts).alias(
            "records_before"
        ),
        F.when(is_unclosed, F.sum(n_starts).over(file_window)).alias("unclosed"),
    )


def _with_initial_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``entries``: whether each row starts inside quotes, for both possible initial states.

    A row either toggles the quote state, preserves it, or resets it to a fixed value. The state
    therefore depends only on the last reset and the number of toggles since.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    exit_if_outside = F.col("exits")[0]
    exit_if_inside = F.col("exits")[1]
    is_flipped = (
        F.count_if(exit_if_outside & ~exit_if_inside).over(preceding_window) % 2 == 1
    )
    reset_state = F.when(
        exit_if_outside == exit_if_inside, exit_if_outside != F.col("flipped")
    )
    last_reset = F.last(reset_state, ignorenulls=True).over(preceding_window)
    entry_states = [
        F.coalesce(last_reset, F.lit(initial)) != F.col("flipped")
        for initial in (False, True)
    ]
    return df.withColumn("flipped", is_flipped).withColumn(
        "entries", F.array(*entry_states)
    )
