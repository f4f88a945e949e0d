"""Read text files as numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import drop_ends
from starforge.operators.ordering import with_row_numbers
from starforge.scratch import materialize

# A line_id stores the position within the block in this many low bits, and the block number above.
_BLOCK_SHIFT = 33


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], keep_carriage_returns: bool = False
) -> DataFrame:
    """Read files or folders as ``line_id``, ``file_id``, ``line_no``, ``line`` and ``file_path``.

    Lines end in LF or CRLF and are numbered from 1 within each file. ``file_id`` and ``line_id``
    increase in natural sort order of the paths, but are not consecutive. Large files are read in
    parallel blocks; only the block metadata is sorted, never the lines.
    """
    text = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    value = F.col("value")
    # Block boundaries depend on the cluster size at read time, so scan the files only once.
    lines = materialize(
        text.select(
            (value if keep_carriage_returns else strip_carriage_return(value)).alias(
                "line"
            ),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_keys).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("n_lines")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    blocks = with_row_numbers(
        blocks, "block_no", [_natural_sort_key("file_path"), *block_keys]
    ).withColumns(
        {
            "file_id": F.min("block_no").over(file_window),
            "lines_before": F.sum("n_lines").over(file_window) - F.col("n_lines"),
        }
    )

    position_in_block = F.col("serial") - F.col("first_serial") + 1
    return lines.join(materialize(blocks), block_keys).select(
        (F.shiftleft("block_no", _BLOCK_SHIFT) + position_in_block).alias("line_id"),
        "file_id",
        (F.col("lines_before") + position_in_block).alias("line_no"),
        "line",
        "file_path",
    )


def get_block_id(line_id: Column | str) -> Column:
    """Return the ID of a line's block: consecutive lines of one file read by a single task."""
    return F.shiftright(line_id, _BLOCK_SHIFT)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), drop_ends(line, last=1)).otherwise(line)


def _natural_sort_key(path_column: str) -> Column:
    """Zero-pad every number in a path so that ``part-9`` sorts before ``part-10``."""
    padded = F.regexp_replace(path_column, "([0-9]+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
