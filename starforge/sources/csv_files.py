"""Read and write CSV files with a common header using Spark's built-in CSV data source.

For mismatched headers or malformed lines, use :mod:`starforge.operators.csv_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.delimited import null_if_missing
from starforge.operators.columns import conform_to_schema
from starforge.operators.profiling import infer_column_types
from starforge.sources.store import FileLayout

# Escape quotes by doubling and keep surrounding whitespace. Spark would use backslashes and trim.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Set lineSep explicitly so a carriage return inside a value is not read as a line separator.
CSV = FileLayout("csv", {**_DIALECT, "lineSep": "\n"})

# Gzip is not splittable, so cap the file size to allow parallel reads.
_MAX_RECORDS_PER_GZIP_FILE = 250_000


def gzip_csv_layout() -> FileLayout:
    """Return the :data:`CSV` layout for ``.csv.gz`` files, which take about half the space."""
    options = {
        "compression": "gzip",
        # The default compression level takes three times as long to save another 10%.
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": str(_MAX_RECORDS_PER_GZIP_FILE),
    }
    return FileLayout(CSV.format, {**CSV.options, **options})


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, converting missing-value tokens to null.

    Columns are matched to ``schema`` by name. Without a schema, an initial pass infers the
    narrowest of bigint, double and string per column; unlike Spark's inference, it treats ``NA``
    as null. ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    reader = spark.read.options(**_DIALECT, multiLine=multi_line)
    raw = reader.csv(paths if isinstance(paths, str) else list(paths))
    # Headers may contain dots and backticks, so use positional names and restore them at the end.
    positional_cols = [f"_{index}" for index in range(len(raw.columns))]
    cleaned = raw.toDF(*positional_cols).withColumns(
        {column: null_if_missing(F.col(column)) for column in positional_cols}
    )
    if schema is not None:
        return conform_to_schema(cleaned.toDF(*raw.columns), schema)
    numeric_types = infer_column_types(cleaned, positional_cols).where(
        F.col("type_name").isin("bigint", "double")
    )
    casts = {
        row.column_name: F.col(row.column_name).cast(row.type_name)
        for row in numeric_types.collect()
    }
    return cleaned.withColumns(casts).toDF(*raw.columns)


def sort_for_write(frame: DataFrame, sort_col: str) -> DataFrame:
    """Sort globally by ``sort_col`` and drop it, so rows stay ordered within and across files."""
    return frame.orderBy(sort_col).drop(sort_col)
