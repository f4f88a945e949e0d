"""Parse raw movie files losslessly and measure data loss in the comma-splitting cleaner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.delimited import split_quoted
from starforge.functions.text import first_true_condition_name
from starforge.movies import FILL_VALUES, RAW_LINES, STANDARD_COLUMNS
from starforge.operators.columns import with_column_no_pushdown
from starforge.operators.profiling import count_per_column
from starforge.plans.ingest.raw_cleaning import is_record, repair_lines
from starforge.scratch import materialize, scratch_scope
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from starforge.sources.text_files import read_lines

# Text fields after the first comma, which the cleaner can drop or corrupt.
_COMPARED_FIELDS = ("director", "writer", "star", "country", "company", "runtime")


def split_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Add the unquoted ``fields`` and a rejection ``reason`` (null if valid) to each data line."""
    unpadded = F.rtrim("line", F.lit(","))
    split_df = with_column_no_pushdown(
        lines_df.where(is_record()), "fields", split_quoted(unpadded, ";")
    )
    reason = first_true_condition_name(
        {
            "broken_quoting": F.isnull("fields"),
            "field_count": F.array_size("fields") != len(STANDARD_COLUMNS),
            "repeated_header": (_get_field("name") == "name")
            & (_get_field("year") == "year"),
        }
    )
    return split_df.withColumn("reason", reason)


def ingest_quoted_lines(lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the ``raw_movies`` and ``rejected_lines`` tables, and return ``raw_movies``."""
    with scratch_scope(store.spark):
        split_df = materialize(split_quoted_lines(lines_df))
        columns = [_get_field(name).alias(name) for name in STANDARD_COLUMNS]
        store.commit(
            replace={
                "raw_movies": split_df.where(F.isnull("reason")).select(
                    "line_id", *columns
                ),
                "rejected_lines": split_df.where(F.isnotnull("reason")).drop("fields"),
            }
        )
    return store.read("raw_movies")


def ingest_quoted_files(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a directory of raw text files losslessly."""
    return ingest_quoted_lines(read_lines(spark, input_dir), TableStore(spark, output))


def ingest_quoted_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw lines into 15 string fields, respecting quotes, and quarantine invalid lines.

    Fields are unquoted but not trimmed or cast, and empty fields become null. Lines with malformed
    quoting, the wrong field count or a repeated header are rejected.
    """
    return ingest_quoted_lines(
        read_table(spark, data_dir, RAW_LINES), TableStore(spark, output)
    )


def raw_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the values the cleaner rejects, keeps, replaces with a default or alters.

    The quote-aware parse is the ground truth. The four counts sum to ``n_present`` and show whether
    the cleaner is safe to use on a provider's files.
    """
    # Both parses are projections of the same line, so comparing them needs no join.
    split_df = split_quoted_lines(read_table(spark, data_dir, RAW_LINES))
    comparison_df = repair_lines(split_df.where(F.isnull("reason")).drop("reason"))

    def classify_outcome(name: str) -> Column:
        return first_true_condition_name(
            {
                "absent": _get_field(name).isNull(),
                "rejected": F.isnotnull("reason"),
                "equal": F.col(name) == _get_field(name),
                "filled": F.col(name) == FILL_VALUES[name],
                "altered": F.lit(True),
            }
        )

    outcomes_df = comparison_df.select(
        *[classify_outcome(name).alias(name) for name in _COMPARED_FIELDS]
    )
    predicates = {
        "n_present": lambda name: F.col(name) != "absent",
        "n_rejected": lambda name: F.col(name) == "rejected",
        "n_equal": lambda name: F.col(name) == "equal",
        "n_filled": lambda name: F.col(name) == "filled",
        "n_altered": lambda name: F.col(name) == "altered",
    }
    counts_df = count_per_column(outcomes_df, _COMPARED_FIELDS, predicates)
    return counts_df.withColumnRenamed("column_name", "field_name")


def _get_field(name: str) -> Column:
    value = F.get("fields", STANDARD_COLUMNS.index(name))
    return F.when(value != "", value)
