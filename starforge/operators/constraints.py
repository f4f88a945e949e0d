"""Validation of a star schema's unique, not-null and foreign-key constraints, which files do not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.measures import total
from starforge.model import Table
from starforge.operators.columns import stack_rows, union_all
from starforge.operators.dimensions import find_orphan_keys
from starforge.operators.joins import null_safe_join
from starforge.operators.star import Star
from starforge.scratch import materialize
from starforge.session import run_concurrently

NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
_VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "value", "n_violations"]


class Check(NamedTuple):
    """A constraint on a single column."""

    table_name: str
    column_name: str
    rule: str


def find_invalid_values(star: Star, checks: Sequence[Check]) -> DataFrame:
    """Return each ``value`` that fails a check, as a string, with its ``n_violations``.

    Every null, every duplicate after the first occurrence, and every fact row with an orphan key
    counts as one violation.
    """
    violations = [_find_foreign_key_violations(star)]
    for table, columns in _iter_checked_columns(
        star, [c for c in checks if c.rule != FOREIGN_KEY]
    ):
        violations += [
            _find_duplicates_and_nulls(star[table], table, column) for column in columns
        ]
    is_requested = F.concat_ws(" ", *Check._fields).isin(
        [" ".join(check) for check in checks]
    )
    return union_all(violations).where(is_requested)


def violation_counts(values: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate :func:`find_invalid_values` output to one row per check, including passing checks."""
    zero_counts = stack_rows(
        [*Check._fields, "n_violations"], [(*check, 0) for check in checks]
    )
    return (
        values.drop("value")
        .unionByName(values.sparkSession.range(1, numPartitions=1).select(zero_counts))
        .groupBy(*Check._fields)
        .agg(total("n_violations").alias("n_violations"))
    )


def offending_rows(
    star: Star, values: DataFrame, failed_checks: Sequence[Check]
) -> DataFrame:
    """Return each ``row``, as JSON, that contains an invalid value for one of the failed checks."""
    empty_df = values.select(*Check._fields, "value", F.lit("").alias("row")).limit(0)
    jobs = [
        partial(
            _find_rows_with_values,
            star[table],
            columns,
            values.where(values.table_name == table.name),
        )
        for table, columns in _iter_checked_columns(star, failed_checks)
    ]
    return union_all([empty_df, *run_concurrently(values.sparkSession, jobs)])


def _find_rows_with_values(
    rows: DataFrame, columns: Sequence[str], values: DataFrame
) -> DataFrame:
    """Match invalid cells by typed value, then fetch each matching row once.

    Rows are identified by a hash of the checked columns, because the key itself may be invalid.
    """
    # Materialized separately, one table's violations are usually small enough to broadcast.
    values = materialize(values)
    row_hash = F.xxhash64(*columns).alias("row_hash")
    dtypes, matches = dict(rows.dtypes), []
    for data_type in sorted({dtypes[column] for column in columns}):
        same_type_columns = [
            column for column in columns if dtypes[column] == data_type
        ]
        cells = stack_rows(
            ["column_name", "typed"],
            [(column, F.col(column)) for column in same_type_columns],
        )
        typed_df = values.withColumn("typed", F.col("value").try_cast(data_type))
        matched_df = null_safe_join(
            rows.select(row_hash, cells), typed_df, ["column_name", "typed"], "inner"
        )
        matches.append(matched_df.select("row_hash", *Check._fields, "value"))

    # Recheck the actual values to guard against hash collisions.
    actual_values = [
        F.when(F.col("column_name") == c, F.col("row")[c].cast("string"))
        for c in columns
    ]
    return (
        rows.select(row_hash, F.struct("*").alias("row"))
        .join(materialize(union_all(matches).distinct()), "row_hash")
        .where(F.coalesce(*actual_values).eqNullSafe(F.col("value")))
        .select(*Check._fields, "value", F.to_json("row").alias("row"))
    )


def _iter_checked_columns(
    star: Star, checks: Sequence[Check]
) -> Iterator[tuple[Table, list[str]]]:
    for table in star.spec.tables:
        if columns := {
            check.column_name for check in checks if check.table_name == table.name
        }:
            yield table, sorted(columns)


def _find_duplicates_and_nulls(rows: DataFrame, table: Table, column: str) -> DataFrame:
    rule = F.when(F.isnull(column), NOT_NULL).otherwise(UNIQUE)
    n_violations = F.col("count") - F.isnotnull(column).cast("int")
    return (
        rows.groupBy(column)
        .count()
        .where(n_violations > 0)
        .select(
            F.lit(table.name),
            F.lit(column),
            rule,
            F.col(column).cast("string"),
            n_violations,
        )
        .toDF(*_VIOLATION_COLUMNS)
    )


def _find_foreign_key_violations(star: Star) -> DataFrame:
    table_name = F.lit(star.spec.fact.name)
    value = F.col("member_id").cast("string")
    orphans_df = find_orphan_keys(star).select(
        table_name, "column_name", F.lit(FOREIGN_KEY), value, "n_facts"
    )
    return orphans_df.toDF(*_VIOLATION_COLUMNS)
