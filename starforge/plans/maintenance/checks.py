"""Data integrity checks for the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.movies import DIM_DATE, FACT_MOVIES, LINKS, MOVIE_STAR, NAME_DIMENSIONS
from starforge.operators.constraints import (
    FOREIGN_KEY,
    NOT_NULL,
    UNIQUE,
    Check,
    offending_rows,
    find_invalid_values,
    violation_counts,
)
from starforge.operators.dimensions import count_member_references
from starforge.operators.star import Star
from starforge.plans.inputs import open_star
from starforge.scratch import materialize, scratch_scope
from starforge.sources.store import TableStore

_IDENTIFYING_COLUMNS = [
    *[(table.name, table.key) for table in MOVIE_STAR.tables],
    *[(dimension.name, dimension.member) for dimension in NAME_DIMENSIONS],
]
CHECKS = (
    *[
        Check(*column, rule)
        for column in _IDENTIFYING_COLUMNS
        for rule in (NOT_NULL, UNIQUE)
    ],
    Check(DIM_DATE.name, DIM_DATE.member, UNIQUE),
    *[Check(FACT_MOVIES.name, link.key, FOREIGN_KEY) for link in LINKS],
)


class IntegrityError(ValueError):
    """Raised when the star schema violates an integrity constraint."""


def check_star(star: Star, store: TableStore, fail: bool = False) -> DataFrame:
    """Publish the ``violation_counts`` and ``offending_rows`` tables, and return the counts.

    If ``fail`` is set, any violation raises :class:`IntegrityError` after both tables are written.
    """
    with scratch_scope(store.spark):
        invalid_values = materialize(find_invalid_values(star, CHECKS))
        counts = violation_counts(invalid_values, CHECKS)
        failures = counts.where(F.col("n_violations") > 0).drop("n_violations")
        failed_checks = sorted(Check(*row) for row in failures.collect())
        invalid_rows = offending_rows(star, invalid_values, failed_checks)
        store.commit(
            replace={"violation_counts": counts, "offending_rows": invalid_rows}
        )
    if fail and failed_checks:
        check_names = ", ".join(
            f"{table}.{column} {rule}" for table, column, rule in failed_checks
        )
        raise IntegrityError(
            f"Failed checks: {check_names}. Their rows are in {store.location}."
        )
    return store.read("violation_counts")


def quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None, fail: bool = False
) -> DataFrame:
    """Count violations of the star schema's unique, not-null and foreign key constraints.

    Returns one row per check, including checks that pass. ``unique`` counts duplicates beyond the
    first row, and ``foreign_key`` counts facts with an orphan key. No data is repaired.
    """
    return check_star(open_star(spark, data_dir), TableStore(spark, output), fail)


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that no fact references, such as those left by failed loads or merges."""
    star = open_star(spark, data_dir)
    members = count_member_references(star, MOVIE_STAR.dimensions)
    return members.where(F.col("n_references") == 0).drop("n_references")
