"""Shared job inputs: the stored star schema and cleaned source records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import Dimension, DimensionLink, Table, build_schema
from starforge.movies import (
    DIM_DATE,
    FEED,
    MEASURE_TYPES,
    MOVIE_STAR,
    NOT_MENTIONED,
    CLEANED_TO_STANDARD_COLUMNS,
    STANDARD_COLUMNS,
    TEXT,
)
from starforge.operators.cleaning import clean_columns, coerce_columns
from starforge.operators.columns import (
    conform_to_schema,
    normalize_headers,
    rename_columns_if_available,
    stack_rows,
)
from starforge.operators.star import Star
from starforge.sources.tables import DataFolder, read_table
from starforge.warehouse import Warehouse

# Maps standard column names to warehouse column names, where they differ.
WAREHOUSE_NAMES = {
    "name": "movie_name",
    "genre": "genre_name",
    "rating": "rating_code",
    "country": "country_name",
    "company": "company_name",
    "released": "release_label",
}


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the movie star schema stored in ``data_dir``."""
    return Star(MOVIE_STAR, DataFolder(spark, data_dir).read)


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    needed: Sequence[Table] | None = None,
) -> Warehouse:
    """Open a writable warehouse at ``output`` as a copy of the star schema in ``data_dir``.

    If ``output`` already contains a star schema, it is reused.
    """
    return Warehouse.copy_of(spark, MOVIE_STAR, data_dir, output, needed)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged feed records as unparsed text."""
    return read_table(spark, data_dir, FEED)


def standardize_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Conform a flat movie table to the ``keep`` columns followed by the standard string columns.

    Headers may differ in case and spacing or use the cleaner's names. Missing columns are null.
    """
    renamed_df = rename_columns_if_available(
        normalize_headers(df), CLEANED_TO_STANDARD_COLUMNS
    )
    passthrough_types = {name: renamed_df.schema[name].dataType for name in keep}
    return conform_to_schema(
        renamed_df,
        build_schema(**passthrough_types, **dict.fromkeys(STANDARD_COLUMNS, TEXT)),
    )


def to_movie_records(df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Convert a flat movie table to warehouse records with cleaned text and numeric measures."""
    columns = MOVIE_STAR.record_columns
    renamed_df = (
        standardize_columns(df, keep)
        .withColumnsRenamed(WAREHOUSE_NAMES)
        .select(*keep, *columns)
    )
    text_columns = [name for name in columns if name not in MEASURE_TYPES]
    return coerce_columns(clean_columns(renamed_df, text_columns), MEASURE_TYPES)


def read_feed_records(
    warehouse: Warehouse, data_dir: str, use_aliases: bool = False
) -> DataFrame:
    """Read the feed as warehouse records, optionally resolving aliases to canonical names."""
    records_df = to_movie_records(read_feed(warehouse.store.spark, data_dir))
    return warehouse.resolve_aliases(records_df) if use_aliases else records_df


def to_timestamped_records(feed_df: DataFrame) -> DataFrame:
    """Convert the feed to records with ``as_of`` set to ``updated_at``, or ``received_at`` if null."""
    timestamped_df = feed_df.withColumn(
        "as_of", F.coalesce("updated_at", "received_at")
    )
    return to_movie_records(timestamped_df, keep=("row_id", "as_of"))


def read_known_members(star: Star, dimension: Dimension) -> DataFrame:
    """Read a dimension, excluding the unknown member."""
    return star[dimension].where(F.col(dimension.member) != NOT_MENTIONED)


def with_release_year(star: Star, df: DataFrame) -> DataFrame:
    """Add ``release_year`` by joining on ``date_id``, dropping rows with no matching year."""
    years_df = star[DIM_DATE].select("date_id", "release_year").dropna()
    return df.join(years_df, "date_id")


def unpivot_role_credits(
    facts_df: DataFrame, roles: Sequence[DimensionLink], *columns: str
) -> DataFrame:
    """Return one row per fact and non-null role, with ``role``, ``person_id`` and ``columns``."""
    role_credits = stack_rows(
        ["role", "person_id"], [(role.name, F.col(role.key)) for role in roles]
    )
    return facts_df.select(role_credits, *columns).where(F.col("person_id").isNotNull())
