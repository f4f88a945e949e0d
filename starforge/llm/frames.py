"""DataFrame helpers for reading corpus tables, joining results and deterministic sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.columns import with_column_no_pushdown


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    name = _unique_column_name(df)
    with_struct = with_column_no_pushdown(df, name, struct)
    fields = with_struct.schema[name].dataType.fieldNames()
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``results`` as one struct column and return the DataFrame and that column's name.

    ``join_keys`` maps columns of ``results`` to the expressions they must equal (null-safe).
    """
    name = _unique_column_name(df)
    conditions = [
        value.eqNullSafe(F.col(name)[key]) for key, value in join_keys.items()
    ]
    return df.join(results.select(F.struct("*").alias(name)), conditions, "left"), name


def deterministic_rand(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes, ordered by hash."""
    rand = deterministic_rand(*keys)
    # Pre-filter so only likely rows are shuffled to the single task that applies the limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(rand < fraction).orderBy(rand, *df.columns).limit(max_rows)


def _unique_column_name(df: DataFrame) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = "_result"
    while name in existing_names:
        name += "_"
    return name
