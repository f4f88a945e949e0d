"""Helpers to select, rename and stack columns. None triggers an action or a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def select_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Select the columns from ``start`` up to ``stop``, using Python slice semantics."""
    names = df.columns[start:stop]
    return df.select(*["`" + name.replace("`", "``") + "`" for name in names])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)


def rename_columns_if_available(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, skipping any whose target name already exists."""
    existing_columns = set(df.columns)
    return df.withColumnsRenamed(
        {old: new for old, new in renames.items() if new not in existing_columns}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to ``schema``, adding missing columns as null and dropping extra ones."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return name
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(*[conform_column(field.name, field.dataType) for field in schema])


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from recomputing it.

    Spark pushes a filter below a projection by inlining the column's whole expression, so it would
    be evaluated again for every reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def stack_rows(
    names: Sequence[str], rows: Iterable[Sequence[Column | str | int]]
) -> Column:
    """Build a generator that expands each input row into several rows with the columns ``names``.

    Plain Python values in ``rows`` are literals. All values of one column must have the same type.
    """
    values = [F.lit(value) for row in rows for _, value in zip(names, row, strict=True)]
    return F.stack(F.lit(len(values) // len(names)), *values).alias(*names)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = F.inline(F.array().cast(ArrayType(schema)))
    return spark.range(1).select(columns).where(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
