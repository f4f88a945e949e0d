"""Locate and read a job's input tables.

A data folder is either a table store, such as a loaded warehouse, or holds one Parquet file or
directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.filesystem import Folder
from starforge.model import Table
from starforge.sources.store import TableStore


class DataFolder:
    """The tables in one data folder. Tables in a store are all read from the same snapshot."""

    def __init__(self, spark: SparkSession, location: str):
        self._store = TableStore(spark, location)
        self._folder = Folder(spark, location)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._store or self._folder.has(f"{table.name}.parquet")

    def paths(self, table: Table) -> list[str]:
        """Return the paths of a table's Parquet data."""
        if table.name in self._store:
            return self._store.paths(table.name)
        return [f"{self._folder.location}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        if table.name in self._store:
            return self._store.read(table.name).select(*table.columns)
        return self._store.spark.read.schema(table.schema).parquet(*self.paths(table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data folder."""
    return DataFolder(spark, data_dir).read(table)
