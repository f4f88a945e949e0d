"""A merge-on-read table that supports frequent upserts without a full rewrite for each one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from starforge.filesystem import Folder
from starforge.model import Table, build_schema
from starforge.operators.joins import null_safe_join
from starforge.operators.ranking import keep_last
from starforge.sources.store import LoadId, TableStore

_CHANGE_COLUMNS = build_schema(version=LongType(), is_removed=BooleanType())
# Compacting only from this changelog-to-base size ratio keeps the cost per changed row constant.
_MIN_CHANGED_SHARE = 0.25


class KeyedTable:
    """A table with one row per key, stored as a base table and a changelog.

    An upsert appends only its own rows to the changelog, which is merged with the base on read.
    :meth:`compact_if_due` rewrites the base once ``max_changes`` upserts have accumulated and reach
    a minimum fraction of its size. Files are sorted by the first key column, so filters on that
    column benefit from data skipping.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.store = store
        self.name = name
        self.keys = keys
        self.max_changes = max_changes
        self._changes = f"{name}_changes"

    def create(self, schema: StructType) -> KeyedTable:
        """Create the table if it does not exist."""
        changelog_schema = StructType([*schema, *_CHANGE_COLUMNS])
        self.store.create_tables(
            [Table(self.name, schema), Table(self._changes, changelog_schema)]
        )
        return self

    def read(self, key_filter: Column | bool = True) -> DataFrame:
        """Read the current row for each key, optionally filtered on the key columns."""
        base = self.store.read(self.name).where(F.lit(key_filter))
        changes = self.store.read(self._changes).where(F.lit(key_filter))
        latest = keep_last(changes, self.keys, "version").where(~F.col("is_removed"))
        unchanged = null_safe_join(
            base, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(latest.select(*base.columns))

    def upsert(
        self, updates: DataFrame, is_removed: Column | bool = False
    ) -> dict[str, DataFrame]:
        """Prepare an upsert of one row per key, to pass as ``append`` to :meth:`TableStore.commit`.

        Rows where ``is_removed`` is true are tombstones that delete their keys from the table.
        """
        change_columns = {
            "version": F.lit(self.store.version + 1),
            "is_removed": F.lit(is_removed),
        }
        return {
            self._changes: updates.withColumns(change_columns).sortWithinPartitions(
                self.keys[0]
            )
        }

    def commit_upsert(self, updates: DataFrame, load: LoadId | None = None) -> None:
        """Upsert one row per key in a standalone commit."""
        self.store.commit(append=self.upsert(updates), load=load)
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Merge the changelog into the base if both thresholds are met; reads are unaffected."""
        if len(self.store.paths(self._changes)) < self.max_changes:
            return
        if self._n_bytes(self._changes) >= _MIN_CHANGED_SHARE * self._n_bytes(
            self.name
        ):
            base = self.read().sortWithinPartitions(self.keys[0])
            empty_changelog = self.store.read(self._changes).limit(0)
            self.store.commit(replace={self.name: base, self._changes: empty_changelog})

    def _n_bytes(self, table: str) -> int:
        return sum(
            Folder(self.store.spark, path).n_bytes() for path in self.store.paths(table)
        )
