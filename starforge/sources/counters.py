"""High-water marks for a store's key columns, used to continue key sequences across loads."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import functions as F

from starforge.model import Table
from starforge.operators.columns import stack_rows, union_all
from starforge.sources.store import TableStore


class KeyColumn(NamedTuple):
    """A reference to a primary or foreign key column."""

    table: str
    column: str

    @classmethod
    def of(cls, table: Table) -> KeyColumn:
        """Return the primary key column of ``table``."""
        return cls(table.name, table.key)

    @property
    def counter(self) -> str:
        """The counter name under which a commit records this column's high-water mark."""
        return f"{self.table}.{self.column}"


def highest_keys(store: TableStore, columns: Iterable[KeyColumn]) -> dict[str, int]:
    """Return the store's high-water marks, computing any missing for ``columns`` (0 if empty).

    Only columns without a committed counter are scanned, so committing the result lets later
    loads skip the scan.
    """
    columns = set(columns)
    counters = {
        key.counter: 0 for key in columns if not store.paths(key.table)
    } | store.counters
    columns_to_scan = sorted(key for key in columns if key.counter not in counters)
    if not columns_to_scan:
        return counters
    max_keys = union_all(
        store.read(table).agg(
            stack_rows(
                ["counter", "highest"],
                [(key.counter, F.max(key.column)) for key in keys],
            )
        )
        for table, keys in groupby(columns_to_scan, attrgetter("table"))
    )
    return counters | {counter: max_key or 0 for counter, max_key in max_keys.collect()}
