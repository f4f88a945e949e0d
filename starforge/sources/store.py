"""A file-based table store with atomic multi-table commits.

Spark's file writer has no cross-table transactions, and an overwrite deletes the old rows before
the new ones exist. Each write therefore goes to a new folder, and a versioned JSON manifest then
lists the folders that make up each table. Readers use the latest manifest and never see uncommitted
data. Nothing is deleted; :meth:`TableStore.unused_folders` lists candidates for cleanup.

A store supports one writer at a time. A commit fails if its version number already exists.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.filesystem import Folder, normalize_file_uri
from starforge.model import Table
from starforge.operators.columns import (
    conform_to_schema,
    create_empty_dataframe,
    union_all,
)
from starforge.scratch import resolve_output_folder
from starforge.session import run_concurrently


@dataclass(frozen=True)
class FileLayout:
    """The file format, read/write options and partition columns of a table."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @property
    def is_plain(self) -> bool:
        """Whether the layout is unpartitioned Parquet."""
        return self.format == "parquet" and not self.partition_by


class LoadId(NamedTuple):
    """An idempotency key that lets a retry detect that its load was already committed.

    A recurring source, such as a stream, assigns increasing numbers to its loads.
    """

    source: str
    number: int = 0


@dataclass
class _StoredTable:
    schema: dict
    layout: dict
    folders: list[str] = field(default_factory=list)
    borrowed: list[str] = field(default_factory=list)


@dataclass
class _VersionManifest:
    number: int = 0
    tables: dict[str, _StoredTable] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


class TableStore:
    """The tables at one location, as of when this instance was opened or last committed.

    If no location is given, a new store is created in the shared folder.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = Folder(spark, resolve_output_folder(spark, location)).location
        self._versions = Folder(spark, f"{self.location}/_versions")
        self._current = self._read_latest()

    def __contains__(self, table: str) -> bool:
        return table in self._current.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._current.tables)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current.number

    @property
    def counters(self) -> dict[str, int]:
        """Named counters committed along with the tables."""
        return dict(self._current.counters)

    def snapshot(self) -> TableStore:
        """Return a view pinned to the current version, unaffected by later commits."""
        return copy(self)

    def has_committed(self, load: LoadId | None) -> bool:
        """Return whether this load, or a later one from the same source, has been committed."""
        return (
            load is not None and self._current.loads.get(load.source, -1) >= load.number
        )

    def paths(self, table: str) -> list[str]:
        """Return a table's data paths, for tools that read the files directly."""
        metadata = self._current.tables[table]
        return [
            *metadata.borrowed,
            *[f"{self.location}/{folder}" for folder in metadata.folders],
        ]

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the paths in ``parts``. Later commits do not affect the result."""
        paths = self.paths(table) if parts is None else list(parts)
        return self._read(self._current.tables[table], paths)

    def parts_holding(self, table: str, file_uris: Iterable[str]) -> list[str]:
        """Return the paths a commit must remove to drop the given files, as reported by a scan.

        Each path is the file itself, unless the file is in a subfolder of an external
        (``borrowed``) folder, which can only be removed as a whole.
        """
        files = {normalize_file_uri(self.spark, uri) for uri in file_uris}
        ancestors = {
            file[:end] for file in files for end, char in enumerate(file) if char == "/"
        }
        return [
            part
            for part in self._parts(table, files)
            if part in files or part in ancestors
        ]

    def create_tables(
        self,
        tables: Iterable[Table],
        sources: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Create any missing tables, empty or as shallow clones of the Parquet in ``sources``.

        A shallow clone references the source files without copying any data. Those files are never
        modified, and must stay in place while the table references them.
        """
        missing_tables = [table for table in tables if table.name not in self]
        if missing_tables:
            manifest = deepcopy(self._current)
            for table in missing_tables:
                manifest.tables[table.name] = _create_table_metadata(
                    table.schema, FileLayout()
                )
                manifest.tables[table.name].borrowed = list(
                    (sources or {}).get(table.name, ())
                )
            self._publish(manifest, frames={})

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        layouts: Mapping[str, FileLayout] | None = None,
        counters: Mapping[str, int] | None = None,
        load: LoadId | None = None,
        retire: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        """Write all the DataFrames, then make them visible atomically.

        Appended rows are conformed to their table's schema. ``layouts`` applies to new or replaced
        tables, which default to unpartitioned Parquet. ``retire`` removes paths returned by
        :meth:`parts_holding` from their tables.
        """
        append = append or {}
        replace = replace or {}
        layouts = layouts or {}
        manifest = deepcopy(self._current)
        for name, removed_paths in (retire or {}).items():
            self._leave_out(manifest.tables[name], name, set(removed_paths))
        frames = dict(**append, **replace)
        for name, df in frames.items():
            if name in replace or name not in manifest.tables:
                manifest.tables[name] = _create_table_metadata(
                    df.schema, layouts.get(name, FileLayout())
                )
        manifest.counters.update(counters or {})
        if load:
            manifest.loads[load.source] = load.number
        self._publish(manifest, frames)

    def compact(self, newest: int | None = None) -> None:
        """Compact the folders of each unpartitioned Parquet table into one.

        If ``newest`` is set, only that many of the most recent folders are compacted, and tables
        with fewer folders are skipped.
        """
        manifest, compacted = deepcopy(self._current), {}
        for name, table in manifest.tables.items():
            n_folders = newest or len(table.folders)
            if (
                1 < n_folders <= len(table.folders)
                and FileLayout(**table.layout).is_plain
            ):
                df = self._read(table, self.paths(name)[-n_folders:])
                compacted[name] = df.hint("rebalance").sortWithinPartitions(df[0])
                del table.folders[-n_folders:]
        if compacted:
            self._publish(manifest, compacted)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by superseded versions and failed writes.

        They can be deleted once all earlier readers and writers have finished and no shallow clone
        of this store references them.
        """
        unused = []
        for table, metadata in self._current.tables.items():
            used = {part.split("/")[1] for part in metadata.folders}
            names = Folder(self.spark, f"{self.location}/{table}").names()
            unused += [
                f"{self.location}/{table}/{name}" for name in names if name not in used
            ]
        return unused

    def _parts(self, table: str, files: Collection[str]) -> Iterator[str]:
        """Yield a table's paths, expanding the parent folders of ``files`` into their contents."""
        parent_folders = {file.rpartition("/")[0] for file in files}
        for path in self.paths(table):
            if path in parent_folders:
                names = Folder(self.spark, path).names()
                yield from (
                    f"{path}/{name}"
                    for name in names
                    if not name.startswith(("_", "."))
                )
            else:
                yield path

    def _leave_out(
        self, metadata: _StoredTable, table: str, removed_paths: set[str]
    ) -> None:
        remaining = [
            part
            for part in self._parts(table, removed_paths)
            if part not in removed_paths
        ]
        root = f"{self.location}/"
        metadata.borrowed = [
            part for part in remaining if not part.startswith(f"{root}{table}/")
        ]
        metadata.folders = [
            part[len(root) :]
            for part in remaining
            if part.startswith(f"{root}{table}/")
        ]

    def _read(self, table: _StoredTable, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        layout = FileLayout(**table.layout)
        if not paths:
            return create_empty_dataframe(self.spark, schema)
        reader = (
            self.spark.read.schema(schema)
            .format(layout.format)
            .options(**layout.options)
        )
        if layout.partition_by:
            return union_all(map(reader.load, paths)).select(*schema.fieldNames())
        return reader.load(paths)

    def _publish(
        self, manifest: _VersionManifest, frames: Mapping[str, DataFrame]
    ) -> None:
        """Write each DataFrame to its table, then publish ``manifest`` as the current version."""
        manifest.number += 1
        writes = []
        for name, df in frames.items():
            folder = f"{name}/v{manifest.number}-{uuid4().hex}"
            manifest.tables[name].folders.append(folder)
            writes.append(
                partial(_write, df, manifest.tables[name], f"{self.location}/{folder}")
            )
        run_concurrently(self.spark, writes)
        self._versions.publish_text(
            _version_file_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._current = manifest

    def _read_latest(self) -> _VersionManifest:
        latest_file = self._versions.last_name("*.json")
        if latest_file is None:
            return _VersionManifest()
        content = json.loads(self._versions.read_text(latest_file))
        tables = {
            name: _StoredTable(**table) for name, table in content.pop("tables").items()
        }
        return _VersionManifest(tables=tables, **content)


def publish(
    spark: SparkSession, location: str | None, **tables: DataFrame
) -> TableStore:
    """Commit a job's output tables atomically, replacing those of any previous run."""
    store = TableStore(spark, location)
    store.commit(replace=tables)
    return store


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _create_table_metadata(schema: StructType, layout: FileLayout) -> _StoredTable:
    return _StoredTable(schema.toNullable().jsonValue(), asdict(layout))


def _write(rows: DataFrame, table: _StoredTable, path: str) -> None:
    layout = FileLayout(**table.layout)
    conformed = conform_to_schema(rows, StructType.fromJson(table.schema))
    conformed.write.save(
        path, layout.format, partitionBy=list(layout.partition_by), **layout.options
    )
