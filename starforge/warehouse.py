"""Load flat records into a stored star schema.

Each load commits twice: new dimension members first, then all of its facts. A failure between the
two commits leaves unreferenced members, which a retry reuses, but never orphaned facts. Loads with
a :class:`LoadId` are idempotent.

Input records have the columns in :attr:`StarSpec.record_columns` plus a unique ``row_id`` that
defines their order.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from starforge.functions.measures import total
from starforge.model import (
    Dimension,
    DimensionLink,
    StarSpec,
    Table,
    get_distinct_dimensions,
    build_schema,
)
from starforge.operators.columns import union_all
from starforge.operators.dimensions import (
    KeyedMembers,
    assign_surrogate_keys,
    build_dimension_rows,
    get_distinct_members,
    lookup_keys,
    read_dimension_members,
)
from starforge.operators.joins import remap_keys
from starforge.operators.key_sets import (
    count_rows_and_keys,
    semi_join_on_key,
    anti_join_on_key,
)
from starforge.operators.ordering import build_row_number_column
from starforge.operators.ranking import keep_first, keep_last
from starforge.operators.star import Star
from starforge.scratch import (
    materialize_counted,
    materialize_with_metrics,
    scratch_scope,
)
from starforge.session import run_concurrently
from starforge.sources.counters import KeyColumn, highest_keys
from starforge.sources.store import LoadId, TableStore
from starforge.sources.tables import DataFolder

_log = logging.getLogger(__name__)

ROW_ID = "row_id"

# Maps each member name merged by a repair to the name of the surviving member.
ALIASES = Table(
    "member_aliases",
    build_schema(alias=StringType(), member_name=StringType(), table_name=StringType()),
)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Empty if the load was already committed."""

    n_records: int = 0
    n_inserted: int = 0
    n_updated: int = 0
    members_delivered: Mapping[str, int] = field(default_factory=dict)
    members_added: Mapping[str, int] = field(default_factory=dict)
    lines_dropped: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, members: KeyedMembers, **counts: int) -> LoadReport:
        """Build and log a report from a load's dimension members and row counts."""
        report = cls(
            members_delivered=members.n_delivered, members_added=members.n_new, **counts
        )
        _log.info("%s", report)
        return report


class Warehouse:
    """A star schema backed by a table store. Missing tables are created empty.

    Also maintains the ``load_log`` audit table, which tracks which record inserted or updated each
    fact and in which store version.
    """

    def __init__(self, store: TableStore, spec: StarSpec):
        self.store = store
        self.spec = spec
        self._fact_key = KeyColumn.of(spec.fact)
        log_key_types = dict.fromkeys([spec.fact.key, ROW_ID, "version"], LongType())
        self._load_log = Table(
            "load_log", build_schema(**log_key_types, action=StringType())
        )
        store.create_tables([*spec.tables, self._load_log])

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        spec: StarSpec,
        data_dir: str,
        location: str | None = None,
        required_tables: Iterable[Table] | None = None,
    ) -> Warehouse:
        """Open the warehouse at ``location``, initializing missing tables from ``data_dir``.

        ``data_dir`` is never modified. It must contain any of ``required_tables`` (all tables by
        default) that the warehouse lacks.
        """
        source = DataFolder(spark, data_dir)
        store = TableStore(spark, location)
        available = [table for table in [*spec.tables, ALIASES] if table in source]
        for table in required_tables or spec.tables:
            if table not in available and table.name not in store:
                raise FileNotFoundError(
                    f"There is no table {table.name} in {data_dir}."
                )
        store.create_tables(
            available, {table.name: source.paths(table) for table in available}
        )
        return cls(store, spec)

    @property
    def star(self) -> Star:
        """The current snapshot of the star schema."""
        snapshot = self.store.snapshot()
        return Star(self.spec, lambda table: snapshot.read(table.name))

    def newest_facts(self, count: int) -> DataFrame:
        """Read the most recently inserted facts; file statistics let the scan skip older ones."""
        max_key = highest_keys(self.store, [self._fact_key])[self._fact_key.counter]
        return self.star.facts.where(F.col(self.spec.fact.key) > max_key - count)

    def changes(self, since: int = 0) -> DataFrame:
        """Return the fact key, ``row_id`` and ``action`` of each change after version ``since``."""
        return (
            self.store.read(self._load_log.name)
            .where(F.col("version") > since)
            .drop("version")
        )

    def table_sizes(self) -> DataFrame:
        """Count the rows and distinct keys of each table in the current snapshot."""
        star = self.star
        return union_all(
            count_rows_and_keys(star[table], table.key).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table in self.spec.tables
        )

    def resolve_aliases(self, records: DataFrame) -> DataFrame:
        """Replace aliases with canonical names so that a load does not recreate merged members."""
        if ALIASES.name not in self.store:
            return records
        aliases = self.store.read(ALIASES.name)
        for dimension in self.spec.dimensions:
            mapping = aliases.where(F.col("table_name") == dimension.name).drop(
                "table_name"
            )
            value_columns = [link.value for link in self.spec.links_to(dimension)]
            records = remap_keys(records, value_columns, mapping)
        return records

    def add_members(
        self, records: DataFrame, links: Sequence[DimensionLink]
    ) -> LoadReport:
        """Insert new dimension members for the given links without loading any facts."""
        with scratch_scope(self.store.spark):
            return LoadReport.of(self._commit_members(records, links))

    def append(self, records: DataFrame, load: LoadId | None = None) -> LoadReport:
        """Insert every record as a new fact, even duplicates of other records or stored facts."""
        if self.store.has_committed(load):
            return LoadReport()
        with scratch_scope(self.store.spark):
            records, n_records = self._while_finding_keys(
                partial(materialize_counted, records)
            )
            members = self._insert(records, n_records, load=load)
            return LoadReport.of(members, n_records=n_records, n_inserted=n_records)

    def append_new(self, records: DataFrame, natural_key: Sequence[str]) -> LoadReport:
        """Append the first record for each natural key not yet in the fact table. Idempotent."""
        with scratch_scope(self.store.spark):
            deduplicate = partial(
                _deduplicate_records, records, natural_key, keep_first
            )
            deduped, n_records = self._while_finding_keys(deduplicate)
            matches = self.star.latest_matches(deduped, natural_key, ROW_ID)
            new_records, n_new = materialize_counted(
                anti_join_on_key(deduped, matches, ROW_ID)
            )
            members = self._insert(new_records, n_new, merging=True)
            return LoadReport.of(members, n_records=n_records, n_inserted=n_new)

    def upsert(self, records: DataFrame, natural_key: Sequence[str]) -> LoadReport:
        """Upsert the last record for each natural key into the fact table.

        Every matching fact has all its values overwritten but keeps its surrogate key. Unmatched
        records are inserted. Only files containing a fact whose values change are rewritten, and
        they are replaced atomically, so a replay rewrites nothing.
        """
        fact, links = self.spec.fact, self.spec.links
        with scratch_scope(self.store.spark):
            deduplicate = partial(_deduplicate_records, records, natural_key, keep_last)
            deduped, n_records = self._while_finding_keys(deduplicate)
            commit_members = partial(self._commit_members, deduped, links, merging=True)
            split = partial(
                _split_matched_and_new,
                deduped,
                self.star.matches(deduped, natural_key, ROW_ID),
            )
            members, split_result = run_concurrently(
                self.store.spark, [commit_members, split]
            )
            (updated, n_updated), (new_row_ids, n_new) = split_result
            keys, max_key = self._new_fact_keys(new_row_ids, n_new)
            inserted = new_row_ids.withColumn(fact.key, keys)
            changes = self._logged(updated, "updated").union(
                self._logged(inserted, "inserted")
            )
            staged = changes.join(lookup_keys(deduped, members.all, links), ROW_ID)
            changed, n_changed, stale_parts = self._differences(
                staged.select(*fact.columns), updated
            )
            unchanged = anti_join_on_key(
                self.store.read(fact.name, stale_parts), changed, fact.key
            )
            fact_writes = {fact.name: unchanged.union(changed)} if n_changed else {}
            self.store.commit(
                append={**fact_writes, self._load_log.name: changes},
                retire={fact.name: stale_parts},
                counters={self._fact_key.counter: max_key + n_new},
            )
        return LoadReport.of(
            members, n_records=n_records, n_inserted=n_new, n_updated=n_updated
        )

    def last_taken_key(self, dimension: Dimension) -> int:
        """Return the highest key allocated by a dimension or used in a foreign key to it."""
        key_columns = self._key_holders(dimension, with_facts=True)
        max_keys = highest_keys(self.store, key_columns)
        return max(max_keys[column.counter] for column in key_columns)

    def revise(
        self,
        tables: Mapping[Table, DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
        last_keys: Mapping[Table, int] | None = None,
        aliases: DataFrame | None = None,
    ) -> None:
        """Atomically replace tables in the star schema. Used by repairs.

        The same commit appends ``logs`` to auxiliary tables and merges ``aliases`` with the stored
        ones. A repair that allocates keys passes the highest in ``last_keys``. The high-water
        marks of the old tables are persisted, so keys deleted by a repair are never reused.
        """
        key_columns = [KeyColumn.of(table) for table in tables]
        if self.spec.fact in tables:
            key_columns += [
                KeyColumn(self.spec.fact.name, link.key) for link in self.spec.links
            ]
        allocated = {
            KeyColumn.of(table).counter: key for table, key in (last_keys or {}).items()
        }
        replacements = {
            table.name: df.select(*table.columns) for table, df in tables.items()
        }
        if aliases is not None:
            replacements[ALIASES.name] = self._with_earlier_aliases(aliases)
        counters = highest_keys(self.store, key_columns) | allocated
        self.store.commit(replace=replacements, append=logs, counters=counters)

    def _with_earlier_aliases(self, aliases: DataFrame) -> DataFrame:
        """Combine new and stored aliases, remapping stored ones whose target has been merged."""
        aliases = aliases.select(*ALIASES.columns)
        if ALIASES.name in self.store:
            merge_targets = aliases.toDF("member_name", "merged_into", "table_name")
            existing = (
                self.store.read(ALIASES.name)
                .join(aliases, ["table_name", "alias"], "left_anti")
                .join(merge_targets, ["table_name", "member_name"], "left")
                .withColumn("member_name", F.coalesce("merged_into", "member_name"))
            )
            aliases = aliases.union(existing.select(*ALIASES.columns))
        return aliases.where(F.col("alias") != F.col("member_name")).distinct()

    def _differences(
        self, staged: DataFrame, updated: DataFrame
    ) -> tuple[DataFrame, int, list[str]]:
        """Materialize and count the new or changed facts, and list the parts to rewrite."""
        fact = self.spec.fact
        row_struct = F.struct(*fact.columns)
        stored = self.star.facts.select(
            fact.key, row_struct.alias("stored"), F.input_file_name().alias("file")
        )
        joined = staged.join(
            semi_join_on_key(stored, updated, fact.key), fact.key, "left"
        )
        changed, metrics = materialize_with_metrics(
            joined.where(~row_struct.eqNullSafe(F.col("stored"))).drop("stored"),
            n_rows=F.count("*"),
            files=F.collect_set("file"),
        )
        stale_parts = self.store.parts_holding(fact.name, metrics["files"])
        return changed.drop("file"), metrics["n_rows"], stale_parts

    def _insert(
        self,
        records: DataFrame,
        n_records: int,
        load: LoadId | None = None,
        merging: bool = False,
    ) -> KeyedMembers:
        fact, links = self.spec.fact, self.spec.links
        commit_members = partial(self._commit_members, records, links, merging)
        build_keys = partial(self._new_fact_keys, records, n_records)
        members, (keys, max_key) = run_concurrently(
            self.store.spark, [commit_members, build_keys]
        )
        self.store.commit(
            append={
                fact.name: lookup_keys(
                    records, members.all, links, numbers={fact.key: keys}
                ),
                self._load_log.name: self._logged(
                    records.withColumn(fact.key, keys), "inserted"
                ),
            },
            counters={self._fact_key.counter: max_key + n_records},
            load=load,
        )
        return members

    def _while_finding_keys[T](self, action: Callable[[], T]) -> T:
        """Run ``action`` while scanning for unrecorded key high-water marks, then commit them."""
        key_columns = [
            self._key_holders(table, with_facts=True) for table in self.spec.dimensions
        ]
        scan_keys = partial(
            highest_keys, self.store, chain([self._fact_key], *key_columns)
        )
        result, max_keys = run_concurrently(self.store.spark, [action, scan_keys])
        if max_keys != self.store.counters:
            self.store.commit(counters=max_keys)
        return result

    def _new_fact_keys(self, new_records: DataFrame, n_new: int) -> tuple[Column, int]:
        """Return a surrogate key column for materialized records, and the previous maximum key."""
        max_key = highest_keys(self.store, [self._fact_key])[self._fact_key.counter]
        return (
            build_row_number_column(new_records, n_new, ROW_ID, start=max_key + 1),
            max_key,
        )

    def _commit_members(
        self, records: DataFrame, links: Sequence[DimensionLink], merging: bool = False
    ) -> KeyedMembers:
        dimensions = get_distinct_dimensions(links)
        # In a merge, reusing a dangling foreign key would change the natural key of a stored fact.
        key_columns = {
            table.name: self._key_holders(
                table, with_facts=merging or not table.gapless
            )
            for table in dimensions
        }
        max_keys = highest_keys(self.store, chain(*key_columns.values()))
        offsets = {
            name: max(max_keys[col.counter] for col in cols)
            for name, cols in key_columns.items()
        }

        incoming = get_distinct_members(records, links, ROW_ID)
        members = assign_surrogate_keys(
            incoming, read_dimension_members(self.star, dimensions), offsets
        )
        new_rows = {}
        for table in dimensions:
            if n_new := members.n_new[table.name]:
                new_rows[table.name] = build_dimension_rows(members.new, table)
                max_keys[KeyColumn.of(table).counter] = offsets[table.name] + n_new
        self.store.commit(append=new_rows, counters=max_keys)
        return members

    def _key_holders(self, dimension: Dimension, with_facts: bool) -> list[KeyColumn]:
        links = self.spec.links_to(dimension) if with_facts else []
        foreign_keys = [KeyColumn(self.spec.fact.name, link.key) for link in links]
        return [KeyColumn.of(dimension), *foreign_keys]

    def _logged(self, facts: DataFrame, action: str) -> DataFrame:
        audit_columns = {
            "version": F.lit(self.store.version + 1),
            "action": F.lit(action),
        }
        return facts.withColumns(audit_columns).select(*self._load_log.columns)


def _deduplicate_records(
    records: DataFrame, natural_key: Sequence[str], keep: Callable[..., DataFrame]
) -> tuple[DataFrame, int]:
    """Materialize one record per natural key and return the result with the input row count."""
    deduped = keep(records, natural_key, ROW_ID, F.count("*").alias("n_copies"))
    deduped, metrics = materialize_with_metrics(deduped, n_records=total("n_copies"))
    return deduped.drop("n_copies"), metrics["n_records"]


def _split_matched_and_new(
    records: DataFrame, matches: DataFrame
) -> tuple[tuple[DataFrame, int], tuple[DataFrame, int]]:
    """Materialize and count the matches, then the row IDs of the unmatched records."""
    matched, n_matched = materialize_counted(matches)
    unmatched = anti_join_on_key(records.select(ROW_ID), matched, ROW_ID)
    return (matched, n_matched), materialize_counted(unmatched)
