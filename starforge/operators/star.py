"""Joins between a fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.model import DimensionLink, StarSpec, Table
from starforge.operators.joins import join_lookup_tables, null_safe_join
from starforge.operators.key_sets import prefilter_for_join
from starforge.operators.ranking import top_k
from starforge.scratch import materialize_counted

# Candidate facts to try per top-k result before falling back to joining the full fact table.
_CONTENDERS_PER_PLACE = 10
_MAX_CONTENDERS = 10_000


class Star:
    """The tables of a star schema, each loaded lazily by ``open_table``."""

    def __init__(self, spec: StarSpec, open_table: Callable[[Table], DataFrame]):
        self.spec = spec
        self._open_table = open_table
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def facts(self) -> DataFrame:
        """The fact table."""
        return self[self.spec.fact]

    def role(self, link: DimensionLink) -> DataFrame:
        """Return a dimension with its key and member columns renamed for the given role."""
        dimension = link.dimension
        return self[dimension].withColumnsRenamed(
            {dimension.key: link.key, dimension.member: link.value}
        )

    def join(
        self, frame: DataFrame, links: Iterable[DimensionLink], how: str = "inner"
    ) -> DataFrame:
        """Join the linked dimensions to facts, or to aggregates that retain their foreign keys.

        An inner join drops rows with a null or orphaned foreign key; a left join keeps them.
        """
        for link in links:
            frame = frame.join(self.role(link), link.key, how)
        return frame

    def flatten(self, facts: DataFrame | None = None) -> DataFrame:
        """Denormalize the given stored facts (all by default) by left-joining every dimension."""
        links = self.spec.links[::-1]
        large_dimensions = {
            link.key: self.role(link) for link in links if not link.dimension.code_list
        }
        joined = join_lookup_tables(
            self.facts if facts is None else facts, self.spec.fact.key, large_dimensions
        )
        # Join the code lists last to avoid shuffling their text columns.
        return self.join(
            joined, [link for link in links if link.dimension.code_list], "left"
        )

    def matches(
        self, records: DataFrame, natural_key: Sequence[str], record_id: str
    ) -> DataFrame:
        """Match facts to records on the natural key, returning the fact key and ``record_id``.

        ``records`` must have one row per natural key. Matching uses text values because a label
        may have several surrogate keys. The join is null-safe and treats orphaned keys as null.
        """
        return self._match(
            self._candidates(records, natural_key), records, natural_key, record_id
        )

    def latest_matches(
        self, records: DataFrame, natural_key: Sequence[str], record_id: str
    ) -> DataFrame:
        """Like :meth:`matches`, but return only the highest fact key per matched record."""
        facts = self._candidates(records, natural_key)
        max_key = F.max(self.spec.fact.key).alias(self.spec.fact.key)
        # Deduplicate before joining, since a fact may have many duplicates.
        deduplicated = facts.groupBy(*facts.columns[1:]).agg(max_key)
        return (
            self._match(deduplicated, records, natural_key, record_id)
            .groupBy(record_id)
            .agg(max_key)
        )

    def top_joined(
        self, links: Sequence[DimensionLink], rank_by: Sequence[Column], k: int
    ) -> DataFrame:
        """Return the top ``k`` facts after inner-joining ``links``, with their rank in ``place``.

        ``rank_by`` must use only fact columns and produce no ties. If ``k`` of the top candidates
        remain after the joins, they are the exact result and no table needs to be shuffled.
        Otherwise, this falls back to joining the full fact table.
        """
        n_candidates = k * _CONTENDERS_PER_PLACE
        if n_candidates <= _MAX_CONTENDERS:
            candidates = self.facts.orderBy(
                *[column.desc() for column in rank_by]
            ).limit(n_candidates)
            for link in links:
                candidates = self.role(link).join(F.broadcast(candidates), link.key)
            top_facts, n_found = materialize_counted(top_k(candidates, rank_by, k))
            if n_found == k:
                return top_facts
        return top_k(self.join(self.facts, links), rank_by, k)

    def _candidates(self, records: DataFrame, natural_key: Sequence[str]) -> DataFrame:
        """Select each candidate fact's key, then its natural key columns or their foreign keys."""
        foreign_keys = {link.value: link.key for link in self.spec.links}
        columns = [foreign_keys.get(name, name) for name in natural_key]
        facts = self.facts.select(self.spec.fact.key, *columns)
        if fact_cols := [name for name in natural_key if name in facts.columns]:
            # Filter out most facts before they are shuffled for the dimension joins.
            facts = prefilter_for_join(facts, records.select(*fact_cols))
        return facts

    def _match(
        self,
        facts: DataFrame,
        records: DataFrame,
        natural_key: Sequence[str],
        record_id: str,
    ) -> DataFrame:
        links = [link for link in self.spec.links if link.value in natural_key]
        resolved = self.join(facts, links, "left").select(
            self.spec.fact.key, *natural_key
        )
        matched = null_safe_join(
            resolved, records.select(record_id, *natural_key), natural_key, "inner"
        )
        return matched.select(self.spec.fact.key, record_id)
