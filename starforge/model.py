"""A declarative description of a star schema, from which loads, joins and checks are derived."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A named table whose first column is its 64-bit primary key."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.columns[0]

    @property
    def columns(self) -> list[str]:
        """All column names in order."""
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose natural key is the string column named by ``member``.

    ``describe`` derives any other attributes from the natural key. New surrogate keys normally
    start above every key referenced by a fact, so they cannot collide with an orphaned foreign key.
    In a ``gapless`` dimension, a plain append continues right after the highest stored key.
    ``code_list`` marks a dimension whose cardinality stays low regardless of the number of facts.
    """

    member: str
    describe: Callable[[DataFrame], DataFrame] | None = field(
        default=None, compare=False
    )
    gapless: bool = False
    code_list: bool = False


@dataclass(frozen=True)
class DimensionLink:
    """A foreign key relationship from a fact table to a dimension.

    ``value`` names the natural key column in flat records, and ``key`` names the foreign key column
    in the fact table. Several links may share a role-playing dimension.
    """

    name: str
    dimension: Dimension
    value: str

    @property
    def key(self) -> str:
        """The name of the fact's foreign key column."""
        return f"{self.name}_id"


def get_distinct_dimensions(links: Iterable[DimensionLink]) -> list[Dimension]:
    """Return the distinct dimensions referenced by the links."""
    return list(dict.fromkeys(link.dimension for link in links))


@dataclass(frozen=True)
class StarSpec:
    """A fact table and its links to dimensions."""

    fact: Table
    links: tuple[DimensionLink, ...]

    @property
    def dimensions(self) -> list[Dimension]:
        """The distinct dimensions referenced by the fact table."""
        return get_distinct_dimensions(self.links)

    @property
    def tables(self) -> list[Table]:
        """All tables in the required write order: dimensions before facts."""
        return [*self.dimensions, self.fact]

    @property
    def record_columns(self) -> list[str]:
        """Flat record columns: fact columns minus the primary key, with natural keys for foreign keys."""
        natural_key_columns = {link.key: link.value for link in self.links}
        return [natural_key_columns.get(name, name) for name in self.fact.columns[1:]]

    def links_to(self, dimension: Dimension) -> list[DimensionLink]:
        """Return the links that reference ``dimension``, one per role."""
        return [link for link in self.links if link.dimension == dimension]
