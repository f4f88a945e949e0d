"""Reference SQL for validating job results on data that fits on one machine.

Each ``.sql`` file sits next to the code it specifies, uses the DuckDB dialect, and refers to input
tables by name. The macro ``{{name}}`` expands to the query in ``name.sql``, and ``{{name(value)}}``
to the expression in that file with ``value`` substituted for ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_MACRO_PATTERN = re.compile(r"\{\{(?P<name>\w+)(?:\((?P<value>[^{}]*)\))?\}\}")


@cache
def sql_definition(name: str) -> str:
    """Load a SQL definition by name, with all macros expanded."""
    path = next(_PACKAGE.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL definition is named {name}.")
    return expand_macros(path.read_text(encoding="utf-8"))


def expand_macros(statement: str) -> str:
    """Recursively expand the macros in a SQL statement."""

    def expand_match(match: re.Match) -> str:
        return (
            "(\n"
            + sql_definition(match["name"]).replace("$1", match["value"] or "")
            + ")"
        )

    return _MACRO_PATTERN.sub(expand_match, statement)
