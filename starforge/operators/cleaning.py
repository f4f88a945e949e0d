"""Column-wise cleaning steps. Each is a projection, so any chain of them runs in one stage."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starforge.functions.dates import date_parts, parse_date
from starforge.functions.numbers import coerce_numeric, parse_decimal, parse_integer
from starforge.functions.text import clean, drop_ends


def split_to_columns(
    frame: DataFrame,
    column: str,
    separator: str,
    names: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Split a column on every separator, ignoring quoting, and assign the tokens to ``names``.

    Missing tokens are null. Extra tokens are dropped, or fail the job when ``strict``. The
    token count is added as ``<column>_width``.
    """
    tokens = F.split(column, re.escape(separator))
    if strict:
        field_count_error = _raise_error(
            f"More than {len(names)} fields in {column}", column
        )
        tokens = F.when(F.array_size(tokens) > len(names), field_count_error).otherwise(
            tokens
        )
    fields = {name: F.get("_tokens", position) for position, name in enumerate(names)}
    return (
        frame.withColumn("_tokens", tokens)
        .withColumns({**fields, f"{column}_width": F.array_size("_tokens")})
        .drop("_tokens")
    )


def strip_ends(
    frame: DataFrame, columns: Iterable[str], first: int = 0, last: int = 0
) -> DataFrame:
    """Remove ``first`` leading and ``last`` trailing characters from each value unconditionally."""
    return frame.withColumns({name: drop_ends(name, first, last) for name in columns})


def fill_missing(frame: DataFrame, fill_values: Mapping[str, str | int]) -> DataFrame:
    """Replace only nulls with a per-column default, cast to the column's type."""
    types = {field.name: field.dataType for field in frame.schema}
    return frame.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(types[name]))
            for name, value in fill_values.items()
        }
    )


def cast_integers(
    frame: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse 64-bit integers. Invalid values become null, or fail the job when ``strict``."""
    return _cast_columns(frame, columns, parse_integer, "an integer", strict)


def cast_decimals(
    frame: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse finite doubles. Invalid values become null, or fail the job when ``strict``."""
    return _cast_columns(frame, columns, parse_decimal, "a number", strict)


def clean_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim string columns and replace missing-value placeholders with null."""
    return frame.withColumns({name: clean(name) for name in columns})


def coerce_columns(frame: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Leniently coerce string columns to numeric types. Unparseable values become null."""
    return frame.withColumns(
        {name: coerce_numeric(name, data_type) for name, data_type in types.items()}
    )


def with_calendar(frame: DataFrame, label: Column | str) -> DataFrame:
    """Add ``full_date`` and its date parts, all null where ``label`` is not a valid date."""
    return frame.withColumn("full_date", parse_date(label)).withColumns(
        date_parts("full_date")
    )


def _cast_columns(
    frame: DataFrame,
    columns: Iterable[str],
    parse: Callable[[str], Column],
    expected: str,
    strict: bool,
) -> DataFrame:
    def cast_column(name: str) -> Column:
        if strict:
            return F.coalesce(
                parse(name), _raise_error(f"Not {expected} in {name}", name)
            )
        return parse(name)

    return frame.withColumns({name: cast_column(name) for name in columns})


def _raise_error(message: str, column: str) -> Column:
    return F.raise_error(F.concat_ws(": ", F.lit(message), column))
