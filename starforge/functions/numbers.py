"""Numeric column expressions. Parsers return null for invalid input and never raise."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from starforge.functions.text import PADDING_PATTERN

# Spark's casts also accept forms such as 1d and 0x1p3, so the syntax is checked first.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: Column | str) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding spaces; ``12.0`` is rejected."""
    return _extract_match(text, INTEGER, " ").try_cast("long")


def parse_decimal(text: Column | str, padding: str = " ") -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding ``padding``."""
    number = _extract_match(text, DECIMAL, padding).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def coerce_float(text: Column | str) -> Column:
    """Parse a finite double, ignoring surrounding whitespace. Values with commas become null."""
    return parse_decimal(text, PADDING_PATTERN)


def coerce_int(text: Column | str, integer_type: DataType | str = "long") -> Column:
    """Parse a number, ignoring commas, and truncate it toward zero: ``1,234.9`` becomes 1234."""
    number = _extract_match(F.replace(text, F.lit(",")), DECIMAL, PADDING_PATTERN).cast(
        "double"
    )
    # try_cast rejects every out-of-range value except 2^63, which it clamps to the maximum long.
    return F.nullif(number, F.lit(2.0**63)).try_cast(integer_type)


def coerce_numeric(text: Column | str, data_type: DataType) -> Column:
    """Leniently parse a string as a double or an integer type."""
    if isinstance(data_type, DoubleType):
        return coerce_float(text)
    return coerce_int(text, data_type)


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of longs in one JVM call; ``lit`` makes one call per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _extract_match(text: Column | str, pattern: str, padding: str) -> Column:
    extracted = F.regexp_extract(text, rf"\A{padding}*+({pattern}){padding}*+\z", 1)
    return F.nullif(extracted, F.lit(""))
