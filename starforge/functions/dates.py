"""Column expressions for parsing release date labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import collapse_spaces

_NUMBER = "[0-9]{1,2}"
_YEAR = "(?!0000)[0-9]{4}"

# Supported date formats, each mapped to a validation regex. Checking the regex first is stricter
# than Spark's parser, and avoids the cost of an exception for each format that fails.
DATE_FORMATS = {
    "MMMM d, yyyy": f"[A-Za-z]{{4,9}} {_NUMBER}, {_YEAR}",
    "MMM d, yyyy": f"[A-Za-z]{{3}} {_NUMBER}, {_YEAR}",
    "yyyy-M-d": f"{_YEAR}-{_NUMBER}-{_NUMBER}",
    "d-MMM-yyyy": f"{_NUMBER}-[A-Za-z]{{3}}-{_YEAR}",
    "M/d/yyyy": f"{_NUMBER}/{_NUMBER}/{_YEAR}",
}

DATE_PARTS = {
    "release_year": F.year,
    "release_month": F.month,
    "release_day": F.dayofmonth,
    "quarter": F.quarter,
}

_PARENTHESES_PATTERN = r"\(([^()]*+)\)"


def parse_date(
    label: Column | str, formats: Mapping[str, str] = DATE_FORMATS
) -> Column:
    """Parse a label with the first fully matching format; unmatched or invalid dates become null.

    Month names are case-insensitive, and any run of whitespace is treated as a single space.
    """
    normalized = collapse_spaces(label)
    return F.coalesce(
        *[
            F.when(
                normalized.rlike(rf"\A{regex}\z"),
                F.try_to_date(normalized, date_format),
            )
            for date_format, regex in formats.items()
        ]
    )


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Derive the year, month, day of month and calendar quarter."""
    return {name: extract_part(date_col) for name, extract_part in DATE_PARTS.items()}


def extract_parenthesized_suffix(label: Column | str) -> Column:
    """Extract ``X`` from a trailing ``(X)``, or return an empty string if there is none."""
    return F.regexp_extract(label, rf"{_PARENTHESES_PATTERN}\z", 1)


def strip_parenthesized_suffix(
    label: Column | str, stray_quote: bool = False
) -> Column:
    """Remove a trailing ``(X)``; with ``stray_quote``, also match a trailing ``(X)"``."""
    quote_pattern = '"?' if stray_quote else ""
    return F.regexp_replace(label, rf"{_PARENTHESES_PATTERN}{quote_pattern}\z", "")
