"""String column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Padding also includes the four ASCII separator control characters.
PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# Regex equivalents of the two character sets above.
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"
PADDING_PATTERN = rf"[{WHITE_SPACE_PATTERN}\x1c-\x1f]"

_NAN_SPELLINGS = ["".join(letters) for letters in product("nN", "aA", "nN")]


def strip(text: Column | str) -> Column:
    """Remove leading and trailing padding; Spark's own ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(PADDING))


def clean(text: Column | str) -> Column:
    """Strip padding, returning null if the result is empty or ``nan`` (case-insensitive)."""
    stripped = strip(text)
    return F.when((stripped != "") & ~stripped.isin(_NAN_SPELLINGS), stripped)


def collapse_spaces(text: Column | str, white_space: str = PADDING_PATTERN) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{white_space}+", " ")


def drop_ends(text: Column | str, first: int = 0, last: int = 0) -> Column:
    """Drop ``first`` leading and ``last`` trailing characters; shorter strings become empty."""
    return F.substring(
        text, first + 1, F.greatest(F.length(text) - (first + last), F.lit(0))
    )


def fold_name(name: Column | str) -> Column:
    """Normalize a name for matching: strip accents, lowercase, and collapse and trim whitespace."""
    # Spark has no function for Unicode normalization.
    nfd_udf = F.pandas_udf(lambda names: names.str.normalize("NFD"), "string")
    unaccented = F.regexp_replace(nfd_udf(name), r"\p{Mn}+", "")
    return F.trim(collapse_spaces(F.lower(unaccented), WHITE_SPACE_PATTERN))


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in order, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_true_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
