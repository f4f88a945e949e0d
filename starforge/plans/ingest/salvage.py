"""Recover CSV lines that have more fields than their header.

These lines have unquoted commas inside a value, as in ``June 1, 1994`` or ``Kite, Inc.``, or extra
trailing fields. Each candidate parse has a cost that penalizes invalid values, unexpected commas
and unused fields. Dynamic programming finds the two lowest-cost parses in time linear in the number
of fields.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.delimited import null_if_missing
from starforge.functions.text import join_true_condition_names, clean
from starforge.movies import (
    CLEANED_LINES,
    CLEANED_TO_STANDARD_COLUMNS,
    STANDARD_COLUMNS,
)
from starforge.operators.columns import with_column_no_pushdown
from starforge.operators.csv_lines import header_layouts, split_lines
from starforge.sources.tables import read_table


class _ColumnSyntax(NamedTuple):
    """Regex patterns for the start of a value and the text around an expected embedded comma."""

    look: str = ""
    after_comma: str = "(?!)"
    before_comma: str = ""
    is_text: bool = False
    starts_with_space: bool = False


_TEXT_PATTERN = r"^(?![-+$]*[0-9.][-+0-9.,eE]*( \(.*)?$)"
_LEADING_WORD_PATTERN = r"^ \p{L}"
_CLOSING_PAREN_PATTERN = r"^ [^()]*\)"
_NAME_SYNTAX = _ColumnSyntax(_TEXT_PATTERN, _LEADING_WORD_PATTERN, is_text=True)
_PERSON_SYNTAX = _ColumnSyntax(
    _TEXT_PATTERN, r"^ (?i)(Jr|Sr|II|III|IV)\b", is_text=True
)
_AMOUNT_SYNTAX = _ColumnSyntax(
    r"^[-+$]*([1-9][0-9]{0,2}(,[0-9]{3})+|[0-9]*)(\.[0-9]*)?([eE][-+]?[0-9]+)?$",
    after_comma=r"^[0-9]{3}\b",
    before_comma=r"(?<![0-9.])([1-9][0-9]?|[0-9]{3})$",
)
_SYNTAX_BY_COLUMN = {
    "name": _ColumnSyntax("", r"^( \S|[0-9]{3}(?![0-9.]))", is_text=True),
    "rating": _ColumnSyntax(_TEXT_PATTERN, is_text=True),
    "genre": _NAME_SYNTAX,
    "year": _ColumnSyntax(r"^[0-9]{4}(\.0)?$"),
    "released": _ColumnSyntax(
        "[0-9]|^TBA$", rf"^ +[0-9]{{4}}\b|{_CLOSING_PAREN_PATTERN}"
    ),
    "release_year_and_country": _ColumnSyntax(
        r"^([0-9]{4}\b|not mentioned)", _CLOSING_PAREN_PATTERN, starts_with_space=True
    ),
    "score": _ColumnSyntax(
        r"^[-+]?[0-9]{0,2}([.,][0-9]*)?$", r"^[0-9]\b", r"(?<![0-9.])[0-9]{1,2}$"
    ),
    "votes": _AMOUNT_SYNTAX,
    "director": _PERSON_SYNTAX,
    "writer": _PERSON_SYNTAX,
    "star": _PERSON_SYNTAX,
    "country": _NAME_SYNTAX,
    "budget": _AMOUNT_SYNTAX,
    "gross": _AMOUNT_SYNTAX,
    "company": _NAME_SYNTAX,
    "runtime": _ColumnSyntax(r"^[-+]?[0-9]{1,3}(\.[0-9]*)?( min)?$"),
}
_DEFAULT_SYNTAX = _ColumnSyntax(is_text=True)
_SYNTAXES = list(dict.fromkeys([*_SYNTAX_BY_COLUMN.values(), _DEFAULT_SYNTAX]))
_OVERFLOW_SYNTAX_ID = len(_SYNTAXES)

# Parse penalties. A leading space suggests that a value was split on an embedded comma.
_UNUSED_FIELD = 2
_UNUSUAL_COMMA = 2
_LEADING_SPACE = 3
_ODD_VALUE = 4
_ODD_COMMA = 8
# Accept a parse only if it costs at least this much less than every other candidate.
_MIN_COST_MARGIN = 2


def salvage_lines(lines_df: DataFrame) -> DataFrame:
    """Return a ``status`` per line with extra fields, plus the standard columns if ``recovered``.

    The status is ``ambiguous`` when another parse has nearly the same cost. It is ``unreadable``
    when the file has no header, or when the best parse rejoins no fields and most of its values are
    invalid. ``rejoined`` lists the columns whose embedded commas were restored, and ``surplus``
    holds the unused trailing text.
    """
    layouts = header_layouts(
        lines_df, list(_SYNTAX_BY_COLUMN), CLEANED_TO_STANDARD_COLUMNS
    )
    wide_df = split_lines(lines_df, layouts).where(F.col("shape") == "wide")
    values = F.transform("fields", lambda field: clean(null_if_missing(field)))
    prepared_df = with_column_no_pushdown(
        with_column_no_pushdown(wide_df, "kinds", _get_syntax_ids()), "values", values
    )
    ranked_df = with_column_no_pushdown(
        prepared_df, "readings", _rank_candidate_parses()
    )

    best = F.get("readings", 0)
    second_best = F.get("readings", 1)
    is_unparseable = (F.array_max(best.cuts) == F.col("width")) & (
        2 * best.n_odd > F.col("width")
    )
    status = (
        F.when(best.isNull() | is_unparseable, "unreadable")
        .when(second_best.cost - best.cost < _MIN_COST_MARGIN, "ambiguous")
        .otherwise("recovered")
    )
    parsed_df = ranked_df.withColumn("cuts", F.when(status == "recovered", best.cuts))

    def slice_fields(start: Column, end: Column) -> Column:
        return F.slice("fields", start + 1, end - start)

    positions = {name: F.col("position")[name] for name in STANDARD_COLUMNS}
    parts = {
        name: slice_fields(F.get("cuts", position), F.get("cuts", position + 1))
        for name, position in positions.items()
    }
    rejoined = join_true_condition_names(
        {name: F.array_size(part) > 1 for name, part in parts.items()}
    )
    overflow_fields = slice_fields(F.array_max("cuts"), F.array_size("fields"))
    return parsed_df.select(
        "line_id",
        "file_id",
        "line_no",
        status.alias("status"),
        F.when(F.isnotnull("cuts"), rejoined).alias("rejoined"),
        F.array_join(overflow_fields, ",").alias("surplus"),
        *[
            null_if_missing(F.array_join(part, ",")).alias(name)
            for name, part in parts.items()
        ],
    )


def salvage_wide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover CSV lines that loads skip for having too many fields, by resolving unquoted commas."""
    return salvage_lines(read_table(spark, data_dir, CLEANED_LINES))


def _get_syntax_ids() -> Column:
    """Return the syntax ID of each header column, followed by the overflow syntax ID."""

    def get_syntax_id(column_index: Column) -> Column:
        positions = F.col("position")
        cases = [
            F.when(
                positions[name] == column_index,
                _SYNTAXES.index(_SYNTAX_BY_COLUMN[name]),
            )
            for name in _SYNTAX_BY_COLUMN
        ]
        return F.coalesce(*cases, F.lit(_SYNTAXES.index(_DEFAULT_SYNTAX)))

    header_syntax_ids = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1), get_syntax_id
    )
    return F.array_append(header_syntax_ids, _OVERFLOW_SYNTAX_ID)


def _rank_candidate_parses() -> Column:
    """Return a line's best candidate parses in ascending order of cost.

    Each parse holds its ``cost``, the starting field offset of each column and of the overflow
    (``cuts``), and its invalid value count (``n_odd``). Fields are processed left to right. Only
    the two lowest-cost partial parses are kept for each number of columns started, since the two
    best complete parses must extend these.
    """
    width = F.col("width")
    n_fields = F.array_size("fields")

    def consume_field(state: Column, field_index: Column) -> Column:
        def select_top_parses(syntax_id: Column, column_index: Column) -> Column:
            start_cost, extend_cost, n_invalid = _compute_field_costs(
                syntax_id, field_index
            )

            def start_value(parse: Column) -> Column:
                offsets = F.array_append(parse.cuts, field_index)
                return _build_parse_struct(
                    parse.cost + start_cost, offsets, parse.n_odd + n_invalid
                )

            def extend_value(parse: Column) -> Column:
                return _build_parse_struct(
                    parse.cost + extend_cost, parse.cuts, parse.n_odd
                )

            candidates = [
                F.transform(state[column_index], start_value),
                F.transform(state[column_index + 1], extend_value),
            ]
            top_parses = F.slice(F.sort_array(F.concat(*candidates)), 1, 2)
            has_enough_fields = n_fields - field_index >= width - column_index
            return F.when(
                (column_index <= field_index) & has_enough_fields, top_parses
            ).otherwise(no_parses)

        return F.array_prepend(F.transform("kinds", select_top_parses), no_parses)

    def finalize_parses(state: Column) -> Column:
        def append_end_offset(parse: Column) -> Column:
            return _build_parse_struct(
                parse.cost, F.array_append(parse.cuts, n_fields), parse.n_odd
            )

        return F.sort_array(
            F.concat(F.transform(state[width], append_end_offset), state[width + 1])
        )

    no_parses = F.array().cast("array<struct<cost: int, cuts: array<int>, n_odd: int>>")
    initial_parses = F.array_append(
        no_parses, _build_parse_struct(F.lit(0), F.array().cast("array<int>"), F.lit(0))
    )
    initial_state = F.array_prepend(
        F.array_repeat(no_parses, width + 1), initial_parses
    )
    return F.aggregate(
        F.sequence(F.lit(0), n_fields - 1),
        initial_state,
        consume_field,
        finalize_parses,
    )


def _compute_field_costs(
    syntax_id: Column, field_index: Column
) -> tuple[Column, Column, Column]:
    """Return a field's cost to start a value, its cost to extend one, and a 0/1 invalid flag."""

    def penalize(condition: Column, cost: int) -> Column:
        return F.when(condition, cost).otherwise(0)

    def check_syntax(predicate: Callable[[_ColumnSyntax], Column | bool]) -> Column:
        return F.coalesce(
            *[
                F.when(syntax_id == i, predicate(syntax))
                for i, syntax in enumerate(_SYNTAXES)
            ]
        )

    field = F.get("fields", field_index)
    previous_field = F.get("fields", field_index - 1)
    n_invalid = penalize(
        check_syntax(lambda syntax: ~F.get("values", field_index).rlike(syntax.look)), 1
    )
    is_expected_comma = check_syntax(
        lambda s: field.rlike(s.after_comma) & previous_field.rlike(s.before_comma)
    )
    allows_space = check_syntax(lambda syntax: syntax.starts_with_space).eqNullSafe(
        True
    )
    space_cost = penalize(field.rlike(r"^ \S") & ~allows_space, _LEADING_SPACE)
    overflow_cost = penalize(
        (syntax_id == _OVERFLOW_SYNTAX_ID) & (field != ""), _UNUSED_FIELD
    )
    extend_cost = (
        F.when(syntax_id == _OVERFLOW_SYNTAX_ID, overflow_cost)
        .when(is_expected_comma, 0)
        .when(
            check_syntax(lambda syntax: syntax.is_text)
            & field.rlike(_LEADING_WORD_PATTERN),
            _UNUSUAL_COMMA,
        )
        .otherwise(_ODD_COMMA)
    )
    return n_invalid * _ODD_VALUE + space_cost + overflow_cost, extend_cost, n_invalid


def _build_parse_struct(cost: Column, offsets: Column, n_invalid: Column) -> Column:
    return F.struct(cost.alias("cost"), offsets.alias("cuts"), n_invalid.alias("n_odd"))
