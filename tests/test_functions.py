"""Tests for column expressions, using fixed examples and Python's parsers as a reference."""

import csv
import io
import re
import sys
from datetime import date
from functools import partial

from hypothesis import given
from hypothesis import strategies as st

from starforge.functions.dates import parse_date
from starforge.functions.numbers import (
    coerce_float,
    coerce_int,
    parse_decimal,
    parse_integer,
)
from starforge.functions.text import (
    PADDING,
    clean,
    collapse_spaces,
    drop_ends,
    fold_name,
)
from tests.support import evaluate


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_padding_matches_python_whitespace():
    assert set(PADDING) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_collapse_spaces_replaces_only_padding_characters(spark):
    characters = "-".join(map(chr, range(0x3100)))
    expected = "".join(
        " " if character in PADDING else character for character in characters
    )
    assert evaluate(spark, collapse_spaces, [characters]) == [expected]


def test_clean_nullifies_only_blank_and_nan_strings(spark):
    unchanged = {
        word: word for word in ("not mentioned", "Nancy", "NA", "n a n", "a  b")
    }
    assert_evaluates_to(
        spark,
        clean,
        {**unchanged, **dict.fromkeys([None, "", " \t", "nan", " NaN\xa0", "nAn"])},
    )


@given(st.lists(st.text(PADDING + "nNaAé", max_size=6), min_size=100))
def test_clean_matches_python_reference(spark, values):
    expected = [
        None if text.strip().lower() in ("", "nan") else text.strip() for text in values
    ]
    assert evaluate(spark, clean, values) == expected
    assert evaluate(spark, clean, expected) == expected


def test_drop_ends_counts_unicode_code_points(spark):
    cases = {'"ab"': "ab", "ab": "", "a": "", "": "", None: None, "🎬x🎬": "x"}
    assert_evaluates_to(spark, partial(drop_ends, first=1, last=1), cases)


def test_fold_name(spark):
    cases = {
        " RENÉ \xa0Ørn ": "rene ørn",
        "Rene\N{COMBINING ACUTE ACCENT}": "rene",
        "İSTANBUL": "istanbul",
        "ΟΔΟΣ": "οδος",
        "a\x1cb": "a\x1cb",
        None: None,
    }
    assert_evaluates_to(spark, fold_name, cases)


def test_coerce_int(spark):
    valid_cases = {
        "1,234": 1234,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        " ,7\xa0": 7,
        "6.": 6,
    }
    invalid_inputs = [
        None,
        "",
        "nan",
        "$5",
        "1d",
        "0x1p3",
        "inf",
        "1e30",
        "1e999",
        "1_000",
        "١",
        ".",
    ]
    edge_cases = {
        ".5": 0,
        str(2**63): None,
        str(-(2**63)): -(2**63),
        str(2**53 + 1): 2**53,
    }
    assert_evaluates_to(
        spark,
        coerce_int,
        {**valid_cases, **dict.fromkeys(invalid_inputs), **edge_cases},
    )


def test_coerce_int_checks_range_after_truncating(spark):
    cases = {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31), "2147483648": None}
    assert_evaluates_to(spark, partial(coerce_int, integer_type="int"), cases)


def test_coerce_float(spark):
    invalid_inputs = ["1,234.5", "abc", "nan", "inf", "-1e999", "1 2", "1f"]
    assert_evaluates_to(
        spark,
        coerce_float,
        {"8.4": 8.4, "\t-.5e1\n": -5.0, **dict.fromkeys(invalid_inputs)},
    )


def test_strict_parsers_allow_only_ascii_space_padding(spark):
    max_long = 2**63 - 1
    assert_evaluates_to(
        spark,
        parse_integer,
        {" +7 ": 7, str(max_long): max_long, "12.0": None, "7\n": None},
    )
    assert_evaluates_to(spark, parse_decimal, {" 1e2 ": 100.0, "\t1": None, "": None})


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=100))
def test_numeric_coercion_matches_python_reference(spark, numbers):
    strings = [repr(number) for number in numbers]
    assert evaluate(spark, coerce_float, strings) == numbers
    expected = [
        int(number) if -(2**63) <= number < 2**63 else None for number in numbers
    ]
    assert evaluate(spark, coerce_int, strings) == expected


def test_parse_date(spark):
    valid_inputs = [
        "June 5, 1995",
        "jun  05,\t1995",
        "1995-6-5",
        "05-JUN-1995",
        "6/5/1995",
    ]
    invalid_inputs = [
        "June 13",
        "1995",
        "6/5/95",
        "13/5/1995",
        "February 30, 1995",
        "Sept 5, 1995",
    ]
    invalid_inputs += [
        "May 4, 1990 (Canada)",
        "0000-01-01",
        "5-June-1995",
        "June 005, 1995",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_date,
        dict.fromkeys(valid_inputs, date(1995, 6, 5)) | dict.fromkeys(invalid_inputs),
    )


@given(st.lists(st.dates(), min_size=30))
def test_parse_date_round_trips_all_formats(spark, dates):
    formats = (
        "{0:%B %d}, {1}",
        "{0:%b %d}, {1}",
        "{1}-{0:%m-%d}",
        "{0:%d-%b}-{1}",
        "{0:%m/%d}/{1}",
    )
    labels = [fmt.format(day, f"{day.year:04}") for day in dates for fmt in formats]
    assert evaluate(spark, parse_date, labels) == [
        day for day in dates for _ in formats
    ]
