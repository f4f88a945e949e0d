"""Tests for operators that reshape, clean and profile columns."""

import pytest

from starforge.model import build_schema
from starforge.movies import LONG, TEXT
from starforge.operators.cleaning import (
    cast_decimals,
    cast_integers,
    fill_missing,
    split_to_columns,
)
from starforge.operators.columns import (
    conform_to_schema,
    normalize_headers,
    rename_columns_if_available,
    select_by_position,
)
from starforge.operators.profiling import value_counts
from starforge.plans.inputs import to_movie_records
from tests.support import rows, session_settings


def test_select_by_position_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", 'b;"c".d', "e`f"])
    assert rows(select_by_position(df, 1)) == [(2, 3)]
    assert select_by_position(df, 0, 1).columns == ["a"]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], [" Movie Name ", "GROSS"])
    assert normalize_headers(df).columns == ["movie_name", "gross"]
    with pytest.raises(ValueError, match="gross"):
        normalize_headers(df.toDF("Gross ", "gross"))


def test_rename_columns_if_available_skips_name_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["title", "name", "takings"])
    renamed_df = rename_columns_if_available(
        df, {"title": "name", "takings": "gross", "absent": "year"}
    )
    assert renamed_df.columns == ["title", "name", "gross"]


def test_conform_to_schema(spark):
    df = spark.createDataFrame([("7", "x")], ["gross", "notes"])
    conformed_df = conform_to_schema(df, build_schema(name=TEXT, gross=LONG))
    assert (conformed_df.columns, rows(conformed_df)) == (
        ["name", "gross"],
        [(None, 7)],
    )


def test_to_movie_records_conforms_flat_table(spark):
    df = spark.createDataFrame(
        [(1, " Heat ", 1.5e9)], ["Row Id", "Movie Name", "GROSS"]
    )
    record = to_movie_records(df).first()
    assert (record.movie_name, record.gross, record.company_name) == (
        "Heat",
        1_500_000_000,
        None,
    )


def test_split_to_columns_pads_missing_and_drops_extra_fields(spark):
    df = spark.createDataFrame([("a",), ("a;b;c",), (None,)], "line string")
    split_df = split_to_columns(df, "line", ";", ["one", "two"]).drop("line")
    assert rows(split_df) == [(None, None, None), ("a", None, 1), ("a", "b", 3)]
    with pytest.raises(Exception, match="More than 2 fields in line: a;b;c"):
        split_to_columns(df, "line", ";", ["one", "two"], strict=True).collect()


def test_fill_missing_preserves_empty_strings_and_column_types(spark):
    df = spark.createDataFrame([(None, None), ("", 5)], "text string, number long")
    assert rows(fill_missing(df, {"text": 0, "number": "0"})) == [("", 5), ("0", 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "value"),
    [(cast_integers, "12.0"), (cast_integers, None), (cast_decimals, "$5")],
)
def test_invalid_cast_returns_null_by_default_and_raises_in_strict_mode(
    spark, cast, value, ansi
):
    df = spark.createDataFrame([("12",), (value,)], "amount string")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert rows(cast(df, ["amount"])) == [(None,), (12,)]
        with pytest.raises(Exception, match="in amount"):
            cast(df, ["amount"], strict=True).collect()


def test_value_counts_sorts_by_descending_frequency(spark):
    df = spark.createDataFrame(
        [(value,) for value in [*"cbbaA", None]], "letter string"
    )
    counts = [tuple(row) for row in value_counts(df, "letter").collect()]
    assert counts == [("b", 2), ("A", 1), ("a", 1), ("c", 1)]
