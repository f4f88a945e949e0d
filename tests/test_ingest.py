"""Tests for source file ingestion. All input lines, including malformed ones, are synthetic."""

import pytest

from starforge.movies import CLEANED_COLUMNS, STANDARD_COLUMNS
from starforge.plans.feed.drift import feed_drift_report
from starforge.plans.feed.gate import feed_quality_gate
from starforge.plans.ingest.raw_cleaning import (
    RejectedLinesError,
    clean_raw_files,
    clean_raw_movies,
)
from starforge.plans.ingest.raw_quoted import ingest_quoted_files
from starforge.plans.ingest.salvage import salvage_wide_lines
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from tests.samples import RAW_FILE
from tests.support import (
    build_fact_rows,
    build_feed_records,
    build_line_rows,
    rows,
    write_files,
    write_tables,
)


def test_cleaning_repairs_recoverable_lines_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    cleaned_df = clean_raw_files(
        spark, write_files(tmp_path / "raw", movies=RAW_FILE), output
    )
    plain, blanks, year_only, suffix = cleaned_df.orderBy("line_id").collect()

    assert (plain.release_date, plain.release_year_and_country) == (
        "May 4",
        " 1990 (Canada)",
    )
    assert (plain.gross, plain.budget, plain.runtime) == (900.0, 500, "101")
    assert (blanks.rating_target_audience, blanks.writer, blanks.gross) == ("", "", 0.0)
    assert (year_only.release_date, year_only.star, year_only.score) == (
        '1992 (Japan)"',
        "not mentioned",
        0,
    )
    assert (suffix.company, suffix.runtime) == ("Kit", "0")

    [rejected] = TableStore(spark, output).read("rejected_lines").collect()
    assert (rejected.line_no, rejected.line, rejected.reason) == (
        6,
        RAW_FILE[5],
        "short_head",
    )
    assert rejected.file_path.endswith("movies.csv")


def test_strict_cleaning_raises_without_writing_output(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", movies=RAW_FILE)
    with pytest.raises(RejectedLinesError, match="line 6 of .*/movies.csv: short_head"):
        clean_raw_files(spark, raw_dir, tmp_path / "output", strict=True)
    assert not (tmp_path / "output").exists()


def test_cleaned_csv_overwrites_previous_output_and_round_trips(
    spark, small, awkward, output
):
    clean_raw_movies(spark, small, output)
    cleaned_df = clean_raw_movies(spark, awkward, output).drop("line_id")
    stored_df = TableStore(spark, output).read("cleaned_movies")
    assert stored_df.columns == list(CLEANED_COLUMNS)
    assert rows(stored_df) == rows(cleaned_df.replace("", None))
    assert cleaned_df.count() > 20


def test_quoted_ingest_loads_or_rejects_every_record(spark, tmp_path, output):
    bad_lines = [RAW_FILE[0], 'Open;"R', "Short;1,,"]
    raw_dir = write_files(tmp_path / "raw", movies=[*RAW_FILE, "", *bad_lines])
    movies_df = ingest_quoted_files(spark, raw_dir, output)
    assert [
        row[1:]
        for row in rows(movies_df.select("line_id", "name", "rating", "company"))
    ] == [
        ("Plain", "R", "Acme"),
        ("Blanks", None, "Acme"),
        ("Yearly", "PG", "Kite"),
        ("Suffix", "G", "Kite, Inc."),
        ("Stop, Go", "R", "Acme"),
    ]
    rejected_df = (
        TableStore(spark, output).read("rejected_lines").select("line", "reason")
    )
    reasons = ["repeated_header", "broken_quoting", "field_count"]
    assert dict(rows(rejected_df)) == dict(zip(bad_lines, reasons))


def test_salvage_rejoins_split_fields_and_flags_unrecoverable_lines(spark, tmp_path):
    standard_lines = [
        "name,year,released,score,company,runtime",
        "Stop, Go, Stop,1994,June 1, 1994,6.6,Kite, Inc.,110",
        "10,000 Miles,1994,TBA,6.6,Kite,110,a note",
        "Sound,1994,TBA,6.6,Kite,110",
        "a,b,c,d,e,f,g",
    ]
    data_dir = write_tables(
        tmp_path,
        cleaned_movie_lines=build_line_rows(
            standard_lines, ["name,company", "A, B, C"], ["", "A,B"]
        ),
    )
    columns = [
        "line_id",
        "status",
        "rejoined",
        "surplus",
        "name",
        "released",
        "company",
    ]
    assert [
        row[1:] for row in rows(salvage_wide_lines(spark, data_dir).select(*columns))
    ] == [
        (
            "recovered",
            "name,released,company",
            "",
            "Stop, Go, Stop",
            "June 1, 1994",
            "Kite, Inc.",
        ),
        ("recovered", "name", "a note", "10,000 Miles", "TBA", "Kite"),
        ("unreadable", *[None] * 5),
        ("ambiguous", *[None] * 5),
        ("unreadable", *[None] * 5),
    ]


def test_every_feed_row_is_accepted_or_quarantined(spark, tmp_path, output):
    feed = build_feed_records(
        {
            "movie_name": " Good ",
            "gross": "1,200",
            "release_date": "May 4, 1990 (Peru)",
        },
        {"movie_name": "nan", "votes": "$5", "score": "10.5", "release_date": "May 4"},
        {"movie_name": " Owing ", "budget": "-1"},
    )
    validation_df = feed_quality_gate(
        spark, write_tables(tmp_path / "in", movie_feed=feed), output
    )
    all_rules = "no_title,bad_number,out_of_range,bad_date"
    assert rows(validation_df) == [
        (1, True, ""),
        (2, False, all_rules),
        (3, False, "out_of_range"),
    ]

    store = TableStore(spark, output)
    assert rows(store.read("accepted").select("movie_name", "gross")) == [
        ("Good", 1200)
    ]
    quarantine_df = store.read("quarantine").select(
        "movie_name", "budget", "failed_rules"
    )
    assert rows(quarantine_df) == [
        (" Owing ", "-1", "out_of_range"),
        ("nan", None, all_rules),
    ]
    expected_counts = {"no_title": 1, "bad_number": 1, "out_of_range": 2, "bad_date": 1}
    assert dict(rows(store.read("rule_counts"))) == expected_counts


def test_salvage_recovers_lines_with_invalid_values_and_embedded_commas(
    spark, tmp_path
):
    long_title = ", ".join(["Go"] * 1500)
    files = [
        ["name,released,votes,budget,gross", "A,June 1, 1994,unknown,inf,1,200,300"],
        ["name,year,company,runtime", "B,1994,Ash, Birch, Cole, Dunn, Inc.,110"],
        ["name,year,director,writer,star", "C,1994,Doe, John,Bo,Cy"],
        ["name,year", f"{long_title},1994"],
    ]
    salvaged_df = salvage_wide_lines(
        spark, write_tables(tmp_path, cleaned_movie_lines=build_line_rows(*files))
    )
    assert rows(salvaged_df.select("status", "surplus")) == [("recovered", "")] * 4
    assert [
        list(filter(None, row)) for row in rows(salvaged_df.select(*STANDARD_COLUMNS))
    ] == [
        ["A", "June 1, 1994", "unknown", "inf", "1,200,300"],
        ["B", "1994", "Ash, Birch, Cole, Dunn, Inc.", "110"],
        ["C", "1994", "Doe, John", "Bo", "Cy"],
        [long_title, "1994"],
    ]


def test_drift_report_matches_hand_computed_metrics(spark, tmp_path):
    gross_values = [1, 2, 3, 4, 0]
    data_dir = write_tables(
        tmp_path,
        movie_feed=build_feed_records(
            {"gross": "3", "genre": "Drama", "score": "5"},
            {"gross": "9", "genre": "New"},
        ),
        fact_movies=build_fact_rows(
            *[{"gross": gross, "genre_id": min(gross, 2)} for gross in gross_values]
        ),
        dim_genre=[(1, "Drama"), (2, "Comedy")],
    )
    report = {
        name: tuple(metrics)
        for name, *metrics in rows(feed_drift_report(spark, data_dir))
    }
    assert len(report) == 9
    assert (report["gross"], report["genre"]) == ((2, 4, 0.5), (2, 4, 0.75))
    assert (report["score"], report["company"]) == ((1, 0, None), (0, 0, None))
