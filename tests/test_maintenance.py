"""Tests that maintenance jobs apply the reported changes, preserve other data and are idempotent."""

import json
from collections import Counter
from random import Random

import pytest

from starforge.movies import DIM_DATE, DIM_PERSON, MEASURES, MEMBER_COLUMNS, ROLES
from starforge.plans.inputs import open_star
from starforge.plans.loading.star import star_append_load
from starforge.plans.maintenance.checks import (
    IntegrityError,
    quality_checks,
    unused_members,
)
from starforge.plans.maintenance.cleanup import (
    clear_dangling_keys,
    prune_unused_members,
)
from starforge.plans.maintenance.dates import date_backfill, date_key_compaction
from starforge.plans.maintenance.duplicates import (
    duplicate_movie_clusters,
    fact_compaction,
)
from starforge.plans.maintenance.names import merge_name_variants
from starforge.plans.maintenance.namesakes import split_namesakes
from starforge.plans.maintenance.units import rescale_miskeyed_amounts
from starforge.sources.store import TableStore
from tests.support import (
    build_fact_rows,
    failing_writes,
    build_feed_records,
    rows,
    sql,
    collect_star_rows,
    write_tables,
)


def test_quality_checks_write_invalid_rows_and_raise_when_requested(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "in",
        dim_genre=[(1, "Drama"), (1, "drama"), (2, "Drama"), (None, None)],
        dim_date=[{"date_id": 1}, {"date_id": 2}],
        fact_movies=build_fact_rows(
            {"genre_id": 1, "date_id": 1}, {"genre_id": 9}, {"genre_id": 9}
        ),
    )
    with pytest.raises(IntegrityError, match="fact_movies.genre_id foreign_key"):
        quality_checks(spark, data_dir, output, fail=True)

    store = TableStore(spark, output)
    assert store.read("violation_counts").count() == 33
    assert rows(store.read("violation_counts").where("n_violations > 0")) == [
        ("dim_genre", "genre_id", "not_null", 1),
        ("dim_genre", "genre_id", "unique", 1),
        ("dim_genre", "genre_name", "not_null", 1),
        ("dim_genre", "genre_name", "unique", 1),
        ("fact_movies", "genre_id", "foreign_key", 2),
    ]
    invalid_rows = rows(store.read("offending_rows").select("rule", "row"))
    assert Counter(rule for rule, _ in invalid_rows) == {
        "foreign_key": 2,
        "not_null": 2,
        "unique": 4,
    }
    assert json.loads(invalid_rows[0][1]) == {"movie_id": 2, "genre_id": 9}


def test_in_place_cleanup_preserves_movie_attributes(spark, medium, output):
    def collect_movies(data_dir):
        return rows(
            open_star(spark, data_dir).flatten().select("movie_id", *MEMBER_COLUMNS)
        )

    assert not clear_dangling_keys(spark, medium, output).isEmpty()
    assert (
        not prune_unused_members(spark, output, output)
        .where("n_after < n_before")
        .isEmpty()
    )
    failed_checks_df = quality_checks(spark, output).where("n_violations > 0")
    assert failed_checks_df.where("rule = 'foreign_key'").isEmpty()
    assert unused_members(spark, output).isEmpty()
    assert collect_movies(output) == collect_movies(medium)


def test_fact_compaction(spark, awkward, output):
    original_facts = collect_star_rows(open_star(spark, awkward))["fact_movies"]
    copy_counts = dict(
        rows(fact_compaction(spark, awkward, output).select("movie_id", "n_copies"))
    )
    removed_to_survivor = dict(rows(TableStore(spark, output).read("removed_facts")))

    assert (
        sum(copy_counts.values())
        == len(original_facts)
        == len(copy_counts) + len(removed_to_survivor)
    )
    assert set(removed_to_survivor.values()) == {
        movie_id for movie_id, n in copy_counts.items() if n > 1
    }
    expected_facts = [fact for fact in original_facts if fact[0] in copy_counts]
    assert collect_star_rows(open_star(spark, output))["fact_movies"] == expected_facts
    assert fact_compaction(spark, output).where("n_copies = 1").count() == len(
        copy_counts
    )


def test_date_key_compaction_preserves_fact_labels(spark, awkward, output):
    def collect_labels(data_dir):
        return rows(
            open_star(spark, data_dir).flatten().select("movie_id", *MEMBER_COLUMNS)
        )

    with failing_writes("fact_movies"):
        date_key_compaction(spark, awkward, output)
    assert collect_labels(output) == collect_labels(awkward)
    assert not date_key_compaction(spark, awkward, output).where("n_keys > 1").isEmpty()
    assert collect_labels(output) == collect_labels(awkward)


def test_date_backfill_updates_only_recovered_dates(spark, awkward, output):
    before_df = open_star(spark, awkward)[DIM_DATE]
    report_df = date_backfill(spark, awkward, output).where("full_date IS NOT NULL")
    recovered_by_id = {
        row[0]: row for row in rows(report_df.select(*before_df.columns))
    }
    expected = [recovered_by_id.get(row[0], row) for row in rows(before_df)]
    assert recovered_by_id and rows(open_star(spark, output)[DIM_DATE]) == expected


def test_merge_name_variants_remaps_fact_foreign_keys(spark, awkward, output):
    variants_df = merge_name_variants(spark, awkward, output).where(
        "table_name = 'dim_person'"
    )
    survivor_by_id = dict(rows(variants_df.select("member_id", "survivor_id")))
    before = open_star(spark, awkward)
    after = open_star(spark, output)

    expected_people = [
        row
        for row in rows(before[DIM_PERSON])
        if survivor_by_id.get(row[0], row[0]) == row[0]
    ]
    assert survivor_by_id and rows(after[DIM_PERSON]) == expected_people
    credit_columns = ["movie_id", "director_id", "writer_id", "star_id"]
    assert rows(after.facts.select(*credit_columns)) == [
        (
            movie_id,
            *[survivor_by_id.get(person_id, person_id) for person_id in person_ids],
        )
        for movie_id, *person_ids in rows(before.facts.select(*credit_columns))
    ]
    unchanged_columns = ["movie_id", "movie_name", "date_id", *MEASURES]
    assert (
        before.facts.select(*unchanged_columns)
        .exceptAll(after.facts.select(*unchanged_columns))
        .isEmpty()
    )
    assert merge_name_variants(spark, output).isEmpty()


def test_duplicate_clustering_is_transitive_and_ignores_unknown_people(spark, tmp_path):
    credit_pairs = [(2, 3), (4, 3), (4, 5), (1, 9), (1, 9), (3, 2)]
    facts = [
        {"movie_name": "İz", "director_id": director_id, "star_id": star_id}
        for director_id, star_id in credit_pairs
    ]
    facts[0]["movie_name"] = "İZ".lower()
    people = [(1, "not mentioned"), *[(key, f"Person {key}") for key in range(2, 6)]]
    data_dir = write_tables(
        tmp_path, dim_person=people, fact_movies=build_fact_rows(*facts)
    )
    assert rows(duplicate_movie_clusters(spark, data_dir)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_namesakes_are_split_only_at_career_gaps_without_linking_evidence(
    spark, tmp_path, output
):
    def build_career_facts(director_id, years, genre_id, star_id):
        movie = {
            "director_id": director_id,
            "writer_id": 1,
            "genre_id": genre_id,
            "star_id": star_id,
        }
        return [{**movie, "date_id": year} for year in years]

    names = {
        1: "not mentioned",
        2: "Two People",
        3: "Old Friend",
        4: "Same Genre",
        5: "Ages Apart",
    }
    names |= {
        6: "One Stray Credit",
        9: "Latest Star",
        10: "Early Star",
        11: "Late Star",
    }
    facts = [
        fact
        for person_id in range(2, 7)
        for fact in build_career_facts(person_id, [1980, 1981, None], 1, 10)
    ]
    facts += build_career_facts(2, [1994, 1996], 2, 11) + build_career_facts(
        3, [1995, 1996], 2, 10
    )
    facts += build_career_facts(4, [1994, 1996], 1, 11) + build_career_facts(
        5, [2010, 2011], 1, 9
    )
    facts += build_career_facts(6, [2020], 2, 12)
    data_dir = write_tables(
        tmp_path / "in",
        dim_person=list(names.items()),
        dim_date=[
            {"date_id": year, "release_year": year} for year in range(1980, 2021)
        ],
        fact_movies=build_fact_rows(*facts),
        movie_feed=build_feed_records({"director": "Newcomer"}),
    )

    split_df = split_namesakes(spark, data_dir, output)
    assert rows(
        split_df.groupBy("person_id", "career", "career_person_id").count()
    ) == [
        (2, 1, 2, 3),
        (2, 2, 13, 2),
        (5, 1, 5, 3),
        (5, 2, 14, 2),
    ]
    star_append_load(spark, data_dir, output)
    new_director_movies_df = (
        open_star(spark, output).flatten().where("director_id > 12")
    )
    assert rows(
        new_director_movies_df.select("director_id", "director", "release_year")
    ) == [
        (13, "Two People (from 1994)", 1994),
        (13, "Two People (from 1994)", 1996),
        (14, "Ages Apart (from 2010)", 2010),
        (14, "Ages Apart (from 2010)", 2011),
        (15, "Newcomer", None),
    ]


def test_split_namesakes_meets_precision_and_recall_on_synthetic_merges(
    spark, medium, tmp_path
):
    careers = rows(
        sql(
            medium,
            """SELECT person_id, min(release_year), max(release_year) FROM {{credits}}
               WHERE release_year IS NOT NULL GROUP BY ALL HAVING count(DISTINCT movie_id) >= 4""",
        )
    )
    early_ids = [person_id for person_id, _, last_year in careers if last_year <= 1997]
    late_ids = [person_id for person_id, first_year, _ in careers if first_year >= 2007]
    merged_into = dict(zip(late_ids, early_ids))
    tables = {
        name: sql(medium, f"FROM {name}").to_pylist()
        for name in ("dim_person", "dim_date")
    }
    facts = [
        fact
        | {role.key: merged_into.get(fact[role.key], fact[role.key]) for role in ROLES}
        for fact in sql(medium, "FROM fact_movies").to_pylist()
    ]

    result_df = split_namesakes(
        spark, write_tables(tmp_path, fact_movies=facts, **tables)
    )
    split_ids = {row[0] for row in rows(result_df.select("person_id"))}
    expected_ids = {*merged_into.values()}
    assert len(expected_ids) >= 50
    assert len(split_ids & expected_ids) >= 0.85 * len(expected_ids)
    assert len(split_ids & expected_ids) >= 0.95 * len(split_ids)


def test_rescaling_updates_only_miskeyed_amounts(spark, tmp_path, output):
    rng = Random(0)
    budgets = [10 ** rng.gauss(7, 0.5) for _ in range(400)]
    baseline_rows = [
        (budget, budget * 10 ** rng.gauss(0, 0.3), budget / 1000) for budget in budgets
    ]
    cases = {
        (9_000, 8_000_000, 9_000): (1_000, 1),
        (9_000_000, 8, None): (1, 1_000_000),
        (9, 8_000, 9_000): (1_000_000, 1_000),
        (0, 20_000, 20_000): (1, 1_000),
        (90_000, 80_000, 90): (1, 1),
        (None, -5, 1): (1, 1),
        (2**62, 2**54, 2**52): (1, 1),
    }
    input_rows = [*cases, *[tuple(map(int, row)) for row in baseline_rows]]
    facts = build_fact_rows(
        *[
            dict(zip(("budget", "gross", "votes"), row), genre_id=1)
            for row in input_rows
        ]
    )
    data_dir = write_tables(tmp_path / "in", fact_movies=facts)
    report_df = rescale_miskeyed_amounts(spark, data_dir, output)
    factors = [
        row[1:] for row in rows(report_df["movie_id", "budget_factor", "gross_factor"])
    ]
    assert factors == [*cases.values(), *[(1, 1)] * len(baseline_rows)]

    before_df = open_star(spark, data_dir).facts
    after_df = open_star(spark, output).facts
    repaired_df = report_df["movie_id", "repaired_budget", "repaired_gross"]
    assert rows(after_df["movie_id", "budget", "gross"]) == rows(repaired_df)
    assert rows(after_df.drop("budget", "gross")) == rows(
        before_df.drop("budget", "gross")
    )
