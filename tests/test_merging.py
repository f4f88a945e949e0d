"""Merges rewrite only changed files, and later loads stay correct after maintenance jobs."""

import pytest

from starforge.movies import DIM_PERSON, FACT_MOVIES, FEED, NATURAL_KEY
from starforge.plans.inputs import to_movie_records, open_star, open_warehouse
from starforge.plans.loading.incremental import incremental_dedup
from starforge.plans.loading.star import star_append_load
from starforge.plans.maintenance.cleanup import prune_unused_members
from starforge.plans.maintenance.names import merge_name_variants
from starforge.sources.store import TableStore
from tests.support import (
    build_fact_rows,
    failing_writes,
    build_feed_records,
    rows,
    write_table,
    write_tables,
)


def test_upsert_rewrites_only_files_with_changed_facts(spark, tmp_path, output):
    data_dir = tmp_path / "100% of it"
    (data_dir / "fact_movies.parquet").mkdir(parents=True)
    facts = build_fact_rows(*[{"movie_name": name, "gross": 1} for name in "ABCDEFGH"])
    for n in range(4):
        path = data_dir / "fact_movies.parquet" / f"{n}.parquet"
        write_table(path, FACT_MOVIES, facts[2 * n : 2 * n + 2])
    warehouse = open_warehouse(spark, str(data_dir), output, needed=[FACT_MOVIES])
    snapshot = warehouse.star

    def upsert_gross(**gross_by_movie):
        files_before = set(warehouse.star.facts.inputFiles())
        feed = build_feed_records(
            *[
                {"movie_name": name, "gross": gross}
                for name, gross in gross_by_movie.items()
            ]
        )
        warehouse.upsert(
            to_movie_records(spark.createDataFrame(feed, FEED.schema)), NATURAL_KEY
        )
        return [
            file.rpartition("/")[2]
            for file in files_before - set(warehouse.star.facts.inputFiles())
        ]

    def collect_gross(star):
        return [gross for _, gross in rows(star.facts.select("movie_id", "gross"))]

    with failing_writes("fact_movies"):
        upsert_gross(C="9")
    assert collect_gross(open_star(spark, output)) == [1] * 8
    assert upsert_gross(A="1", C="5", Z="7") == ["1.parquet"]
    assert upsert_gross(A="1", C="5", Z="7") == []
    assert len(upsert_gross(D="6")) == 1
    assert collect_gross(open_star(spark, output)) == [1, 1, 5, 6, 1, 1, 1, 1, 7]
    assert collect_gross(snapshot) == [1] * 8
    active_paths = tuple(warehouse.store.paths("fact_movies"))
    assert not any(
        path.startswith(tuple(warehouse.store.unused_folders()))
        for path in active_paths
    )


@pytest.fixture
def variants(tmp_path):
    """A star schema with a name variant and an unused person, plus a feed duplicating a stored movie."""
    director_ids = {"A": 1, "B": 1, "C": 2}
    return write_tables(
        tmp_path / "in",
        dim_person=[(1, "Ann Lee"), (2, "ann lee"), (3, "ANN LEE")],
        fact_movies=build_fact_rows(
            *[
                {"movie_name": name, "director_id": key}
                for name, key in director_ids.items()
            ]
        ),
        movie_feed=build_feed_records(
            {"movie_name": "D", "director": "Bo"},
            {"movie_name": "C", "director": "ann lee"},
        ),
    )


@pytest.mark.parametrize("repair", [prune_unused_members, merge_name_variants])
def test_surrogate_keys_removed_by_repair_are_not_reused(
    spark, variants, output, repair
):
    repair(spark, variants, output)
    star_append_load(spark, variants, output)
    assert dict(rows(open_star(spark, output)[DIM_PERSON]))[4] == "Bo"


def test_load_with_aliases_does_not_recreate_merged_variants(spark, variants, output):
    def load_new_movies(**options):
        return rows(
            incremental_dedup(spark, variants, output, **options)[
                "movie_name", "director"
            ]
        )

    merge_name_variants(spark, variants, output)
    assert load_new_movies(use_aliases=True) == [("D", "Bo")]
    assert rows(open_star(spark, output)[DIM_PERSON]) == [(1, "Ann Lee"), (4, "Bo")]
    assert load_new_movies() == [
        ("C", "ann lee")
    ], "by default names are compared exactly"


def test_aliases_are_remapped_when_survivor_is_merged(spark, variants, output):
    warehouse = open_warehouse(spark, variants, output)
    for alias_rows in ([("a", "b"), ("c", "b")], [("b", "a")]):
        aliases_df = spark.createDataFrame(
            alias_rows, "alias string, member_name string"
        )
        warehouse.revise(
            {}, aliases=aliases_df.selectExpr("*", "'dim_genre' AS table_name")
        )
    stored_df = TableStore(spark, output).read("member_aliases")
    assert rows(stored_df["alias", "member_name"]) == [("b", "a"), ("c", "a")]
