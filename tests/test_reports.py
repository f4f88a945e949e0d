"""Test report guarantees that their SQL definitions do not cover."""

from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from starforge.movies import MEASURES
from starforge.plans.feed.profile import approx_frequent_members, approx_member_counts
from starforge.plans.inputs import open_star
from starforge.plans.reports.dashboards import company_performance, dashboard_refresh
from starforge.plans.reports.genres import (
    approx_measure_quantiles,
    approx_people_by_period,
    merge_sketches_by_period,
)
from starforge.plans.reports.people import director_star_pairs
from starforge.plans.reports.questions import (
    SAVED_QUERIES,
    run_query,
    warehouse_sql_questions,
)
from starforge.plans.reports.returns import company_market_share
from starforge.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    build_fact_rows,
    failing_writes,
    rows,
    sql,
    write_tables,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["medium", "awkward"])


def test_int64_overflow_fails_totals_but_not_market_shares(spark, tmp_path):
    def write_dataset(name, *company_ids):
        facts = [
            {"company_id": company_id, "date_id": 1, "gross": 2**62}
            for company_id in company_ids
        ]
        return write_tables(
            tmp_path / name,
            dim_company=[(1, "Acme"), (2, "Kite")],
            dim_date=[{"date_id": 1, "release_year": 1990}],
            fact_movies=build_fact_rows(*facts),
        )

    with pytest.raises(Exception, match="overflow"):
        company_performance(spark, write_dataset("one", 1, 1)).collect()
    shares_df = company_market_share(spark, write_dataset("two", 1, 2))
    assert rows(shares_df.select("place", "share", "cumulative_share")) == [
        (1, 0.5, 0.5),
        (2, 0.5, 1),
    ]


def test_failed_refresh_preserves_previous_dashboards(spark, small, awkward, output):
    published_counts = dict(
        rows(dashboard_refresh(spark, small, output).drop("control_total"))
    )
    with failing_writes("person_trends"):
        dashboard_refresh(spark, awkward, output)
    store = TableStore(spark, output)
    assert {name: store.read(name).count() for name in store} == published_counts


@PARAMETRIZE_DATASETS
def test_saved_queries_match_reference_database(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = " UNION ALL ".join(
        f"SELECT '{query_name}', a::VARCHAR, b::DOUBLE FROM ({statement}) AS answer(a, b)"
        for query_name, statement in SAVED_QUERIES.items()
    )
    assert_same_rows(
        warehouse_sql_questions(spark, data_dir), sql(data_dir, reference_sql)
    )


def test_ad_hoc_queries_accept_parameters(spark, awkward):
    statement = "SELECT count(*) FROM dim_company WHERE company_name = :name"
    assert rows(
        run_query(spark, open_star(spark, awkward), statement, {"name": "Kite, Inc."})
    ) == [(1,)]


def assert_close_counts(estimated, exact):
    """Assert that the last column is within 5% or 2 of the exact count and the others match exactly."""
    assert rows(estimated) == [
        (*row[:-1], pytest.approx(row[-1], 0.05, 2)) for row in rows(exact)
    ]


@PARAMETRIZE_DATASETS
def test_approx_member_counts_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_close_counts(
        approx_member_counts(spark, data_dir), sql(data_dir, "{{exact_member_counts}}")
    )


@PARAMETRIZE_DATASETS
def test_approx_people_counts_and_stored_sketches_are_within_tolerance(
    request, spark, tables, output
):
    data_dir = request.getfixturevalue(tables)
    exact = sql(data_dir, "{{exact_people_by_period}}")
    assert_close_counts(approx_people_by_period(spark, data_dir, output), exact)
    assert_close_counts(
        merge_sketches_by_period(TableStore(spark, output).read("people_sketches")),
        exact,
    )


@PARAMETRIZE_DATASETS
def test_approx_quantile_rank_error_is_within_half_a_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_group = {}
    for fact in sql(data_dir, "{{wide_facts}}").to_pylist():
        for measure in MEASURES:
            if fact["genre_name"] and 0 < (fact[measure] or 0) < float("inf"):
                values_by_group.setdefault((fact["genre_name"], measure), []).append(
                    fact[measure]
                )

    estimates = rows(approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values_by_group)
    for genre, measure, percentile, n_known, estimate in estimates:
        sorted_values = sorted(values_by_group[genre, measure])
        assert n_known == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile + 0.5) / 100 * n_known + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile - 0.5) / 100 * n_known - 1
        )


@pytest.mark.parametrize("share", [0.002, 0.01])
def test_approx_frequent_members_has_no_false_negatives(spark, medium, share):
    feed = sql(medium, "{{clean_text}}")
    frequent_rows = rows(approx_frequent_members(spark, medium, share))
    for column in (
        "movie_name",
        "release_date",
        "director",
        "writer",
        "star",
        "company",
    ):
        counts = Counter(feed[column].drop_null().to_pylist())
        tolerance = share / 2 * counts.total()
        stats_by_value = {row[1]: row[2:] for row in frequent_rows if row[0] == column}
        assert {value for value, n in counts.items() if n > 2 * tolerance} <= set(
            stats_by_value
        )
        for value, stats in stats_by_value.items():
            assert counts[value] >= tolerance
            assert stats == (
                pytest.approx(counts[value], abs=tolerance),
                counts.total(),
            )


def test_large_pair_scores_do_not_cause_precision_loss_in_other_score(spark, tmp_path):
    scores = [(2, 1e18), (2, 1e18), (3, 6.0), (3, 8.0), (None, 7.0)]
    facts = build_fact_rows(
        *[
            {"director_id": 1, "star_id": star_id, "score": score}
            for star_id, score in scores
        ]
    )
    data_dir = write_tables(
        tmp_path, fact_movies=facts, dim_person=[(1, "Ann"), (2, "Bo"), (3, "Cy")]
    )
    pairs_df = director_star_pairs(spark, data_dir).select(
        "star", "mean_score", "other_score"
    )
    assert rows(pairs_df) == [("Bo", 1e18, 7.0), ("Cy", 7.0, 2e18 / 3)]


def test_overflow_fails_report_only_for_included_companies(spark, tmp_path):
    facts = build_fact_rows(
        *[{"company_id": company_id, "gross": 2**62} for company_id in (1, 2, 2)]
    )

    def run_report(company_name):
        companies = [(1, "Kite"), (2, company_name)]
        data_dir = write_tables(
            tmp_path / company_name, fact_movies=facts, dim_company=companies
        )
        return rows(
            company_performance(spark, data_dir).select("company_name", "total_gross")
        )

    assert run_report("not mentioned") == [("Kite", 2**62)]
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        run_report("Acme")
