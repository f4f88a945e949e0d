"""Tests for site rules and the term blocklist, using synthetic URLs."""

from starforge.llm.queries import SITE_RULES, url_verdicts
from starforge.llm.url_filter import Rule, TermBlocklist, filter_urls
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_pages,
    with_extra_columns,
)
from tests.support import rows


def run_url_filter(spark, urls, *columns, **options):
    result_df = filter_urls(make_pages(spark, [(url, None) for url in urls]), **options)
    return [row[1:] for row in rows(result_df.select("page_id", *columns))]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "http://a.COM/porn?x": ("a.com", "/porn", "com/", "allow"),
        "http://example.com/en/1#top": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://xxx.org/\n": ("xxx.org", "/\n", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(
        spark, cases, "host", "path", "rule", "verdict", rules=SITE_RULES
    )
    assert actual == list(cases.values())


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "http://a.org/VIAGRA2": ("block", ["viagra"], []),
        "http://a.org/%70orn": ("block", ["porn"], []),
        "http://specialist.org/essex/alphabet": ("allow", [], []),
        "http://casino.org/casino/casino": ("allow", [], ["casino"]),
        "http://casino-win.org/": ("block", [], ["casino", "win"]),
        "http://a.org/free-farm-prize": ("block", [], ["farm", "free", "prize"]),
        "http://a.org/free-farm": ("allow", [], ["farm", "free"]),
        "http://a.org/" + "é/" * 300_000 + "warez": ("block", ["warez"], []),
    }
    assert run_url_filter(
        spark, cases, "verdict", "strict_terms", "soft_terms"
    ) == list(cases.values())


def test_handles_custom_blocklists_and_conflicting_rules(spark):
    blocklist = TermBlocklist(["red-flag"], {"heavy": 9, "light": 1})
    urls = ["a://b/red_flag", "a://b/red+flags", "a://b/heavy", "a://b/heavy/light"]
    verdicts = run_url_filter(spark, urls, "verdict", vocabulary=blocklist)
    assert verdicts == [("block",), ("allow",), ("allow",), ("block",)]
    conflicting_rules = [Rule("block", "b"), Rule("allow", "b")]
    verdicts = run_url_filter(
        spark,
        urls[:1],
        "verdict",
        rules=conflicting_rules,
        vocabulary=TermBlocklist([], {}),
    )
    assert verdicts == [("block",)]


def test_handles_duplicates_extra_columns_and_empty_table(spark):
    pages_df = with_extra_columns(
        make_pages(spark, [("a://xxx/", None)]), "host", "verdict"
    )
    result_df = filter_urls(pages_df.union(pages_df))
    assert (
        rows(result_df.select("page_id", "host", "verdict"))
        == [(0, "xxx", "block")] * 2
    )
    assert_extra_columns_preserved(result_df)
    assert rows(filter_urls(make_pages(spark, []))) == []


def test_classifies_every_stored_page_without_shuffle(spark, small):
    result_df = url_verdicts(spark, small)
    assert len(rows(result_df)) == spark.read.parquet(f"{small}/pages.parquet").count()
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
