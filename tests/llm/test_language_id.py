"""Tests for language identification, including fallback to weaker signals."""

import pyarrow as pa
import pytest

from starforge.llm.language_id import identify_languages
from starforge.llm.language_model import fit_language_model
from starforge.llm.queries import page_languages
from tests.llm.corpus import make_pages, make_dataframe, with_extra_columns
from tests.support import rows

TEXTS = {
    "de": "Der schnelle Fuchs springt über den faulen Hund und läuft dann zurück in seinen Wald.",
    "en": "The quick brown fox jumps over the lazy dog and then runs back into the woods with it.",
    "fr": "Le renard rapide saute par-dessus le chien paresseux et retourne ensuite dans la forêt.",
}
LABELLED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang": pa.string(), "text": pa.string()}
)


def make_html_page(text="", declared=None):
    html_tag = f'<html class="x" lang="{declared}">' if declared else "<html>"
    return f"{html_tag}<nav>{TEXTS['fr'] * 9}</nav><p>{text}"


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "ohne Sprache"),
        (7, "xx", None),
        (8, "yy", "123"),
        (9, "", "sans langue"),
    ]
    labelled_rows = [(n, *pair) for n, pair in enumerate(TEXTS.items())]
    return fit_language_model(
        with_extra_columns(
            make_dataframe(spark, LABELLED_SCHEMA, labelled_rows * 2 + edge_case_rows),
            "count",
        )
    )


def test_text_model_classifies_short_held_out_snippets(spark, medium):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    text_model = fit_language_model(
        docs_df.where("doc_id % 2 = 0"), docs_per_language=100
    )
    held_out_rows = docs_df.where("doc_id % 2 = 1").collect()
    texts = pa.array([row["text"][-150:] for row in held_out_rows], pa.large_string())
    predictions = [
        text_model.languages[n]
        for n in text_model.log_likelihoods(texts).argmax(axis=1)
    ]
    assert sum(
        prediction == row["lang"] for prediction, row in zip(predictions, held_out_rows)
    ) > 0.9 * len(held_out_rows)


def test_combines_text_declaration_and_url_signals(spark, model):
    cases = [
        ("http://shop.example.fr/", make_html_page(TEXTS["en"], "fr"), "en"),
        ("http://other.org/", make_html_page(declared="FR-ca"), "fr"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("http://NEU.de:8080/", make_html_page(), "de"),
        ("http://a.zeitung.com/", make_html_page(), "de"),
        ("http://new.zeitung.com/", make_html_page(), "de"),
        ("http://paris.zeitung.com/", make_html_page(), "fr"),
        ("http://unknown.com/", make_html_page(), "en"),
    ]
    crawl = [("http://a.zeitung.com/", make_html_page(TEXTS["de"]))] * 25
    crawl += [("http://paris.zeitung.com/", make_html_page(TEXTS["fr"], "fr"))] * 10
    crawl += [
        (f"http://site{n}.com/", make_html_page(TEXTS["en"], "en")) for n in range(45)
    ]
    result_df = identify_languages(
        make_pages(spark, [case[:2] for case in cases] + crawl), model
    )
    languages = [language for _, language in rows(result_df["page_id", "language"])]
    assert (
        languages
        == [case[2] for case in cases] + ["de"] * 25 + ["fr"] * 10 + ["en"] * 45
    )


def test_downweights_language_declared_by_every_page(spark, model):
    crawl = [(None, make_html_page(TEXTS["de"], "en"))] * 60 + [
        (None, make_html_page(TEXTS["en"], "en"))
    ] * 20
    result_df = identify_languages(
        make_pages(spark, [(None, make_html_page(declared="en")), *crawl]), model
    )
    first_page = result_df.where("page_id = 0").first()
    assert (
        first_page.declared_language,
        first_page.text_language,
        first_page.language,
    ) == ("en", None, "de")
    assert first_page.confidence == pytest.approx(0.73, abs=0.03)


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    long_page = make_html_page("1 " * 300_000 + TEXTS["en"])
    pages_df = make_pages(
        spark,
        [
            (None, None),
            ("", ""),
            ("no address", make_html_page("42", "xx")),
            (None, long_page),
        ],
    )
    result_df = identify_languages(
        with_extra_columns(pages_df.union(pages_df), "host", "text", "votes"), model
    )
    expected = [(0, "und", None), (1, "und", None), (2, "und", None), (3, "en", 1.0)]
    assert rows(result_df["page_id", "language", "confidence"]) == sorted(expected * 2)


def test_tie_resolves_to_first_language(spark, model):
    [row] = identify_languages(
        make_pages(spark, [("http://a.org", None)]), model
    ).collect()
    assert (row.language, row.confidence) == ("de", pytest.approx(1 / 3))


def test_handles_empty_tables(spark, model):
    assert rows(identify_languages(make_pages(spark, []), model)) == []
    empty_model = fit_language_model(make_dataframe(spark, LABELLED_SCHEMA, []))
    result_df = identify_languages(
        make_pages(spark, [("http://a.de/", make_html_page("Text", "de"))]), empty_model
    )
    assert rows(result_df["language", "confidence"]) == [("und", None)]


def test_stored_pages_mostly_match_declared_language(spark, medium):
    actual = rows(page_languages(spark, medium)["declared_language", "language"])
    assert sum(declared == language for declared, language in actual) > 0.95 * len(
        actual
    )
