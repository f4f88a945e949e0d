"""Test the suffix automaton and benchmark leak detection against brute-force references."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.decontamination import MatchThresholds, find_leaks, remove_leaks
from starforge.llm.queries import benchmark_leaks
from starforge.llm.suffix_automaton import SuffixAutomaton
from starforge.llm.window_routing import route_texts
from tests.llm.corpus import run_reference_sql, make_documents, prose
from tests.support import assert_same_rows, rows

WORDS = st.lists(st.integers(0, 2), max_size=12)


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def make_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_ngram_matches(text, items, n_words):
    """Return the end position, width and item index of every n-gram match, using brute force."""
    return {
        (start + width - 1, width, item_index)
        for item_index, item in enumerate(items)
        if (width := min(n_words, len(item)))
        for start, ngram in enumerate(make_ngrams(text, width))
        if ngram in make_ngrams(item, width)
    }


@settings(max_examples=400)
@given(
    st.lists(WORDS, max_size=5),
    st.lists(st.integers(-1, 2), max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_longest_matches_and_all_windows(items, text, n_words):
    automaton = SuffixAutomaton(items, [min(n_words, len(item)) for item in items])
    ngrams = {
        (),
        *(
            ngram
            for item in items
            for width in range(13)
            for ngram in make_ngrams(item, width)
        ),
    }
    expected_lengths = [
        max(
            width
            for width in range(end + 1)
            if tuple(text[end - width : end]) in ngrams
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths
    assert find_ngram_matches(text, items, n_words) == {
        (end_pos, width, item_index)
        for end_pos, width, state in automaton.find_windows(text)
        for item_index in automaton.items_with(width, state)
    }


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_routes_texts_only_to_matching_blocks(spark, max_filter_bytes):
    items = [prose(seed) for seed in range(20)]
    texts = [prose(50), f"{prose(51)} {items[3]}", f"{items[7]} {items[19]}", None]
    blocks = make_documents(spark, items).withColumnRenamed("doc_id", "block")
    routes = route_texts(
        make_documents(spark, texts), blocks, MatchThresholds().window, max_filter_bytes
    )
    assert rows(routes) == [(1, 3), (2, 7), (2, 19)]


def test_scans_corpus_three_times_with_many_blocks(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    items = [prose(seed, 12) for seed in range(40)]
    docs = make_documents(
        spark, [f"{prose(100 + i)} {items[i % 2]}" for i in range(50)]
    )
    benchmark = make_benchmark(spark, items)
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=80
    )
    assert rows(leaks["doc_id", "n_hit", "item_ids"]) == [
        (i, 12, [str(i % 2)]) for i in range(50)
    ]
    assert n_read.value == 3 * 50


def test_length_and_coverage_thresholds(spark):
    item = prose(1, 16).split()
    before = prose(2)
    after = prose(3)
    texts = [f"{before}\n{' - '.join(item[:n]).upper()}\n{after}" for n in (7, 8, 10)]
    docs = make_documents(spark, [*texts, " ".join([*item, "and", "little", "else"])])
    benchmark = make_benchmark(spark, [" ".join(item)])

    def decontaminate(thresholds):
        return [
            text
            for _, text in rows(
                remove_leaks(docs, benchmark, thresholds)["doc_id", "text"]
            )
        ]

    cleaned = f"{before}\n{after}"
    assert decontaminate(MatchThresholds()) == [*texts[:2], cleaned]
    assert decontaminate(MatchThresholds(item_coverage=0.5)) == [
        texts[0],
        cleaned,
        cleaned,
    ]


def test_empty_tables(spark):
    assert (
        rows(find_leaks(make_documents(spark, []), make_benchmark(spark, ["a"]))) == []
    )
    leaks = find_leaks(make_documents(spark, ["a b", ""]), make_benchmark(spark, []))
    assert rows(leaks.select("n_words", "n_hit")) == [(0, 0), (2, 0)]


def test_blocks_without_documents_words_or_matches(spark):
    for texts, items in (
        ([], ["a", "b"]),
        (["a b"], ["?", "!"]),
        (["a b"], ["c", "d"]),
    ):
        leaks = find_leaks(
            make_documents(spark, texts), make_benchmark(spark, items), block_bytes=1
        )
        assert rows(leaks["n_words", "n_hit"]) == [(2, 0)] * len(texts)


def test_benchmark_leaks_matches_reference_sql(spark, medium):
    assert_same_rows(
        benchmark_leaks(spark, medium), run_reference_sql(medium, "benchmark_leaks")
    )
