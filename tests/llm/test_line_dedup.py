"""Tests for the suffix array and line deduplication against brute-force references."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from starforge.llm.line_dedup import remove_repeated_runs
from starforge.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    prose,
    make_dataframe,
    with_extra_columns,
)
from tests.support import rows

SYMBOL_SCHEMA = pa.schema(
    {
        "sequence": pa.int64(),
        "position": pa.int32(),
        "symbol": pa.string(),
        "length": pa.int32(),
    }
)


def deduplicate_lines_brute_force(texts, min_chars, min_lines, frequent_from):
    """Deduplicate by checking every run of lines in document order. Assumes no blank lines."""
    run_counts = Counter(
        tuple(lines[start:end])
        for lines in (text.split("\n") for text in texts)
        for start, end in combinations(range(len(lines) + 1), 2)
    )
    seen, results = set(), []
    for text in texts:
        lines, deleted = tuple(text.split("\n")), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = lines[start:end]
                is_eligible = (
                    sum(map(len, run)) >= min_chars or run_counts[run] >= frequent_from
                )
                if run in seen and is_eligible:
                    deleted.update(range(start, end))
                seen.add(run)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in deleted)
        )
    return results


def test_suffix_ranks_and_lcp_match_brute_force(spark, many_partitions):
    rng = Random(3)
    words = ["banana", "banana", "bandana", "a" * 19, "ab" * 9 + "c", "z"]
    words += ["".join(rng.choices("ab", k=rng.randint(1, 10))) for _ in range(30)]
    symbols = [
        (sequence, position, symbol, len(word) - position)
        for sequence, word in enumerate(words)
        for position, symbol in enumerate(word)
    ]
    index = build_suffix_array(make_dataframe(spark, SYMBOL_SCHEMA, symbols))

    sorted_rows = sorted(
        (words[sequence][position:], sequence, position)
        for sequence, position, *_ in symbols
    )
    suffixes = [suffix for suffix, _, _ in sorted_rows]
    expected_ranks = [
        (suffixes.index(suffix), sequence, position)
        for suffix, sequence, position in sorted_rows
    ]
    assert rows(index.suffixes.select("rank", "sequence", "position")) == expected_ranks
    suffix_counts = Counter(suffixes)
    expected_entries = [
        (
            *expected_ranks[suffixes.index(suffix)],
            suffix_counts[suffix],
            len(commonprefix([previous, suffix])),
        )
        for previous, suffix in zip(["", *suffix_counts], suffix_counts)
    ]
    assert (
        rows(index.entries.select("rank", "sequence", "position", "copies", "lcp"))
        == expected_entries
    )


@pytest.mark.parametrize(
    ("min_chars", "min_lines", "frequent_from"),
    [(12, 1, 10_000), (12, 1, 10), (1, 3, 10), (30, 1, 150), (30, 3, 10)],
)
def test_deduplication_matches_brute_force(spark, min_chars, min_lines, frequent_from):
    rng = Random(min_chars)
    lines = ["aa", "bbb", "ccccc", "ddddddd", "e" * 12]
    weights = [4, 3, 2, 2, 1, 1]
    texts = [
        "\n".join(rng.choices([*lines, f"once {n}"], weights, k=rng.randint(1, 14)))
        for n in range(80)
    ]
    texts += [texts[0]] * 40 + ["\n".join(["aa"] * 30)]
    result_df = remove_repeated_runs(
        make_documents(spark, texts), min_chars, min_lines, frequent_from
    )
    expected = deduplicate_lines_brute_force(texts, min_chars, min_lines, frequent_from)
    assert rows(result_df.select("doc_id", "text")) == list(enumerate(expected))


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    # The copyright notice and surrounding text are synthetic test data.
    texts = [f"Above {n}\nAll rights reserved.\nBelow {n}" for n in range(300)]
    result_df = remove_repeated_runs(make_documents(spark, texts))
    assert rows(result_df.select("doc_id", "text", "n_deleted_lines")) == [
        (0, texts[0], 0),
        *[(n, f"Above {n}\nBelow {n}", 1) for n in range(1, 300)],
    ]
    assert result_df.where("doc_id = 299").first().deleted_runs == [(1, 1, 0)]


def test_keeps_rare_short_lines_next_to_frequent_lines_and_in_duplicate_rows(spark):
    input_rows = [(n, "nine times\nten times") for n in range(9)] + [(9, "ten times")]
    result_df = remove_repeated_runs(
        make_documents(spark, input_rows + [input_rows[8]] * 20)
    )
    assert rows(result_df.select("doc_id", "text")) == [
        input_rows[0],
        *[(n, "nine times") for n in [*range(1, 9), *[8] * 20]],
        (9, ""),
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    first_line = prose(1)
    second_line = prose(2)
    third_line = prose(3)
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    input_rows = [
        (None, first_line),
        (1, f"Yes.\n{first_line}\n{second_line}"),
        (1, f"Yes.\n{first_line}\n{second_line}"),
        (2, f"{third_line}\n\n  {first_line}\r\n \n{second_line}\n\nYes."),
        (3, None),
        (4, ""),
        (5, "\n\n"),
        (6, second_line),
        (2**40, f"{long_text}\n{third_line}"),
    ]
    extra_columns = ("line", "position", "rank", "mask", "text_hash")
    result_df = remove_repeated_runs(
        with_extra_columns(
            make_documents(spark, input_rows), *extra_columns, "deleted_runs"
        )
    )
    assert rows(result_df.select("doc_id", "text", "n_deleted_lines")) == [
        *[(*row, 0) for row in input_rows[:3]],
        (2, f"{third_line}\n\n\nYes.", 3),
        *[(*row, 0) for row in input_rows[4:7]],
        (6, "", 1),
        (2**40, long_text, 1),
    ]
    assert result_df.where("doc_id = 2").first().deleted_runs == [(2, 4, 1)]
    assert_extra_columns_preserved(result_df, *extra_columns)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("texts", [[], ["nothing\nrepeats"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    result_df = remove_repeated_runs(make_documents(spark, texts))
    assert rows(result_df.select("text")) == [(text,) for text in texts]
