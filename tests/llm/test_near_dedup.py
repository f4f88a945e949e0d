"""Tests for min-max hash estimates and near-duplicate groups against an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from starforge.llm import near_dedup
from starforge.llm.minmax_hash import Banding, compute_signatures
from starforge.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from starforge.llm.queries import similar_documents
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    run_reference_sql,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows


def find_groups_brute_force(texts, min_percent):
    def build_shingles(words):
        return {
            tuple(words[n : n + 5])
            for n in range(max(len(words) - 4, min(len(words), 1)))
        }

    shingle_sets = [build_shingles(text.encode().lower().split()) for text in texts]
    components = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            low, high = sorted([components[i], components[j]])
            components = [low if label == high else label for label in components]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(components)
    ]


def test_min_and_max_hashes_are_unbiased_and_jointly_halve_variance():
    rng = np.random.default_rng(0)
    matches = []
    for _ in range(1500):
        elements = rng.integers(2**64, size=100, dtype=np.uint64)
        left, right = compute_signatures(
            [elements[:80], elements[20:]], n_permutations=16
        )
        matches.append(left == right)
    min_matches, max_matches = np.hsplit(np.array(matches), 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.6, 0.6), abs=0.015
    )
    assert np.mean(matches, axis=1).var() < 0.56 * min_matches.mean(axis=1).var()


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.85, 1])
def test_banding_bounds_false_negative_rate(similarity):
    banding = Banding.for_similarity(similarity, 1e-5)
    assert (1 - similarity**banding.band_size) ** banding.n_bands <= 1e-5


def test_blockwise_grouping_matches_brute_force(spark):
    rng = Random(2)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.randrange(3)}" if n in positions else word
            for n, word in enumerate(words)
        ]

    # A large group near the similarity threshold, a chain with dissimilar ends, and unrelated texts.
    word_lists = [
        replace_random_words(prose(1, 90).split(), rng.randint(0, 3))
        for _ in range(150)
    ]
    word_lists.append(prose(2, 100).split())
    for _ in range(40):
        word_lists.append(replace_random_words(word_lists[-1], 1))
    texts = [*map(" ".join, word_lists), *map(prose, range(10, 40))]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), min_percent=85, block_size=20
    )
    assert rows(groups_df) == find_groups_brute_force(texts, 85)


def test_finds_all_near_duplicates_among_templated_texts(spark):
    template = prose(0, 120)
    texts = [f"{template} {prose(n, 1 + n % 30)}" for n in range(1, 151)]
    texts += [f"{text} again" for text in texts[::13]]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), min_percent=85, block_size=10
    )
    assert rows(groups_df) == find_groups_brute_force(texts, 85)


def test_templated_texts_just_below_threshold_scale_linearly(spark, monkeypatch):
    original_links_in_tiles = near_dedup._links_in_tiles
    tile_row_counts = []

    def spy_links_in_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    template = prose(0, 240)
    texts = [f"{template} {prose(n, 24)}" for n in range(1, 401)]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), min_percent=85, block_size=10
    )
    assert rows(groups_df["doc_id", "kept"]) == [(n, True) for n in range(len(texts))]
    assert tile_row_counts[0] < 2 * len(texts)


def test_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = prose(1, 60_000)
    input_rows = [
        (None, "one two"),
        (1, "One\ttwo "),
        (2, "one two"),
        (2, "one two"),
        (3, "one\u00a0two"),
        (4, None),
        (5, ""),
        (6, " "),
        (7, " ".join(words)),
        (8, " ".join(words[:20])),
        (9, " ".join(words[5:])),
        (10, f"start {long_text}"),
        (2**40, f"{long_text} end"),
    ]
    groups_df = find_near_duplicate_groups(
        with_extra_columns(make_documents(spark, input_rows), "sketch", "kept")
    )
    components = [None, 1, 1, 1, 3, 4, 5, 6, 7, 7, 9, 10, 10]
    assert rows(groups_df.drop("n_shingles")) == [
        (doc_id, min_doc_id, doc_id == min_doc_id)
        for (doc_id, _), min_doc_id in zip(input_rows, components)
    ]
    assert [row[1] for row in rows(groups_df)][:11] == [
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        20,
        16,
        15,
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    input_rows = [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, "B"),
        (3, None),
        (4, "d"),
        (4, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_documents(spark, input_rows), "kept", "row", "n_rows")
    )
    assert rows(deduplicated_df["doc_id", "text"]) == [
        *input_rows[:3],
        (3, None),
        (4, "c"),
    ]
    assert_extra_columns_preserved(deduplicated_df, "kept", "row", "n_rows")


def test_handles_empty_table(spark):
    assert rows(drop_near_duplicates(make_documents(spark, []))) == []


def test_similar_documents_matches_reference_sql(spark, medium):
    assert_same_rows(
        similar_documents(spark, medium), run_reference_sql(medium, "similar_documents")
    )
