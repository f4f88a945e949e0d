"""Tests comparing graph and similarity operators with brute-force results."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components, compute_shortest_paths
from starforge.operators.linear_system import solve_linear_system
from starforge.operators.similarity import (
    find_nearest_neighbours,
    find_pairs_within_one_edit,
)
from starforge.plans.network.collaboration import (
    collaboration_distance,
    person_influence,
)
from tests.support import build_fact_rows, recording_writes, rows, sql, write_tables


def test_connected_components_handles_long_chain_hub_and_isolated_pairs(spark):
    nodes = Random(1).sample(range(-(2**61), 2**61), 1400)
    chain = sorted(nodes[:1000])
    hub = nodes[1000:1300]
    pairs = list(zip(nodes[1300::2], nodes[1301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, hub[0]) for leaf in hub],
        *pairs,
        *pairs,
        (0, 0),
    ]
    expected = [
        (node, min(component), len(component))
        for component in [chain, hub, *pairs]
        for node in component
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(components_df) == sorted(expected)


def test_shortest_paths_break_ties_by_lowest_neighbour_id(spark):
    cycle = [(node, (node + 1) % 6) for node in range(6)]
    edges_df = spark.createDataFrame([*cycle, (1, 5), (3, 7), (8, 9)], "a long, b long")
    paths_df = compute_shortest_paths(edges_df, spark.range(1)).select(
        "node", "distance", "via"
    )
    assert rows(paths_df) == [
        (0, 0, None),
        (1, 1, 0),
        (2, 2, 1),
        (3, 3, 2),
        (4, 2, 5),
        (5, 1, 0),
        (7, 4, 3),
    ]


def test_collaboration_distance_is_empty_without_known_star(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_person=[(1, "not mentioned"), (2, "Ann"), (3, "Bo")],
        fact_movies=build_fact_rows({"director_id": 2, "writer_id": 3, "star_id": 1}),
    )
    assert rows(collaboration_distance(spark, data_dir)) == []


@pytest.fixture
def hub_system(spark):
    edges = [(0, leaf, 1.0) for leaf in range(1, 20)] + [(1, 2, -2.0)]
    matrix = np.diag([30.0] + [5.0] * 19)
    for src, dst, weight in edges:
        matrix[src, dst] = matrix[dst, src] = weight
    degrees = np.count_nonzero(matrix, axis=0) - 1
    nodes = [(n, float(matrix[n, n]), float(n), int(degrees[n])) for n in range(20)]
    return (
        spark.createDataFrame(nodes, ["node", "diagonal", "target", "n_edges"]),
        spark.createDataFrame(edges, ["one", "other", "weight"]),
        np.linalg.solve(matrix, np.arange(20.0)),
    )


def test_solver_handles_hub_split_across_shards(hub_system):
    nodes_df, edges_df, expected = hub_system
    solution_df = solve_linear_system(
        nodes_df, edges_df, F.max(F.abs("residual")) < 1e-8, edges_per_shard=4
    )
    assert [
        value for _, value in rows(solution_df.select("node", "value"))
    ] == pytest.approx(expected)


def test_solver_raises_when_not_converged(hub_system):
    nodes_df, edges_df, _ = hub_system
    with pytest.raises(ArithmeticError):
        solve_linear_system(
            nodes_df, edges_df, F.max(F.abs("residual")) < 1e-8, max_steps=2
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_influence_is_within_one_percent_of_exact_pagerank(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    src, dst, weight = np.array(rows(sql(data_dir, "{{partnerships}}"))).T
    person_ids = np.unique(src)
    adjacency = np.zeros((len(person_ids), len(person_ids)))
    adjacency[person_ids.searchsorted(src), person_ids.searchsorted(dst)] = weight
    matrix = np.eye(len(person_ids)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(matrix, np.full(len(person_ids), 0.15 / len(person_ids)))

    actual_ids, n_partners, influence = zip(*rows(person_influence(spark, data_dir)))
    assert list(actual_ids) == list(person_ids)
    assert list(n_partners) == list(np.count_nonzero(adjacency, axis=0))
    assert influence == pytest.approx(expected, rel=0.01)


def test_pairs_within_one_edit_match_brute_force_on_short_words(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aA🎬b", repeat=length)
    ]

    def edit_distance(left, right):
        shorter, longer = sorted((left.lower(), right.lower()), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer))
        return (
            1
            if any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))
            else 2
        )

    distances = [
        (i, j, edit_distance(a, b))
        for (i, a), (j, b) in combinations(enumerate(words), 2)
    ]
    df = spark.createDataFrame(list(enumerate(words)), ["id", "word"])
    pairs_df = find_pairs_within_one_edit(df, "id", F.lower("word"))
    assert rows(
        pairs_df.select("low.id", F.col("high.id").alias("other"), "distance")
    ) == [pair for pair in distances if pair[2] <= 1]


def test_nearest_neighbours_handles_small_groups_and_duplicate_points(
    spark, many_partitions
):
    points = [(0, "alone", 1.0), (1, "few", 1.0), (2, "few", 1e150), (3, "few", -2.0)]
    points += [(key, "pile", 5.0) for key in range(10, 1000)]
    df = spark.createDataFrame(points, ["id", "kind", "x"])
    neighbours = rows(
        find_nearest_neighbours(df, "id", "kind", ["x"], k=3, block_size=16)
    )

    assert [row for row in neighbours if row[0] <= 1] == [
        (1, 1, 3, 3.0),
        (1, 2, 2, 1e150),
    ]
    tied_rows = [row for row in neighbours if row[0] >= 10]
    assert [row[:2] for row in tied_rows] == list(product(range(10, 1000), (1, 2, 3)))
    assert len(
        {
            (key, neighbour)
            for key, _, neighbour, _ in tied_rows
            if key != neighbour >= 10
        }
    ) == len(tied_rows)


def test_shortest_paths_prune_remaining_edges_at_each_level(spark):
    chain_df = spark.range(4).select("id", F.col("id") + 1)
    with recording_writes(lambda df: (df.columns, df.count())) as writes:
        compute_shortest_paths(chain_df, spark.range(1))
    assert [n_rows for columns, n_rows in writes if "neighbour" in columns] == [
        7,
        5,
        3,
        1,
        0,
    ]


def test_insertion_matching_deduplicates_variants_from_repeated_characters(spark):
    prefix = "a" * 3000
    words_df = spark.createDataFrame(
        list(enumerate([f"{prefix}a", prefix, f"{prefix}b"])), ["id", "w"]
    )
    unique_variant_count = F.count_if(~F.col("repeats_form"))
    with recording_writes(
        lambda variants_df: variants_df.agg(unique_variant_count).first()[0]
    ) as writes:
        pairs_df = find_pairs_within_one_edit(words_df, "id", F.col("w"))
    assert writes == [7]
    assert rows(pairs_df.select("low.id", "high.id")) == [(0, 1), (0, 2), (1, 2)]
