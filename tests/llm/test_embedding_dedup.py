"""Test binary quantization accuracy and compare duplicate groups with a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.binary_codes import (
    encode,
    estimate_cosines,
    may_reach_threshold,
    random_rotation,
    normalize_vectors,
)
from starforge.llm.embedding_dedup import (
    VectorSearchParams,
    find_embedding_groups,
    assign_tiles,
)
from starforge.llm.vector_cliques import find_cliques
from tests.llm.corpus import make_dataframe, with_extra_columns
from tests.support import rows

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def assert_groups_match_brute_force(spark, vectors, params):
    labels = np.arange(len(vectors)) % 2
    data = [
        (i, vector.tolist(), label)
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]
    unit_vectors = normalize_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    group_ids = np.arange(len(vectors))
    for _ in range(20):
        group_ids = np.where(adjacency, group_ids, len(vectors)).min(axis=1)
    expected = [
        (i, adjacency[i].sum() - 1, group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]
    assert (
        rows(find_embedding_groups(make_dataframe(spark, VECTOR_SCHEMA, data), params))
        == expected
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.93])
def test_estimates_are_unbiased_over_rotations(cosine):
    basis_vector = np.eye(20)[:1]
    pair = np.vstack(
        [
            basis_vector,
            make_vectors_at_cosine(basis_vector, cosine, np.random.default_rng(0)),
        ]
    )
    codes = [encode(pair, random_rotation(20, seed)) for seed in range(1000)]
    estimates = [estimate_cosines(pair_codes, pair_codes)[0, 1] for pair_codes in codes]
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_unrelated_pairs():
    rng = np.random.default_rng(1)
    rotation = random_rotation(64, 0)
    unit_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    neighbor_codes = encode(make_vectors_at_cosine(unit_vectors, 0.93, rng), rotation)
    candidates = may_reach_threshold(
        encode(unit_vectors, rotation), neighbor_codes, 0.93, n_deviations=5
    )
    assert candidates.diagonal().all()
    assert candidates.sum() - len(unit_vectors) < 1e-4 * candidates.size


def test_groups_match_brute_force_when_partitioned_into_cells_and_tiles(spark):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.standard_normal((150, 24)))
    cluster = make_vectors_at_cosine(np.repeat(centroids[:1], 150, axis=0), 0.96, rng)
    neighbors = make_vectors_at_cosine(centroids, rng.uniform(0.9, 0.96, (150, 1)), rng)
    vectors = np.vstack(
        [centroids, neighbors, cluster, cluster[:30], 3 * neighbors[:30]]
    ).astype(np.float32)
    assert_groups_match_brute_force(
        spark, vectors, VectorSearchParams(block_size=70, recall=0.99999)
    )


def test_groups_match_brute_force_with_cliques_and_border_points(spark):
    rng = np.random.default_rng(4)
    background = normalize_vectors(rng.standard_normal((100, 24)))
    centroids = np.repeat(background[:2], [400, 250], axis=0)
    clusters = make_vectors_at_cosine(
        centroids, rng.uniform(0.98, 1, (len(centroids), 1)), rng
    )
    border_points = make_vectors_at_cosine(
        centroids[::10], rng.uniform(0.9, 0.98, (65, 1)), rng
    )
    vectors = np.vstack([border_points, clusters, clusters[:40], background]).astype(
        np.float32
    )
    assert_groups_match_brute_force(
        spark, vectors, VectorSearchParams(block_size=50, recall=0.99999)
    )


def test_clique_spans_cells_and_excludes_distant_vectors(spark):
    rng = np.random.default_rng(5)
    centroid = np.repeat(np.eye(16)[:1], 110, axis=0)
    cosines = np.repeat([[0.995], [0.97]], [100, 10], axis=0)
    scales = np.resize([[1e-200], [1.0], [1e200]], (110, 1))
    data = list(
        enumerate((scales * make_vectors_at_cosine(centroid, cosines, rng)).tolist())
    )
    vectors = spark.createDataFrame(data, "fingerprint long, embedding array<double>")
    cell_assignments = [(i, 0) for i in range(5, 110)] + [(i, 1) for i in range(90)]
    members = spark.createDataFrame(cell_assignments, "fingerprint long, cell long")
    cliques = rows(find_cliques(vectors, members, min_cosine=0.93, usual_size=50))
    assert cliques == [(i, cliques[0][1]) for i in range(100)]


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    members = spark.range(10_050).selectExpr(
        "id AS fingerprint", "0 AS cell", "IF(id < 10000, 7L, NULL) AS clique"
    )
    assert assign_tiles(members, block_size=100).count() == 10_000 + 50 * (100 + 1)


def test_recall_for_pairs_near_threshold_in_large_label(spark):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_vectors(rng.standard_normal((5000, 64)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.9301, rng)]
    ).tolist()
    data = [(i, vector, 1) for i, vector in enumerate(vectors)]
    groups = rows(find_embedding_groups(make_dataframe(spark, VECTOR_SCHEMA, data)))
    assert all(
        n_links <= 1 and i % 5000 == group_id % 5000
        for i, n_links, group_id, _ in groups
    )
    assert sum(n_links for _, n_links, _, _ in groups) >= 0.997 * len(data)


def test_edge_case_rows_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        ([-1.0, 0.0], 1),
        ([1.0] * 1000, 1),
    ]
    data = [(None, [1.0, 0.0], 1), (-3, [3e38, 1e37], 1), (-2, [1e-44, 0.0], 1)]
    data += [(-1, [1.0, 0.0], 1)] * 2 + [(i, *row) for i, row in enumerate(singletons)]
    groups = find_embedding_groups(
        with_extra_columns(
            make_dataframe(spark, VECTOR_SCHEMA, data), "fingerprint", "kept"
        )
    )
    assert rows(groups) == [
        (None, 0, None, True),
        (-3, 3, -3, True),
        (-2, 3, -3, False),
        *[(-1, 3, -3, False)] * 2,
        *[(i, 0, i, True) for i in range(len(singletons))],
    ]


def test_empty_table(spark):
    assert rows(find_embedding_groups(make_dataframe(spark, VECTOR_SCHEMA, []))) == []
