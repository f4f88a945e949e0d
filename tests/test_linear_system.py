"""Tests that solver iterations shuffle arrays between shards, never individual node or edge rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.linear_system import solve_linear_system
from starforge.plans.models.ratings import director_star_effects
from tests.support import recording_writes, rows, session_settings, shuffles


def step_shuffles(frame):
    return [key for key, _ in shuffles(frame)] if "image" in frame.columns else []


def test_iterations_shuffle_only_by_shard_with_large_targets_self_loops_and_isolated_nodes(
    spark,
):
    edges = [(0, 1, -1.0), (0, 1, 0.5), (1, 2, 2.0), (2, 2, 1.0)]
    matrix = 5 * np.eye(8)
    targets = 1e60 * np.arange(1.0, 9)
    for src, dst, weight in edges:
        matrix[src, dst] += weight
        matrix[dst, src] += weight
    degrees = np.bincount(
        [node for edge in edges for node in edge[:2]], minlength=8
    ).tolist()
    nodes_df = spark.createDataFrame(
        zip(range(8), [5] * 8, targets.tolist(), degrees),
        ["node", "diagonal", "target", "n_edges"],
    )
    edges_df = spark.createDataFrame(edges, "a long, b long, weight double")
    with recording_writes(step_shuffles) as shuffle_keys:
        solution_df = solve_linear_system(
            nodes_df, edges_df, F.max(F.abs("residual")) < 1e50, edges_per_shard=2
        )
    values = [value for _, value in rows(solution_df["node", "value"])]
    assert values == pytest.approx(np.linalg.solve(matrix, targets), rel=1e-9)
    assert set(sum(shuffle_keys, [])) == {"shard"}


def test_director_star_effects_iterations_shuffle_only_by_shard(spark, awkward):
    with recording_writes(step_shuffles) as shuffle_keys:
        director_star_effects(spark, awkward)
    assert set(sum(shuffle_keys, [])) == {"shard"}


def test_scored_pairs_shuffle_once_with_no_person_join_shuffle(spark, awkward):
    def get_pair_shuffles(frame):
        return shuffles(frame) if "score_sum" in frame.columns else []

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recording_writes(get_pair_shuffles) as writes:
            director_star_effects(spark, awkward)
    assert [key for key, _ in sum(writes, [])] == ["director_id"]
