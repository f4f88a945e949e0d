"""Connected components, shortest paths and PageRank on the collaboration graph.

Nodes are directors, writers and stars. Two distinct people share an edge when they are credited on
the same movie in any role. The unknown member of the person dimension is excluded from the graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.model import DimensionLink
from starforge.movies import DIM_PERSON, ROLES, STAR
from starforge.operators.columns import stack_rows
from starforge.operators.graph import (
    symmetrize_edges,
    connected_components,
    compute_shortest_paths,
)
from starforge.operators.linear_system import solve_linear_system
from starforge.operators.star import Star
from starforge.plans.inputs import open_star, read_known_members, unpivot_role_credits
from starforge.scratch import materialize


def count_credits_per_person(
    star: Star, roles: Sequence[DimensionLink] = ROLES
) -> DataFrame:
    """Count each known person's credits in ``roles``, returning ``node`` and ``n_credits``."""
    counts = unpivot_role_credits(star.facts, roles).groupBy("person_id").count()
    people = counts.join(read_known_members(star, DIM_PERSON), "person_id")
    return people.select(
        F.col("person_id").alias("node"), F.col("count").alias("n_credits")
    )


def build_collaboration_edges(star: Star) -> DataFrame:
    """Build one undirected edge (``low_id``, ``high_id``) per pair, weighted by ``n_movies``."""
    crew = F.sort_array(F.array_distinct(F.array(*[role.key for role in ROLES])))
    pairs = [
        (F.get("crew", i), F.get("crew", j))
        for i, j in combinations(range(len(ROLES)), 2)
    ]
    edges = (
        star.facts.select(crew.alias("crew"))
        .select(stack_rows(["low_id", "high_id"], pairs))
        .groupBy("low_id", "high_id")
        .agg(F.count("*").alias("n_movies"))
    )
    people = read_known_members(star, DIM_PERSON).select("person_id")
    for endpoint_col in ("high_id", "low_id"):
        edges = edges.join(people.toDF(endpoint_col), endpoint_col)
    return edges.select("low_id", "high_id", "n_movies")


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credited person to a connected component of the collaboration graph.

    This separates the main industry network from isolated groups. ``group_id`` is the component's
    minimum person key. A person with no collaborators forms a component of size 1.
    """
    star = open_star(spark, data_dir)
    components = connected_components(build_collaboration_edges(star))
    return (
        count_credits_per_person(star)
        .join(components, "node", "left")
        .select(
            F.col("node").alias("person_id"),
            F.coalesce("component", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credited person's shortest-path distance from the most-credited star.

    ``via_id`` is the next hop on a shortest path. It and ``distance`` are null if no path exists.
    """
    star = open_star(spark, data_dir)
    source = (
        count_credits_per_person(star, [STAR])
        .orderBy(F.desc("n_credits"), "node")
        .limit(1)
    )
    paths = compute_shortest_paths(
        build_collaboration_edges(star), source.select("node")
    )
    people = count_credits_per_person(star).where(F.lit(not paths.isEmpty()))
    return people.join(paths, "node", "left").select(
        F.col("node").alias("person_id"), "distance", F.col("via").alias("via_id")
    )


def person_influence(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute PageRank for people with collaborators, within a relative ``tolerance``.

    Edges are weighted by shared movies. Solving for PageRank divided by weighted degree makes the
    linear system symmetric, which allows a solver that needs far fewer passes over the edges than
    power iteration.
    """
    collaborations = materialize(build_collaboration_edges(open_star(spark, data_dir)))
    reset_prob = 1 - damping
    nodes = (
        symmetrize_edges(collaborations)
        .groupBy("node")
        .agg(F.sum("n_movies").alias("diagonal"), F.count("*").alias("n_edges"))
        .withColumn("target", F.lit(reset_prob))
    )
    edges = collaborations.select(
        "low_id", "high_id", (-damping * F.col("n_movies")).alias("weight")
    )

    # Residuals within a fraction of the target cause a relative error of at most that fraction.
    # Any excess adds an absolute error of at most max(excess / weighted degree) / `reset_prob`.
    residual_tol = reset_prob * tolerance / 2
    scaled_excess = (F.abs("residual") - residual_tol) / F.col("diagonal")
    has_converged = F.max(scaled_excess) <= residual_tol * F.greatest(
        F.min("value"), F.lit(0.0)
    )

    solution = solve_linear_system(nodes, edges, has_converged)
    return solution.select(
        F.col("node").alias("person_id"),
        F.col("n_edges").alias("n_partners"),
        (F.col("value") * F.col("diagonal") / solution.count()).alias("influence"),
    )
