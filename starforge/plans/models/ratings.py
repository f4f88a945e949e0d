"""Adjusted ratings for directors and stars, estimated by ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import is_known
from starforge.movies import DIM_PERSON, DIRECTOR, STAR
from starforge.operators.graph import symmetrize_edges
from starforge.operators.key_sets import semi_join_on_key
from starforge.operators.linear_system import solve_linear_system
from starforge.plans.inputs import open_star, read_known_members
from starforge.scratch import materialize_with_metrics


def director_star_effects(
    spark: SparkSession, data_dir: str, penalty: float = 5.0, tolerance: float = 0.0015
) -> DataFrame:
    """Rate directors and stars by score, adjusting for collaborators and small sample sizes.

    A score is modelled as the global mean plus a director effect and a star effect. The effects
    minimize squared error with L2 regularization of strength ``penalty``. ``adjusted_score`` is the
    mean plus the person's effect, accurate to within the relative ``tolerance``.
    """
    star = open_star(spark, data_dir)
    roles = (DIRECTOR, STAR)
    rated_movies = star.facts.where(is_known("score"))
    people = read_known_members(star, DIM_PERSON).select("person_id")
    for role in roles:
        rated_movies = semi_join_on_key(rated_movies, people.toDF(role.key), role.key)
    pairs = rated_movies.groupBy(*[role.key for role in roles]).agg(
        F.count("*").alias("weight"), F.sum("score").alias("score_sum")
    )
    pairs, metrics = materialize_with_metrics(
        pairs, mean=F.sum("score_sum") / F.sum("weight")
    )
    global_mean = F.lit(metrics["mean"]).cast("double")

    # A person who both directs and stars gets a separate node for each role.
    endpoints = [
        F.struct(
            F.lit(role == STAR).alias("is_star"), F.col(role.key).alias("id")
        ).alias(role.name)
        for role in roles
    ]
    edges = pairs.select(*endpoints, "weight", "score_sum")
    n_movies = F.sum("weight")
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            n_movies.alias("n_movies"),
            F.count("*").alias("n_edges"),
            (n_movies + penalty).alias("diagonal"),
            (F.sum("score_sum") - n_movies * global_mean).alias("target"),
        )
    )
    adjusted_score = global_mean + F.col("value")
    # The matrix is diagonally dominant with margin `penalty`, which bounds each effect's error.
    has_converged = F.max(F.abs("residual")) / penalty <= tolerance * F.min(
        F.abs(adjusted_score)
    )
    return solve_linear_system(nodes, edges, has_converged).select(
        F.when(F.col("node.is_star"), STAR.name).otherwise(DIRECTOR.name).alias("role"),
        F.col("node.id").alias("person_id"),
        "n_movies",
        adjusted_score.alias("adjusted_score"),
    )
