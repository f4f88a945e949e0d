"""Connected components and shortest paths in an undirected graph.

The first two columns of an edge DataFrame are the endpoints. Each step is a join or aggregation
that is materialized before the next, so losing an executor recomputes only part of one step.
High-degree nodes are partially aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.columns import select_by_position, stack_rows, union_all
from starforge.operators.joins import null_safe_join, remap_keys
from starforge.scratch import materialize, materialize_counted, scratch_scope

_EDGE_COLUMNS = ["node", "neighbour"]


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions. The first two columns are its endpoints; the rest are kept."""
    src, dst, *attributes = edges_df.columns
    endpoints = stack_rows(
        _EDGE_COLUMNS, [(F.col(src), F.col(dst)), (F.col(dst), F.col(src))]
    )
    return edges_df.select(endpoints, *attributes)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge with its ``component`` (lowest node id) and component ``size``.

    Each iteration assigns every node to a nearby leader and contracts the graph to the much smaller
    one between leaders. Leaders are chosen by random priority, so even a long path shrinks by a
    constant factor per iteration (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
    via Local Contractions", 2018).
    """
    with scratch_scope(edges_df.sparkSession) as keep:
        endpoints_df = select_by_position(edges_df, 0, 2).toDF(*_EDGE_COLUMNS)
        remaining_df, n_edges = materialize_counted(_remove_self_loops(endpoints_df))
        leader_mappings = []
        while n_edges or not leader_mappings:
            leader_mappings.append(_choose_leaders(remaining_df))
            contracted_df = _remove_self_loops(
                remap_keys(remaining_df, _EDGE_COLUMNS, leader_mappings[-1])
            )
            remaining_df, n_edges = materialize_counted(contracted_df.distinct())

        # Compose the mappings in reverse, smallest first, to keep most of these joins small.
        labels_df = leader_mappings.pop()
        while leader_mappings:
            labels_df = remap_keys(leader_mappings.pop(), ["leader"], labels_df)
        labels_df = keep(labels_df)

    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return null_safe_join(labels_df, components_df, ["leader"], "inner").drop("leader")


def compute_shortest_paths(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` in hops from the nearest source.

    ``via`` is the lowest neighbour one hop closer, or null for a source. The breadth-first search
    has no depth limit. Each level keeps only edges to unvisited nodes, so a long path does not
    require a full graph scan per hop.
    """
    with scratch_scope(edges_df.sparkSession) as keep:
        remaining_df = symmetrize_edges(select_by_position(edges_df, 0, 2))
        frontier_df = sources_df.toDF("node").withColumn(
            "via", F.lit(None).cast("long")
        )
        levels = []
        while True:
            distance = F.lit(len(levels))
            level_df, n_nodes = materialize_counted(
                frontier_df.withColumn("distance", distance)
            )
            levels.append(level_df)
            if not n_nodes:
                return keep(union_all(levels))
            visited_df = level_df.select(F.col("node").alias("neighbour"))
            remaining_df = materialize(
                remaining_df.join(visited_df, "neighbour", "left_anti")
            )
            outgoing_df = remaining_df.join(level_df, "node", "left_semi")
            frontier_df = (
                outgoing_df.groupBy("neighbour").agg(F.min("node")).toDF("node", "via")
            )


def _remove_self_loops(edges_df: DataFrame) -> DataFrame:
    filtered_df = edges_df.where(F.col("node") != F.col("neighbour"))
    return filtered_df.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)).toDF(
        *_EDGE_COLUMNS
    )


def _choose_leaders(edges_df: DataFrame) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's own, whichever hashes lower."""
    min_hash_neighbour = F.min_by("neighbour", F.xxhash64("neighbour")).alias("near")
    one_hop_df = materialize(
        symmetrize_edges(edges_df).groupBy("node").agg(min_hash_neighbour)
    )
    two_hop_df = remap_keys(
        one_hop_df.withColumn("far", F.col("near")), ["far"], one_hop_df
    )
    leader = F.when(F.xxhash64("far") < F.xxhash64("near"), F.col("far")).otherwise(
        F.col("near")
    )
    return materialize(two_hop_df.select("node", leader.alias("leader")))
