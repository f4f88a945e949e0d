"""Tiled pairwise comparison of large groups, with bounded task size and no materialized pairs.

Each group is split into blocks, and a tile holds the rows of one or two blocks. A task compares the
two sides of a tile and emits only a spanning forest of the matches, which is one row per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components


def tile_columns(block: Column, other_block: Column) -> dict[str, Column]:
    """Build the ``tile`` key and ``side`` for a row of ``block`` compared with ``other_block``."""
    return {
        "tile": F.struct(
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        ),
        "side": F.when(block < other_block, -1)
        .when(block > other_block, 1)
        .otherwise(0),
    }


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices. A block compared with itself is on both sides."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray, match_matrix: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, which may be its own."""
    adjacency = np.zeros((n_rows, n_rows), bool)
    adjacency[np.ix_(left, right)] = match_matrix
    adjacency |= adjacency.T
    roots = np.arange(n_rows)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def with_component_id(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the lowest ``key`` in the node's component, or its own if isolated."""
    components = (
        connected_components(edges)
        .select("node", "component")
        .toDF(key, "component_id")
    )
    joined = nodes.join(components, key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))
