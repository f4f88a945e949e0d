"""Distributed solver for a sparse linear system with one unknown per graph node.

Nodes and edges are partitioned into shards of bounded size, each stored as one row of arrays.
Routing between shards is computed once, so iterations shuffle neither edges nor node ids.
"""

from __future__ import annotations

import sys
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starforge.functions.measures import total
from starforge.scratch import materialize, materialize_with_metrics, scratch_scope

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VECTOR_COLUMNS = ("diagonal", "value", "residual", "direction", "image")
_STATE_SCHEMA = (
    "shard int, diagonal array<double>, value array<double>, residual array<double>,"
    " direction array<float>, image array<double>"
)
_MATRIX_SCHEMA = "shard int, one array<int>, other array<int>, weight array<double>"
_REQUIRED_SLOTS_SCHEMA = "home array<int>, slots array<array<int>>"
_PARTIAL_SUMS_SCHEMA = "shard int, sender int, numbers array<double>"

# A node's address holds its shard in the high bits and its slot (array index) in these low bits.
_SLOT_BITS = 32
_LOCATION_COLUMNS = ["_shard", "_slot"]


def solve_linear_system(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    is_converged: Column,
    edges_per_shard: int = 1_000_000,
    max_steps: int = 1_000,
) -> DataFrame:
    """Solve a symmetric positive definite system for the ``value`` of each ``node``.

    A node's equation is ``diagonal * value + sum(weight * neighbour's value) = target``.
    ``nodes_df`` has the columns ``node``, ``diagonal``, ``target`` and ``n_edges``; ``edges_df``
    has two endpoint columns and ``weight``. ``is_converged`` is an aggregate over the nodes'
    ``diagonal``, ``value`` and ``residual``; iteration stops when it is true.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, arranged so that
    each iteration needs one pass over the edges. Edges are shuffled only before the first iteration.
    """
    spark = nodes_df.sparkSession
    with scratch_scope(spark) as keep:
        nodes_df, stats = materialize_with_metrics(
            nodes_df,
            n_nodes=F.count("*"),
            n_ends=total("n_edges"),
            scale=F.max(F.abs(F.col("target") / F.col("diagonal")).cast("double")),
        )
        n_shards = ceil(max(stats["n_ends"] / 2, stats["n_nodes"], 1) / edges_per_shard)
        # AQE does not coalesce the partitions of a cached DataFrame, however small they are.
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        sharded_nodes_df = materialize(_assign_node_shards(nodes_df, n_shards))
        packed_df = materialize(_pack_edges(edges_df, sharded_nodes_df))
        state_df = materialize(
            _initialize_state(sharded_nodes_df, stats["scale"] or 1.0)
        )
        matrix_df, routes_df = (
            df.repartition(n_partitions, "shard")
            .sortWithinPartitions("shard")
            .persist()
            for df in (
                packed_df.drop("home", "slots"),
                materialize(_build_routing_table(packed_df)),
            )
        )
        try:
            for _ in range(max_steps):
                state_df = materialize(
                    _with_matrix_vector_product(state_df, matrix_df, routes_df)
                )
                metrics = _compute_step_metrics(state_df, is_converged)
                if metrics.is_solved or not metrics.curvature:
                    values_df = state_df.select("shard", F.posexplode("value"))
                    solution_df = sharded_nodes_df.join(
                        values_df.toDF(*_LOCATION_COLUMNS, "value"), _LOCATION_COLUMNS
                    )
                    return keep(solution_df.select(*nodes_df.columns, "value"))
                state_df = _conjugate_gradient_step(state_df, metrics)
        finally:
            matrix_df.unpersist()
            routes_df.unpersist()
    raise ArithmeticError(f"The system was not solved within {max_steps} steps.")


def _assign_node_shards(nodes_df: DataFrame, n_shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    slot = F.row_number().over(Window.partitionBy("_shard").orderBy("node")) - 1
    return nodes_df.withColumn("_shard", shard).withColumn("_slot", slot)


def _pack_edges(edges_df: DataFrame, sharded_nodes_df: DataFrame) -> DataFrame:
    """Pack each shard's edges into arrays, with their endpoints' ``slots`` in each ``home`` shard.

    To avoid skew, an edge is assigned to the shard of its lower-degree endpoint, so no task holds
    all edges of a high-degree node.
    """

    def pack_shard(shard_edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [shard_edges["one"].to_numpy(), shard_edges["other"].to_numpy()]
        )
        addresses, indices = np.unique(endpoints, return_inverse=True)
        home_shards, slots = (
            part.astype(np.int32) for part in np.divmod(addresses, 1 << _SLOT_BITS)
        )
        home_shards, sizes = np.unique(home_shards, return_counts=True)
        src, dst = np.split(indices.astype(np.int32), 2)
        arrays = {"one": src, "other": dst, "weight": shard_edges["weight"].to_numpy()}
        arrays |= {"home": home_shards, "slots": _to_list_array(slots, sizes)}
        row = {
            name: _to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
        return pa.table({"shard": shard_edges["shard"][:1], **row})

    address = F.shiftleft(F.col("_shard").cast("long"), _SLOT_BITS) + F.col("_slot")
    addresses_df = sharded_nodes_df.select(
        "node", F.struct("n_edges", address.alias("address"))
    )
    endpoints_df = edges_df.select(
        *edges_df.columns[:2], F.col("weight").cast("double")
    )
    endpoints_df = endpoints_df.toDF("one_node", "other_node", "weight")
    for end in ("one", "other"):
        endpoints_df = endpoints_df.join(
            addresses_df.toDF(f"{end}_node", end), f"{end}_node"
        )
    low_degree = F.least("one", "other").address
    high_degree = F.greatest("one", "other").address
    shard = F.shiftright(low_degree, _SLOT_BITS).cast("int")
    sharded_edges_df = endpoints_df.select(
        shard, low_degree, high_degree, "weight"
    ).toDF("shard", "one", "other", "weight")
    return sharded_edges_df.groupBy("shard").applyInArrow(
        pack_shard, f"{_MATRIX_SCHEMA}, {_REQUIRED_SLOTS_SCHEMA}"
    )


def _build_routing_table(packed_df: DataFrame) -> DataFrame:
    """For each shard, list the ``slots`` that each ``receiver`` needs, sorted by receiver."""
    requests_df = packed_df.select(
        F.col("shard").alias("receiver"), F.inline(F.arrays_zip("home", "slots"))
    )
    routes = F.sort_array(F.collect_list(F.struct("receiver", "slots")))
    return requests_df.groupBy(F.col("home").alias("shard")).agg(routes.alias("routes"))


def _initialize_state(sharded_nodes_df: DataFrame, scale: float) -> DataFrame:
    coefficients = [
        F.col(name).cast("double").alias(name) for name in ("diagonal", "target")
    ]
    shards_df = sharded_nodes_df.groupBy(F.col("_shard").alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("_slot", *coefficients))).alias("nodes")
    )
    direction = F.transform("nodes", lambda node: node.target / node.diagonal / scale)
    return shards_df.select(
        "shard",
        "nodes.diagonal",
        F.array_repeat(F.lit(0.0), F.size("nodes")).alias("value"),
        F.col("nodes.target").alias("residual"),
        direction.cast("array<float>").alias("direction"),
    )


def _with_matrix_vector_product(
    state_df: DataFrame, matrix_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Add ``image``, the product of the system matrix and ``direction``."""

    def compute_partial_sums(shard_edges: pa.Table, messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        vector = _flatten_list_column(messages, "numbers")
        src, dst, weight = (
            _flatten_list_column(shard_edges, name)
            for name in ("one", "other", "weight")
        )
        sums = np.bincount(src, weight * vector[dst], len(vector))
        sums += np.bincount(dst, weight * vector[src], len(vector))
        payloads = _to_list_array(
            sums, pc.list_value_length(messages["numbers"]).to_numpy()
        )
        return pa.table(
            {
                "shard": messages["sender"],
                "sender": messages["shard"],
                "numbers": payloads,
            }
        )

    def merge_partial_sums(shard_state: pa.Table, partial_sums: pa.Table) -> pa.Table:
        product = _flatten_list_column(shard_state, "diagonal") * _flatten_list_column(
            shard_state, "direction"
        )
        if partial_sums.num_rows:
            received = _flatten_list_column(partial_sums.sort_by("sender"), "numbers")
            product += np.bincount(
                _flatten_list_column(shard_state, "slots"), received, len(product)
            )
        return shard_state.drop_columns("slots").append_column(
            "image", _to_list_array(product, [len(product)])
        )

    def build_message(route: Column) -> Column:
        payload = F.transform(route.slots, lambda slot: F.col("direction")[slot])
        return F.struct(route.receiver.alias("shard"), payload.alias("numbers"))

    # Routes are already partitioned and sorted for a sort-merge join; a broadcast would move them.
    routed_df = state_df.join(routes_df.hint("merge"), "shard", "left")
    messages_df = routed_df.select(
        F.col("shard").alias("sender"), F.inline(F.transform("routes", build_message))
    )
    sums_df = (
        matrix_df.groupBy("shard")
        .cogroup(messages_df.groupBy("shard"))
        .applyInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
    )
    shards_df = routed_df.select(
        *state_df.columns, F.flatten("routes.slots").alias("slots")
    )
    return (
        shards_df.groupBy("shard")
        .cogroup(sums_df.groupBy("shard"))
        .applyInArrow(merge_partial_sums, _STATE_SCHEMA)
    )


def _compute_step_metrics(state_df: DataFrame, is_converged: Column) -> Row:
    diagonal, _, residual, direction, product = map(F.col, _VECTOR_COLUMNS)
    metrics_df = state_df.select(F.inline(F.arrays_zip(*_VECTOR_COLUMNS))).agg(
        F.sum(direction * residual).alias("slope"),
        F.sum(direction * product).alias("curvature"),
        F.sum(product * residual / diagonal).alias("overlap"),
        F.sum(product * product / diagonal).alias("image_energy"),
        F.max(F.abs(residual / diagonal)).alias("scale"),
        is_converged.alias("is_solved"),
    )
    return metrics_df.first()


def _conjugate_gradient_step(state_df: DataFrame, metrics: Row) -> DataFrame:
    """Take an exact line search step and compute the next conjugate direction.

    The direction is scaled to about 1 and rounded to single precision, which halves the size of the
    messages that carry it between shards. Values and residuals are updated from the rounded
    direction in double precision, so the solution loses no accuracy.
    """
    step_size = metrics.slope / metrics.curvature
    beta = (step_size * metrics.image_energy - metrics.overlap) / metrics.curvature
    scale = metrics.scale or 1.0
    value = F.zip_with("value", "direction", lambda x, p: x + step_size * p)
    residual = F.zip_with("residual", "image", lambda r, ap: r - step_size * ap)
    preconditioned = F.zip_with(residual, "diagonal", lambda r, diagonal: r / diagonal)
    direction = F.zip_with(
        preconditioned, "direction", lambda z, p: (z + beta * p) / scale
    )
    return state_df.select(
        "shard",
        "diagonal",
        value.alias("value"),
        residual.alias("residual"),
        direction.cast("array<float>").alias("direction"),
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)
