"""Group near-duplicate embeddings by cosine similarity.

Exact duplicates are collapsed first. Random-hyperplane LSH hashes each label's vectors into cells
(buckets) of bounded size in several hash tables, and oversized cells are split into tiles. Near
duplicates that dominate a cell form a clique, whose members are compared only with non-members.
Tiles are first filtered using binary codes alone. Full vectors are fetched only for pairs that the
confidence bounds cannot rule out, and those pairs are verified exactly. Tasks emit counts and
spanning forests, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.batches import list_array
from starforge.llm.binary_codes import (
    QuantizedVectors,
    encode,
    may_reach_threshold,
    random_rotation,
    normalize_vectors,
)
from starforge.llm.tiles import (
    find_component_roots,
    split_tile_sides,
    tile_columns,
    with_component_id,
)
from starforge.llm.vector_cliques import find_cliques, summarize_clique_links
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, scratch_scope

_CODE_TYPES = {
    "signs": "binary",
    "factor": "float",
    "probe": "binary",
    "step": "float",
    "cells": "array<int>",
}


@dataclass(frozen=True)
class VectorSearchParams:
    """Similarity threshold and recall settings for the near-duplicate search.

    A pair exactly at ``min_cosine`` shares a cell with probability at least ``recall``, regardless
    of label size; closer pairs are more likely to. A pair is pruned once its estimate is more than
    ``n_deviations`` standard deviations below the threshold. Cells and blocks hold about
    ``block_size`` vectors.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    n_deviations: float = 5.0
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1.")

    @property
    def crowd_size(self) -> int:
        """The cell size above which clique detection is cheaper than searching the cell's tiles."""
        return 2 * self.block_size

    def n_deals(self, n_planes: int) -> int:
        """Return the number of LSH tables of ``n_planes`` hyperplanes needed for ``recall``."""
        collision_prob = (1 - acos(self.min_cosine) / pi) ** n_planes
        return ceil(log(1 - self.recall) / log(1 - collision_prob)) if n_planes else 1


def find_embedding_groups(
    vectors: DataFrame, params: VectorSearchParams = VectorSearchParams()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows are linked if they share a ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``min_cosine``. ``n_links`` counts the other rows linked directly.
    Each connected component is identified by its lowest id, and that vector is kept.

    A row has no links if its id, label or vector is null, or its vector is empty, zero, or contains
    a null or non-finite value. Vectors of different lengths are not compared. Duplicate rows link
    to each other and get the same result. Other columns are ignored. Empty input gives empty
    output.
    """
    is_finite = F.forall(
        "embedding", lambda x: (F.abs(x) < float("inf")).eqNullSafe(True)
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    is_valid &= F.exists("embedding", lambda x: x != 0)
    # Use two hashes so a collision does not make distinct vectors look like duplicates.
    hashes = [
        F.xxhash64(F.lit(n), "label", "embedding").alias(f"hash{n}") for n in range(2)
    ]
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        "embedding",
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
    )
    with scratch_scope(vectors.sparkSession) as persist_result:
        distinct = (
            rows.where(F.isnotnull("fingerprint"))
            .groupBy("fingerprint", "label", "embedding")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        encoded = materialize(_encode_vectors(materialize(distinct), params))
        cliques = find_cliques(
            encoded, _explode_cells(encoded), params.min_cosine, params.crowd_size
        )
        encoded = encoded.join(cliques, "fingerprint", "left")
        candidates = _filter_candidates(
            assign_tiles(_explode_cells(encoded), params.block_size), params
        )
        verified = _verify_candidates(
            candidates.join(encoded.drop("label"), "fingerprint"), params
        )
        links = materialize(verified.unionByName(summarize_clique_links(encoded)))

        link_counts = links.groupBy("fingerprint").agg(
            F.sum("n_links").alias("n_others")
        )
        representatives = encoded.select("fingerprint", "vec_id", "copies")
        summary = with_component_id(
            representatives, "vec_id", links.select("vec_id", "root")
        )
        summary = summary.drop("vec_id").join(link_counts, "fingerprint", "left")
        component = F.coalesce("component_id", "vec_id")
        grouped = null_safe_join(rows, summary, ["fingerprint"]).select(
            "vec_id",
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_others")).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return persist_result(grouped)


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each ``cell`` member to one tile per block of that cell it must be compared with.

    A ``clique`` of at least ``block_size`` members forms its own group (``party``), whose blocks
    are never compared with each other. All other members share the null group.
    """
    group_key = F.when(F.col("count") >= block_size, F.col("clique"))
    n_blocks = F.ceil(
        F.sum("count").over(Window.partitionBy("cell", "party")) / block_size
    )
    cell_groups = F.collect_set(F.struct("party", "n_blocks")).over(
        Window.partitionBy("cell")
    )
    layout = (
        members.groupBy("cell", "clique")
        .count()
        .withColumn("party", group_key)
        .withColumn("n_blocks", n_blocks)
        .withColumn("parties", cell_groups)
    )
    target_groups = F.filter(
        "parties", lambda other: ~(other.party == F.col("party")).eqNullSafe(True)
    )
    own_block = F.struct(
        "party", F.pmod(F.xxhash64("fingerprint"), "n_blocks").alias("block")
    )
    return (
        null_safe_join(members, layout, ["cell", "clique"], "inner")
        .withColumn("other", F.explode(target_groups))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("other.n_blocks") - 1))
        )
        .withColumns(
            tile_columns(
                own_block, F.struct(F.col("other.party").alias("party"), "block")
            )
        )
        .select(*members.columns, "tile", "side")
    )


def _encode_vectors(vectors: DataFrame, params: VectorSearchParams) -> DataFrame:
    """Add each vector's binary code and cell per LSH table. Larger labels use more hyperplanes."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(random_rotation)
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            shapes = np.column_stack([lengths, batch["n_planes"].to_numpy()])
            for n_dimensions, n_planes in np.unique(shapes, axis=0).tolist():
                subset = batch.filter((shapes == (n_dimensions, n_planes)).all(axis=1))
                unit_vectors = normalize_vectors(_lists_to_matrix(subset["embedding"]))
                codes = encode(unit_vectors, get_rotation(n_dimensions, params.seed))
                cells = _compute_lsh_hashes(unit_vectors, n_planes, params)
                code_cols = [
                    pa.array(map(bytes, codes.signs), pa.binary()),
                    pa.array(codes.factor),
                    pa.array(map(bytes, codes.probe), pa.binary()),
                    pa.array(codes.step),
                    list_array(cells.ravel(), np.full(len(subset), cells.shape[1])),
                ]
                yield pa.record_batch(
                    [*subset.columns, *code_cols], [*subset.schema.names, *_CODE_TYPES]
                )

    n_planes = F.greatest(F.ceil(F.log2(F.count("*") / params.block_size)), F.lit(0))
    with_planes = null_safe_join(
        vectors, vectors.groupBy("label").agg(n_planes.alias("n_planes")), ["label"]
    )
    typed_nulls = {
        name: F.lit(None).cast(data_type) for name, data_type in _CODE_TYPES.items()
    }
    return with_planes.mapInArrow(
        add_codes, with_planes.withColumns(typed_nulls).schema
    ).drop("n_planes")


def _compute_lsh_hashes(
    unit_vectors: np.ndarray, n_planes: int, params: VectorSearchParams
) -> np.ndarray:
    """Pack each vector's hyperplane sign bits into one integer per LSH table."""
    rng = np.random.default_rng([params.seed, 1])
    projections = rng.standard_normal(
        (params.n_deals(n_planes), unit_vectors.shape[1], n_planes)
    )
    bit_weights = 1 << np.arange(n_planes)
    return np.column_stack(
        [(unit_vectors @ planes > 0) @ bit_weights for planes in projections]
    ).astype(np.int32)


def _explode_cells(encoded: DataFrame) -> DataFrame:
    """Return one row per vector and LSH table, with the vector's codes and ``cell``."""
    exploded = encoded.select("*", F.posexplode("cells").alias("deal", "number"))
    cell = F.struct(
        "label", F.size("embedding").alias("n_dimensions"), "deal", "number"
    )
    drop_cols = ("label", "embedding", "vec_id", "copies", "deal", "number")
    return exploded.withColumn("cell", cell).drop(*drop_cols)


def _filter_candidates(tiles: DataFrame, params: VectorSearchParams) -> DataFrame:
    """Keep tile members that belong to a pair the binary codes cannot rule out."""
    columns = ["cell", "tile", "side", "fingerprint"]

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, params)
        indices = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.select(columns).take(indices)

    return tiles.groupBy("cell", "tile").applyInArrow(
        filter_tile, tiles.select(*columns).schema
    )


def _verify_candidates(tiles: DataFrame, params: VectorSearchParams) -> DataFrame:
    """Verify pairs by exact cosine and return each linked vector's link count and tree root."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right, is_linked = _find_candidate_pairs(tile, params)
        unit_vectors = normalize_vectors(_lists_to_matrix(tile["embedding"]))
        is_linked &= unit_vectors[left] @ unit_vectors[right].T >= params.min_cosine
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += np.einsum("ij,j->i", is_linked, copies[right])
        n_links[right] += np.einsum("ij,i->j", is_linked, copies[left])
        roots = tile["vec_id"].take(
            find_component_roots(len(tile), left, right, is_linked)
        )
        result = tile.select(["fingerprint", "vec_id"]).append_column("root", roots)
        return result.append_column("n_links", pa.array(n_links)).filter(n_links > 0)

    schema = (
        tiles.select("fingerprint", "vec_id")
        .schema.add("root", "long")
        .add("n_links", "long")
    )
    return tiles.groupBy("cell", "tile").applyInArrow(verify_tile, schema)


def _find_candidate_pairs(
    tile: pa.Table, params: VectorSearchParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of candidate pairs between them.

    Each pair is marked once across the search: in one order, in the first LSH table where it
    collides. Pairs within a clique are already known to be linked and are never marked.
    """
    left, right = split_tile_sides(tile)
    codes = QuantizedVectors(
        _bytes_to_matrix(tile["signs"], np.uint8),
        tile["factor"].to_numpy(),
        _bytes_to_matrix(tile["probe"], np.int8),
        tile["step"].to_numpy(),
    )
    is_candidate = may_reach_threshold(
        codes[left], codes[right], params.min_cosine, params.n_deviations
    )
    if not tile["side"][0].as_py():
        ranks = np.lexsort(
            [field.to_numpy() for field in tile["fingerprint"].flatten()]
        ).argsort()
        is_candidate &= ranks[:, None] < ranks
    for cells in _lists_to_matrix(tile["cells"]).T[: tile["cell"][0]["deal"].as_py()]:
        is_candidate &= cells[left, None] != cells[right]
    if tile["clique"].null_count < len(tile):
        clique_indices = tile["clique"].combine_chunks().dictionary_encode().indices
        cliques = clique_indices.fill_null(-1).to_numpy()
        is_candidate &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    return left, right, is_candidate


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _bytes_to_matrix(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy()), dtype).reshape(len(values), -1)
