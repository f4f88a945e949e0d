"""Detection of large near-duplicate cliques without pairwise comparisons.

By the triangle inequality, vectors within half the threshold angle of a centroid all match each
other. Verifying such a clique takes one cosine per member, and its edge counts follow from its size.
A poor centroid only leaves more vectors for pairwise comparison; it never changes the result.
"""

from __future__ import annotations

from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import list_array
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, materialize_counted

# Safety margin well above the rounding error of a double-precision cosine.
_EPSILON = 1e-9


def find_cliques(
    vectors: DataFrame, cell_assignments: DataFrame, min_cosine: float, usual_size: int
) -> DataFrame:
    """Assign a ``clique`` to each ``fingerprint`` near the centroid of its candidate clique.

    ``vectors`` holds each fingerprint's finite, nonzero ``embedding``. ``cell_assignments`` lists
    every ``cell`` it belongs to. Candidates come from cells with more than ``usual_size`` vectors.
    """
    cell_sizes = cell_assignments.groupBy("cell").count()
    oversized_cells, n_oversized = materialize_counted(
        cell_sizes.where(F.col("count") > usual_size)
    )
    if not n_oversized:
        return vectors.select(
            "fingerprint", F.lit(None).cast("long").alias("clique")
        ).limit(0)

    candidates = _assign_candidate_cliques(cell_assignments, oversized_cells).join(
        vectors, "fingerprint"
    )
    unit_vectors = materialize(
        candidates.select(
            "fingerprint", "clique", _l2_normalize("embedding").alias("unit")
        )
    )
    centroids = (
        unit_vectors.select("clique", F.posexplode("unit").alias("axis", "value"))
        .groupBy("clique", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("clique")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value"))).value.alias(
                "centre"
            )
        )
        .withColumn("centre", _l2_normalize("centre"))
    )
    products = F.zip_with("unit", "centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    is_near_centroid = cosine > cos(acos(min_cosine) / 2) + _EPSILON
    members = null_safe_join(
        unit_vectors, materialize(centroids), ["clique"], "inner"
    ).where(is_near_centroid)
    return materialize(members.select("fingerprint", "clique"))


def summarize_clique_links(vectors: DataFrame) -> DataFrame:
    """Return each member's ``root`` (the clique's lowest ID) and in-clique degree ``n_links``."""
    members = vectors.where(F.isnotnull("clique"))
    clique_stats = members.groupBy("clique").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return null_safe_join(members, clique_stats, ["clique"]).select(
        "fingerprint", "vec_id", "root", n_links
    )


def _assign_candidate_cliques(
    cell_assignments: DataFrame, oversized_cells: DataFrame
) -> DataFrame:
    """Assign one candidate clique to each vector in an oversized cell.

    A vector's primary cell is its largest oversized cell. Each cell maps to the most common primary
    cell among its members, which recovers vectors that a hyperplane separated from their cluster.
    """
    cell_struct = F.struct("count", F.xxhash64("cell").alias("name")).alias("crowd")
    oversized_members = null_safe_join(
        cell_assignments, oversized_cells, ["cell"], "inner"
    ).select("fingerprint", cell_struct)
    primary_cells = materialize(
        oversized_members.groupBy("fingerprint").agg(
            F.max("crowd").alias("home"), F.collect_list("crowd").alias("crowds")
        )
    )
    votes = (
        primary_cells.withColumn("crowd", F.explode("crowds"))
        .groupBy("crowd", "home")
        .count()
    )
    cell_to_clique = votes.groupBy("crowd").agg(
        F.max(F.struct("count", "home"))["home"]["name"]
    )
    return null_safe_join(
        primary_cells, cell_to_clique.toDF("home", "clique"), ["home"]
    ).select("fingerprint", "clique")


def _l2_normalize(column: str) -> Column:
    """L2-normalize vectors of any dimension without overflow. Zero vectors are unchanged."""

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().astype(np.float64)
        lengths = pc.list_value_length(vectors).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for norm_ufunc in (np.maximum, np.hypot):
            norms = norm_ufunc.reduceat(np.abs(values), offsets)
            values /= np.repeat(np.where(norms > 0, norms, 1), lengths)
        return list_array(values, lengths)

    return F.arrow_udf(normalize_batch, "array<double>")(column)
