"""Similarity search without all-pairs comparison."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import long_array
from starforge.operators.columns import stack_rows
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import with_row_numbers
from starforge.scratch import materialize

# Coordinates are quantized to a zero-centred grid of 2^30 cells, with 2^16 cells per unit.
_GRID_BITS = 30
_CELLS_PER_UNIT = 1 << 16
_WORD_BITS = 10

_NEIGHBOURS_TYPE = "array<struct<distance: double, other_id: long>>"


def find_pairs_within_one_edit(frame: DataFrame, key: str, text: Column) -> DataFrame:
    """Find all pairs of rows whose ``text`` values have a Levenshtein distance of at most 1.

    Returns the rows as structs ``low`` and ``high``, ordered by ``key``, with their ``distance``.
    Strings one edit apart become equal after deleting a character from one, or from the same
    position in both. Rows are joined only on hashes of these deletion variants, so the cost scales
    with string length and output size.
    """
    rows = frame.select(
        F.col(key).alias("key"), text.alias("text"), F.struct("*").alias("row")
    )
    position = F.col("place")
    variant = F.concat(F.left("text", position - 1), F.substr("text", position + 1))
    deleted_char = F.substring("text", position, 1)
    # Position 0 deletes nothing. All deletions in a run of equal characters give the same variant.
    is_duplicate_variant = (position > 1) & (
        deleted_char == F.substring("text", position - 1, 1)
    )
    exploded = rows.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("text")))
    )
    variants = materialize(
        exploded.select(
            "key",
            "place",
            F.xxhash64(variant).alias("form"),
            deleted_char.alias("dropped"),
            is_duplicate_variant.alias("repeats_form"),
        )
    )
    originals = variants.where(position == 0)
    deletions = variants.where(position > 0)
    insertion_matches = originals.alias("one").join(
        variants.where(~F.col("repeats_form")).alias("other"), "form"
    )
    substitution_matches = (
        deletions.alias("one")
        .join(deletions.alias("other"), ["form", "place"])
        .where(F.col("one.dropped") < F.col("other.dropped"))
    )
    pair_keys = [fn("one.key", "other.key") for fn in (F.least, F.greatest)]
    pairs = (
        insertion_matches.select(*pair_keys)
        .union(substitution_matches.select(*pair_keys))
        .toDF("low_key", "high_key")
    )
    pairs = pairs.where(F.col("low_key") < F.col("high_key")).distinct()
    for side in ("low", "high"):
        pairs = pairs.join(
            rows.toDF(f"{side}_key", f"{side}_text", side), f"{side}_key"
        )
    # Hashes can collide, so verify each candidate pair against the original strings.
    distance = F.levenshtein("low_text", "high_text", threshold=1)
    return pairs.select("low", "high", distance.alias("distance")).where(
        F.col("distance") >= 0
    )


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    group_col: str,
    coordinates: Sequence[str],
    k: int,
    n_curves: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Find each point's approximate ``k`` nearest neighbours within its group.

    Returns each neighbour's rank (``place``), ``other_id`` and ``distance``. Suitable for up to
    five coordinates on comparable scales. Each group is sorted along several shifted Z-order
    curves, which preserve locality, and split into bounded blocks that are searched exhaustively.
    A neighbour is missed only if it falls in a different block on every curve. The cost is linear,
    even for very large groups or many identical points.
    """
    curve_keys = ["curve", group_col]
    with_z_keys = _with_z_order_keys(
        points.select(key, group_col, *coordinates), coordinates, n_curves
    )
    numbered = with_row_numbers(with_z_keys, "position", [*curve_keys, "z", key]).drop(
        "z"
    )

    # The last block includes the remainder, so a block is undersized only if its whole group is.
    curve_bounds = numbered.groupBy(*curve_keys).agg(
        F.min("position").alias("first"),
        F.greatest(F.floor(F.count("*") / block_size) - 1, F.lit(0)).alias(
            "last_block"
        ),
    )
    block_id = F.least(
        F.floor((F.col("position") - F.col("first")) / block_size), "last_block"
    )
    candidates = (
        null_safe_join(numbered, materialize(curve_bounds), curve_keys, "inner")
        .select(key, *curve_keys, *coordinates, block_id.alias("block"))
        .groupBy(*curve_keys, "block")
        .applyInArrow(
            _make_block_search(key, coordinates, k),
            f"{key} long, near {_NEIGHBOURS_TYPE}",
        )
    )
    nearest = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("near")))), 1, k
    )
    return (
        candidates.groupBy(key)
        .agg(F.posexplode(nearest).alias("index", "near"))
        .select(
            key, (F.col("index") + 1).alias("place"), "near.other_id", "near.distance"
        )
    )


def _with_z_order_keys(
    points: DataFrame, coordinates: Sequence[str], n_curves: int
) -> DataFrame:
    """Return one row per point and ``curve``, with the Z-order sort key in ``z``."""
    rng = Random(0)
    shifts = [
        (curve, [rng.uniform(0, 64) for _ in coordinates]) for curve in range(n_curves)
    ]
    cells = {
        f"{name}_cell": _grid_cell(F.col(name) + F.col("shift")[axis])
        for axis, name in enumerate(coordinates)
    }
    return (
        points.select("*", stack_rows(["curve", "shift"], shifts))
        .withColumns(cells)
        .select(*points.columns, "curve", _z_order(list(cells)).alias("z"))
    )


def _grid_cell(coordinate: Column) -> Column:
    cell = coordinate * _CELLS_PER_UNIT + 2 ** (_GRID_BITS - 1)
    return F.greatest(F.least(cell, F.lit(2**_GRID_BITS - 1)), F.lit(0)).cast("int")


def _z_order(cell_cols: Sequence[str]) -> Column:
    """Interleave the bits of the cell indices into an array of words, most significant first."""
    # Parsing binary digits in base 2^n inserts n - 1 zero bits between them.
    spread_bits = [
        int(f"{bits:b}", 2 ** len(cell_cols)) for bits in range(2**_WORD_BITS)
    ]
    lookup_table = long_array(spread_bits)

    def interleave_word(lowest_bit: int) -> Column:
        parts = [
            lookup_table[F.shiftright(cell, lowest_bit) % 2**_WORD_BITS]
            for cell in cell_cols
        ]
        return reduce(add, [F.shiftleft(part, axis) for axis, part in enumerate(parts)])

    return F.array(*map(interleave_word, reversed(range(0, _GRID_BITS, _WORD_BITS))))


def _make_block_search(
    key: str, coordinates: Sequence[str], k: int
) -> Callable[[pa.Table], pa.Table]:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        ids = block[key].to_numpy()
        squared_distances = np.zeros((len(ids), len(ids)))
        for name in coordinates:
            values = block[name].to_numpy()
            squared_distances += np.subtract.outer(values, values) ** 2
        np.fill_diagonal(squared_distances, np.nan)
        n_neighbours = min(k, len(ids) - 1)
        neighbour_idx = np.argpartition(squared_distances, n_neighbours, axis=1)[
            :, :n_neighbours
        ]
        distances = np.sqrt(
            np.take_along_axis(squared_distances, neighbour_idx, axis=1)
        )
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), ids[neighbour_idx].ravel()], ["distance", "other_id"]
        )
        offsets = np.arange(len(ids) + 1) * n_neighbours
        return pa.table(
            {key: ids, "near": pa.ListArray.from_arrays(offsets, neighbours)}
        )

    return search_block
