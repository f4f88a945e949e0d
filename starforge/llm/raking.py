"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities.

A cell is one combination of values with its tokens. A sweep takes the marginals in turn and scales
the weights of each value's cells to that value's target. A small table of cells is swept in memory.
A large one, as when every host is a source, takes the same steps as joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.columns import union_all
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, materialize_with_metrics, scratch_scope

_MAX_WEIGHT = 1e6
_CELL_BYTES = 64


@dataclass(frozen=True)
class RakingParams:
    """Sweeps end at ``max_sweeps``, or once no target is off by over ``tolerance`` of the sample.

    A table of more than ``max_local_bytes`` stays on the cluster, where each sweep is a few jobs.
    """

    tolerance: float = 1e-9
    max_sweeps: int = 2000
    max_local_bytes: int = 16 << 20

    def __post_init__(self):
        if self.max_sweeps < 1:
            raise ValueError("max_sweeps must be at least 1.")


def rake_table(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    token_fraction: float,
    raking: RakingParams,
) -> tuple[DataFrame, float]:
    """Return the cells that are to be sampled with their ``probability``, and the gap that remains.

    ``cells`` has ``n_tokens`` and the text columns that ``shares`` names. Each of those maps to its
    values with their ``share``; only the proportions of the shares matter.
    """
    cell_bytes = F.octet_length(F.concat_ws("", *shares)) + _CELL_BYTES
    n_bytes, n_tokens = cells.agg(
        F.zeroifnull(F.sum(cell_bytes)), F.sum("n_tokens")
    ).first()
    if n_bytes > raking.max_local_bytes:
        raked, gap = _rake_distributed(cells, shares, token_fraction * n_tokens, raking)
    else:
        raked, gap = _rake_in_memory(cells, shares, token_fraction, raking)
    return raked.where(F.col("probability") > 0), gap


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    token_fraction: float,
    raking: RakingParams = RakingParams(),
) -> tuple[np.ndarray, float]:
    """Fit a probability for each cell, and return these with the gap to the targets that remains.

    Cell ``c`` holds ``tokens[c]`` and counts towards ``shares[m][levels[m][c]]`` in marginal ``m``.
    Weights count as 1 at most, so cells that are used up leave the rest of a target to the others.
    """
    wanted = np.all([share[level] > 0 for level, share in zip(levels, shares)], axis=0)
    budget = min(token_fraction * tokens.sum(), tokens[wanted].sum())
    if not budget:
        return np.zeros(len(tokens)), 0.0
    targets = [
        _allocate_budget(share, np.bincount(level, tokens * wanted, len(share)), budget)
        for level, share in zip(levels, shares)
    ]

    def expected(level: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(level, tokens * np.minimum(weights, 1), len(target))

    weights = wanted * budget / tokens[wanted].sum()
    for _ in range(raking.max_sweeps):
        for level, target in zip(levels, targets):
            reached = expected(level, target)
            factors = np.divide(
                target, reached, out=np.ones(len(target)), where=reached > 0
            )
            weights = np.minimum(weights * factors[level], _MAX_WEIGHT)
        misses = [
            expected(level, target) - target for level, target in zip(levels, targets)
        ]
        gap = np.abs(np.concatenate(misses)).max() / budget
        if gap <= raking.tolerance:
            break
    return np.minimum(weights, 1), float(gap)


def _rake_in_memory(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    token_fraction: float,
    raking: RakingParams,
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(key, "ascending") for key in shares])
    by_value = {key: values.toArrow().sort_by(key) for key, values in shares.items()}
    probabilities, gap = rake(
        table["n_tokens"].to_numpy().astype(float),
        [
            pc.index_in(table[key], values[key]).to_numpy()
            for key, values in by_value.items()
        ],
        [values["share"].to_numpy() for values in by_value.values()],
        token_fraction,
        raking,
    )
    raked = table.append_column("probability", pa.array(probabilities))
    return cells.sparkSession.createDataFrame(raked), gap


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Divide a budget by shares, passing on to the others what a value cannot supply."""
    used_up = np.zeros(len(shares), bool)
    while True:
        open_shares = shares * ~used_up
        rest = (
            (budget - available[used_up].sum()) * open_shares / (open_shares.sum() or 1)
        )
        targets = np.where(used_up, available, rest)
        if np.all(targets <= available):
            return targets
        used_up |= targets > available


def _rake_distributed(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    budget: float,
    raking: RakingParams,
) -> tuple[DataFrame, float]:
    for key, values in shares.items():
        cells = null_safe_join(
            cells, values.where(F.col("share") > 0), [key], "left_semi"
        )
    cells, figures = materialize_with_metrics(
        cells, available=F.zeroifnull(F.sum("n_tokens"))
    )
    budget = float(min(budget, figures["available"]))
    if not budget:
        return cells.withColumn("probability", F.lit(0.0)), 0.0
    targets = {
        key: _allocate_targets(cells, key, shares[key], budget) for key in shares
    }

    cells = cells.withColumn("weight", F.lit(budget / figures["available"]))
    factor = F.coalesce(F.try_divide("target", "reached"), F.lit(1.0))
    weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
    for _ in range(raking.max_sweeps):
        for key in targets:
            with scratch_scope(cells.sparkSession) as keep:
                scaled = null_safe_join(
                    cells,
                    materialize(_compare_to_targets(cells, key, targets[key])),
                    [key],
                )
                cells = keep(scaled.withColumn("weight", weight).select(*cells.columns))
        progress = union_all(
            _compare_to_targets(cells, key, targets[key]).drop(key) for key in targets
        )
        gap = (
            progress.agg(F.max(F.abs(F.col("reached") - F.col("target")))).first()[0]
            / budget
        )
        if gap <= raking.tolerance:
            break
    return cells.withColumn("probability", _probability()).drop("weight"), gap


def _allocate_targets(
    cells: DataFrame, key: str, shares: DataFrame, budget: float
) -> DataFrame:
    """Give each value its ``target``, raising the tokens per share while more values run out."""
    supplies = cells.groupBy(key).agg(F.sum("n_tokens").alias("available"))
    supplies = materialize(null_safe_join(supplies, shares, [key]))
    rate, n_before = 0.0, -1
    while True:
        asked = F.col("share") * rate
        used_up = asked > F.col("available")
        n_used_up, given, open_shares = supplies.agg(
            F.count_if(used_up),
            F.zeroifnull(F.sum(F.when(used_up, F.col("available")))),
            F.sum(F.when(~used_up, F.col("share"))),
        ).first()
        if n_used_up <= n_before or not open_shares:
            return supplies.select(key, F.least(asked, "available").alias("target"))
        rate = (budget - given) / open_shares
        n_before = n_used_up


def _compare_to_targets(cells: DataFrame, key: str, targets: DataFrame) -> DataFrame:
    """Set the tokens that each value has ``reached`` beside its ``target``."""
    reached = F.sum(F.col("n_tokens") * _probability()).alias("reached")
    return null_safe_join(cells.groupBy(key).agg(reached), targets, [key])


def _probability() -> Column:
    return F.least("weight", F.lit(1.0))
