"""Detection and rescaling of budget and gross amounts entered in thousands or millions.

On a log scale, budget, gross and votes are positively correlated and approximately multivariate
normal. An amount in the wrong unit is three or six orders of magnitude from the value that the
other measures predict. Each fact is assigned its most likely units, and the model is refitted on
the corrected values so that the errors do not bias it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_unknown
from starforge.movies import FACT_MOVIES
from starforge.plans.inputs import open_warehouse
from starforge.scratch import materialize
from starforge.warehouse import Warehouse

AMOUNTS = ("budget", "gross")
UNITS = (1, 1_000, 1_000_000)

_MODEL_COLUMNS = (*AMOUNTS, "votes")
_FACTOR_COLUMNS = [f"{amount}_factor" for amount in AMOUNTS]
_REPAIRED_COLUMNS = [f"repaired_{amount}" for amount in AMOUNTS]
_N_FITS = 3
# Lower bounds on each unit's prior and on the variance of the log values in any direction.
_MIN_UNIT_SHARE, _MIN_VARIANCE = 0.001, 0.05


@dataclass(frozen=True)
class _UnitModel:
    """Mean and covariance of the log-scaled measures, and the unit priors for each amount."""

    mean: np.ndarray
    covariance: np.ndarray
    unit_shares: np.ndarray


def with_amount_units(facts: DataFrame) -> DataFrame:
    """Add each inferred unit as ``<amount>_factor`` and rescaled value as ``repaired_<amount>``.

    The factor is 1 for an unknown amount, and never causes a 64-bit overflow.
    """
    rescaled = _with_factors(facts, [F.lit(1)] * len(AMOUNTS))
    for _ in range(_N_FITS):
        rescaled = _with_likeliest_units(facts, _fit_unit_model(rescaled))
    return rescaled


def repair_amount_units(warehouse: Warehouse) -> DataFrame:
    """Rescale the amounts in a warehouse's facts, and return every fact's old and new amounts.

    Rows that changed are logged to the ``rescaled_amounts`` table.
    """
    rescaled = materialize(with_amount_units(warehouse.star.facts))
    report = rescaled.select(
        FACT_MOVIES.key, *AMOUNTS, *_FACTOR_COLUMNS, *_REPAIRED_COLUMNS
    )
    warehouse.revise(
        {
            FACT_MOVIES: rescaled.withColumns(
                dict(zip(AMOUNTS, map(F.col, _REPAIRED_COLUMNS)))
            )
        },
        logs={"rescaled_amounts": report.where(F.greatest(*_FACTOR_COLUMNS) > 1)},
    )
    return report


def rescale_miskeyed_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescale budget and gross amounts entered in thousands or millions, writing to a copy."""
    return repair_amount_units(
        open_warehouse(spark, data_dir, output, needed=[FACT_MOVIES])
    )


def _fit_unit_model(rescaled: DataFrame) -> _UnitModel:
    log_values = [
        F.log10(null_if_unknown(name)) for name in (*_REPAIRED_COLUMNS, "votes")
    ]
    agg_exprs = (
        map(F.avg, log_values),
        (F.covar_pop(x, y) for x, y in product(log_values, log_values)),
        (
            F.avg((F.col(factor) == unit).cast("int"))
            for factor, unit in product(_FACTOR_COLUMNS, UNITS)
        ),
    )
    stats = rescaled.agg(
        *[F.array(*map(F.zeroifnull, columns)) for columns in agg_exprs]
    ).first()
    mean, covariance, shares = map(np.array, stats)
    # Clip the eigenvalues: covariances computed over different rows may not form a positive
    # definite matrix, and those from small samples may be zero.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance.reshape(len(log_values), -1))
    covariance = eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T
    return _UnitModel(
        mean, covariance, np.maximum(shares, _MIN_UNIT_SHARE).reshape(len(AMOUNTS), -1)
    )


def _with_likeliest_units(facts: DataFrame, model: _UnitModel) -> DataFrame:
    """Select the units that minimize each fact's cost, the negative log posterior.

    Shifting the log values by ``s`` adds ``s P s / 2 + s P d`` to the cost, where ``d`` is their
    deviation from the mean and ``P`` is the precision matrix of the known measures.
    """
    deviations = [
        F.log10(null_if_unknown(name)) - mean
        for name, mean in zip(_MODEL_COLUMNS, model.mean.tolist())
    ]
    known_mask = sum(
        F.when(d.isNotNull(), 1 << i).otherwise(0) for i, d in enumerate(deviations)
    )
    candidates = list(product(UNITS, repeat=len(AMOUNTS)))
    shifts = np.log10([(*units, 1) for units in candidates])
    neg_log_prior = -np.log(list(product(*model.unit_shares))).sum(axis=1)

    # Precompute the units, intercept and slopes for each known-measure bitmask and candidate.
    cost_terms = []
    for mask in range(1 << len(_MODEL_COLUMNS)):
        is_known = np.array([mask >> i & 1 for i in range(len(_MODEL_COLUMNS))])
        slopes = shifts @ np.linalg.pinv(
            model.covariance * np.outer(is_known, is_known)
        )
        intercepts = (slopes * shifts).sum(axis=1) / 2 + neg_log_prior
        cost_terms.append(np.column_stack([candidates, intercepts, slopes]))
    cost_lookup = F.from_json(
        F.lit(str(np.array(cost_terms).tolist())), "array<array<array<double>>>"
    )

    def score_candidate(candidate: Column) -> Column:
        units = [candidate[i].cast("int") for i in range(len(AMOUNTS))]
        intercept, *slopes = [
            candidate[len(units) + i] for i in range(1 + len(_MODEL_COLUMNS))
        ]
        cost = intercept + sum(
            slope * F.col("deviations")[i] for i, slope in enumerate(slopes)
        )
        for amount, unit in zip(AMOUNTS, units):
            is_valid = (unit == 1) | F.try_multiply(
                null_if_unknown(amount), unit
            ).isNotNull()
            cost = F.when(is_valid, cost).otherwise(float("inf"))
        return F.struct(cost.alias("cost"), F.array(*units).alias("units"))

    facts_with_units = facts.withColumn(
        "deviations", F.array(*map(F.zeroifnull, deviations))
    ).withColumn(
        "units",
        F.array_min(F.transform(cost_lookup[known_mask], score_candidate)).units,
    )
    factors = [F.col("units")[i] for i in range(len(AMOUNTS))]
    return _with_factors(facts_with_units, factors).drop("deviations", "units")


def _with_factors(facts: DataFrame, factors: list[Column]) -> DataFrame:
    repaired = [F.col(amount) * factor for amount, factor in zip(AMOUNTS, factors)]
    return facts.withColumns(
        dict(zip([*_FACTOR_COLUMNS, *_REPAIRED_COLUMNS], [*factors, *repaired]))
    )
