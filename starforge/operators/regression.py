"""Linear models over numeric and high-cardinality categorical features.

A feature such as company cannot have one coefficient per level, because its cardinality grows with
the data. Each level is instead target-encoded as its effect: its mean label minus the global mean,
shrunk toward zero for rare levels. Effects are stored in a table that is joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.columns import stack_rows
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, materialize_with_metrics, scratch_scope
from starforge.sources.store import TableStore

# A level with this many rows has its observed effect shrunk by half.
_SHRINKAGE = 20


@dataclass(frozen=True)
class Features:
    """A model's input columns: finite numeric and integer categorical features, all nullable."""

    numeric: Sequence[str]
    categorical: Sequence[str]

    def vectors(
        self, frame: DataFrame, effects: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``features`` vector column. Unseen levels are encoded as zero."""
        feature_exprs = {}
        for name in self.categorical:
            level_effects = effects.where(F.col("category") == name).select(
                F.col("level").alias(name),
                *join_keys,
                F.col("effect").alias(f"{name}_effect"),
            )
            frame = null_safe_join(frame, level_effects, [name, *join_keys])
            feature_exprs[f"{name}_effect"] = F.coalesce(f"{name}_effect", F.lit(0.0))
        for name in self.numeric:
            feature_exprs[f"{name}_or_zero"] = F.coalesce(name, F.lit(0.0))
            feature_exprs[f"{name}_missing"] = F.isnull(name).cast("double")
        assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        return assembler.transform(frame.withColumns(feature_exprs)).drop(
            *feature_exprs
        )


@dataclass(frozen=True)
class EffectModel:
    """Per-level target encodings and the model fitted on them and the numeric features."""

    features: Features
    effects: DataFrame
    weights: Model

    @classmethod
    def fit(
        cls, frame: DataFrame, features: Features, estimator: Estimator
    ) -> EffectModel | None:
        """Fit a model that predicts ``label``, or return None if there are no labelled rows.

        ``fold`` assigns each row to one of a few folds. The model is trained on out-of-fold
        effects to prevent target leakage.
        """
        columns = ["label", "fold", *features.numeric, *features.categorical]
        with scratch_scope(frame.sparkSession) as retain:
            frame, metrics = materialize_with_metrics(
                frame.select(*columns), mean=F.avg("label")
            )
            if metrics["mean"] is None:
                return None
            effects = retain(
                _compute_level_effects(frame, features.categorical, metrics["mean"])
            )
            training = features.vectors(frame, effects, ["fold"]).select(
                "label", "features"
            )
            model = estimator.fit(materialize(training))
        overall_effects = effects.select(
            "category", "level", F.col("overall").alias("effect")
        )
        return cls(features, overall_effects.where(F.isnotnull("effect")), model)

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add the model's output columns to ``frame``."""
        return self.weights.transform(self.features.vectors(frame, self.effects)).drop(
            "features"
        )

    def save(self, store: TableStore) -> None:
        """Save the model to ``store``. A failure leaves the previous model in place."""
        weights_dir = f"weights/{uuid4().hex}"
        self.weights.save(f"{store.location}/{weights_dir}")
        pointer = store.spark.range(1, numPartitions=1).select(
            F.lit(weights_dir).alias("weights")
        )
        store.commit(replace={"effects": self.effects, "model": pointer})

    @classmethod
    def load(
        cls, store: TableStore, features: Features, model_class: type[Model]
    ) -> EffectModel:
        """Load the model saved in ``store``."""
        weights_dir = store.read("model").first().weights
        return cls(
            features,
            store.read("effects"),
            model_class.load(f"{store.location}/{weights_dir}"),
        )


def _compute_level_effects(
    frame: DataFrame, categorical_cols: Sequence[str], global_mean: float
) -> DataFrame:
    """Compute the out-of-fold ``effect`` per level and fold, and ``overall`` once per level."""
    levels = [(name, F.col(name).cast("long")) for name in categorical_cols]
    fold_stats = (
        frame.select(stack_rows(["category", "level"], levels), "fold", "label")
        .groupBy("category", "level", "fold")
        .agg(
            F.count("*").alias("n"), F.sum(F.col("label") - global_mean).alias("excess")
        )
    )
    window = Window.partitionBy("category", "level")
    smoothed_count = F.sum("n").over(window) + _SHRINKAGE
    residual_sum = F.sum("excess").over(window)
    return fold_stats.select(
        "category",
        "level",
        "fold",
        ((residual_sum - F.col("excess")) / (smoothed_count - F.col("n"))).alias(
            "effect"
        ),
        F.when(
            F.col("fold") == F.min("fold").over(window), residual_sum / smoothed_count
        ).alias("overall"),
    )
