"""Distribution drift between the incoming feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.measures import null_if_unknown, total
from starforge.model import get_distinct_dimensions
from starforge.movies import (
    COMPANY,
    COUNTRY,
    DOUBLE,
    GENRE,
    MEASURE_TYPES,
    MEASURES,
    RATING,
)
from starforge.operators.columns import stack_rows
from starforge.operators.dimensions import read_dimension_members
from starforge.operators.ordering import sort_within_groups
from starforge.operators.star import Star
from starforge.plans.inputs import to_movie_records, open_star, read_feed
from starforge.scratch import materialize

_LINKS = (GENRE, RATING, COUNTRY, COMPANY)
_COUNT_COLUMNS = ("n_feed", "n_stored")


def compute_drift(records: DataFrame, star: Star) -> DataFrame:
    """Compute the feed-to-warehouse ``distance``, from 0 to 1, per measure and dimension.

    Measures use the Kolmogorov-Smirnov distance over known values: the maximum difference between
    the empirical CDFs. Dimension members use the total variation distance. Both are exact, and
    null if either sample size, ``n_feed`` or ``n_stored``, is 0.
    """
    measure_counts = materialize(_count_measure_values(records, star.facts))
    member_counts = materialize(_count_member_names(records, star))
    sorted_counts = sort_within_groups(
        measure_counts, ["column_name"], ["whole", "decimal"]
    )
    cumulative = sorted_counts.scan(
        totals={f"{name}_so_far": F.col(name) for name in _COUNT_COLUMNS}
    ).rows
    counts = member_counts.select("column_name", *_COUNT_COLUMNS).union(
        cumulative.select("column_name", *[f"{name}_so_far" for name in _COUNT_COLUMNS])
    )

    zero_rows = [(name, 0, 0) for name in (*MEASURES, *[link.name for link in _LINKS])]
    zero_counts = records.sparkSession.range(1, numPartitions=1).select(
        stack_rows(counts.columns, zero_rows)
    )
    value_counts = zero_counts.union(measure_counts.select(*counts.columns)).union(
        member_counts.select(*counts.columns)
    )
    sample_sizes = materialize(
        value_counts.groupBy("column_name").agg(
            *[total(name).alias(name) for name in _COUNT_COLUMNS]
        )
    )

    proportions = [
        F.try_divide(counts[name], sample_sizes[name]) for name in _COUNT_COLUMNS
    ]
    abs_diffs = counts.join(F.broadcast(sample_sizes), "column_name").select(
        "column_name", F.abs(proportions[0] - proportions[1]).alias("gap")
    )
    # Clamp to 1, since floating-point error can push a sum of many proportions just above it.
    total_variation = F.when(F.sum("gap") > 2, 1.0).otherwise(F.sum("gap") / 2)
    distance = F.when(F.col("column_name").isin(*MEASURES), F.max("gap")).otherwise(
        total_variation
    )
    distances = abs_diffs.groupBy("column_name").agg(distance.alias("distance"))
    return sample_sizes.join(distances, "column_name", "left")


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the feed's measures and dimension members relative to the warehouse."""
    return compute_drift(
        to_movie_records(read_feed(spark, data_dir)), open_star(spark, data_dir)
    )


def _count_measure_values(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each known measure value in the feed and the warehouse.

    Integers are kept as longs, since casting to double would merge some distinct values.
    """
    measure_rows = [
        (
            (name, None, null_if_unknown(name))
            if data_type == DOUBLE
            else (name, null_if_unknown(name).cast("long"), None)
        )
        for name, data_type in MEASURE_TYPES.items()
    ]
    value_cols = ["column_name", "whole", "decimal"]
    combined = records.select(*MEASURES, F.lit(True).alias("in_feed")).union(
        facts.select(*MEASURES, F.lit(False))
    )
    return (
        combined.select(stack_rows(value_cols, measure_rows), "in_feed")
        .dropna(how="all", subset=["whole", "decimal"])
        .groupBy(*value_cols)
        .agg(
            F.count_if("in_feed").alias("n_feed"),
            F.count_if(~F.col("in_feed")).alias("n_stored"),
        )
    )


def _count_member_names(records: DataFrame, star: Star) -> DataFrame:
    """Count each member name in the feed and the warehouse.

    Facts are pre-aggregated by foreign key before the dimension join.
    """
    name_cols = ["column_name", "member_name"]
    key_cols = ["column_name", "table_name", "member_id"]
    member_names = stack_rows(
        name_cols, [(link.name, F.col(link.value)) for link in _LINKS]
    )
    member_keys = stack_rows(
        key_cols, [(link.name, link.dimension.name, F.col(link.key)) for link in _LINKS]
    )
    stored_counts = (
        star.facts.select(member_keys)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_stored"))
        .join(
            read_dimension_members(star, get_distinct_dimensions(_LINKS)), key_cols[1:]
        )
    )
    return (
        records.select(member_names, F.lit(1).alias("n_feed"))
        .unionByName(stored_counts, allowMissingColumns=True)
        .where(F.isnotnull("member_name"))
        .groupBy(*name_cols)
        .agg(*[total(name).alias(name) for name in _COUNT_COLUMNS])
    )
