"""Feed profiling: missing values, dimension cardinality and frequent values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.sketches import distinct_sketch, merged_distinct_count
from starforge.functions.text import clean
from starforge.movies import CLEANED_COLUMNS, FILL_VALUES, LINKS, NOT_MENTIONED
from starforge.operators.cleaning import clean_columns
from starforge.operators.dimensions import unpivot_member_values
from starforge.operators.profiling import count_per_column, find_frequent_values
from starforge.plans.inputs import to_movie_records, read_feed

_HOT_KEY_COLUMNS = (
    "movie_name",
    "release_date",
    "director",
    "writer",
    "star",
    "company",
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per feed column, before and after filling defaults.

    ``n_blank`` counts whitespace-only and ``nan`` strings. The cleaner fills only true nulls, so
    these values remain after filling.
    """

    def fill_nulls(name: str) -> Column:
        return F.coalesce(name, F.lit(FILL_VALUES.get(name)))

    predicates = {
        "n_rows": lambda name: F.lit(True),
        "n_null": F.isnull,
        "n_blank": lambda name: F.isnotnull(name) & clean(name).isNull(),
        "n_null_after": lambda name: fill_nulls(name).isNull(),
        "n_not_mentioned_after": lambda name: fill_nulls(name) == NOT_MENTIONED,
    }
    return count_per_column(read_feed(spark, data_dir), CLEANED_COLUMNS, predicates)


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's distinct member count, per day and for the whole feed.

    ``n_values`` is exact and ``n_distinct`` is typically within 1%, which is enough to size a load
    without shuffling the members themselves.
    """
    records = to_movie_records(read_feed(spark, data_dir), keep=["received_at"])
    daily_sketches = (
        records.select(
            F.to_date("received_at").alias("day"), unpivot_member_values(LINKS)
        )
        .groupBy("day", "table_name")
        .agg(
            F.count("member_name").alias("n_values"),
            distinct_sketch("member_name").alias("seen"),
        )
    )
    # Merge the daily sketches for the overall estimate to avoid a second scan.
    period = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        daily_sketches.withColumn("period", period)
        .groupBy("period", "table_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            merged_distinct_count("seen").alias("n_distinct"),
        )
    )


def approx_frequent_members(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequent titles, release labels, people and companies, such as placeholder values."""
    cleaned = clean_columns(read_feed(spark, data_dir), _HOT_KEY_COLUMNS)
    frequent = find_frequent_values(cleaned, _HOT_KEY_COLUMNS, share)
    return frequent.withColumnRenamed("value", "member_name")
