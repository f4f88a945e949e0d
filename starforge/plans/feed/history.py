"""SCD Type 2 history of each movie's measures, which a merge would overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.movies import MEASURES, NATURAL_KEY
from starforge.operators.ordering import sort_within_groups
from starforge.operators.ranking import keep_last
from starforge.plans.inputs import read_feed, to_timestamped_records


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each movie's measures with its validity period.

    Records, including late arrivals, are ordered by event time; ties keep the highest ``row_id``.
    A record starts a new version when its measures differ from the previous record's. The current
    version has a null ``valid_to``.
    """
    records = to_timestamped_records(read_feed(spark, data_dir)).select(
        "row_id", *NATURAL_KEY, "as_of", F.struct(*MEASURES).alias("figures")
    )
    deduplicated = keep_last(records, [*NATURAL_KEY, "as_of"], "row_id")
    # A placeholder movie can heavily skew the feed, so avoid a window partitioned by movie alone.
    versions = (
        sort_within_groups(deduplicated, NATURAL_KEY, ["as_of"])
        .scan(previous={"earlier_figures": F.col("figures")})
        .where(~F.col("figures").eqNullSafe(F.col("earlier_figures")))
        .scan(totals={"version": F.lit(1)}, following={"valid_to": F.col("as_of")})
    )
    return versions.rows.select(
        "row_id",
        "movie_name",
        "director",
        F.col("release_label").alias("release_date"),
        F.col("version").cast("int"),
        F.col("as_of").alias("valid_from"),
        "valid_to",
        "figures.*",
    )
