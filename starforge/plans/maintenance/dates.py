"""Deduplication and backfill jobs for the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import DATE_PARTS, strip_parenthesized_suffix
from starforge.functions.text import clean
from starforge.movies import DIM_DATE, FACT_MOVIES
from starforge.operators.cleaning import with_calendar
from starforge.operators.joins import remap_keys, with_reference_count
from starforge.operators.ranking import map_duplicates_to_survivors
from starforge.plans.inputs import open_warehouse
from starforge.scratch import materialize


def date_key_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the date dimension, keeping the highest key per label, and remap the facts.

    Both tables are committed atomically, so no fact ever references a deleted date row. ``n_keys``
    is the number of original rows that each surviving row represents.
    """
    warehouse = open_warehouse(spark, data_dir, output, needed=[DIM_DATE, FACT_MOVIES])
    star = warehouse.star
    labelled_dates = star[DIM_DATE].where(F.isnotnull("release_label"))
    key_mapping = materialize(
        map_duplicates_to_survivors(labelled_dates, "date_id", ["release_label"])
    )
    survivors = star[DIM_DATE].join(key_mapping, "date_id", "left_anti")
    warehouse.revise(
        {
            DIM_DATE: survivors,
            FACT_MOVIES: remap_keys(star.facts, ["date_id"], key_mapping),
        }
    )

    updated_star = warehouse.star
    dates = updated_star[DIM_DATE].select("date_id", "release_label", "full_date")
    remapped_keys = dates.select("date_id").union(key_mapping.select("survivor_id"))
    dates = with_reference_count(dates, remapped_keys, ["date_id"], "n_keys")
    return with_reference_count(dates, updated_star.facts, ["date_id"], "n_facts")


def date_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill dates for labels that failed to parse only because of a country suffix.

    Publishes the whole dimension and returns every row whose date was null, backfilled or not, with
    its fact count. Missing years and days are not inferred.
    """
    warehouse = open_warehouse(spark, data_dir, output, needed=[DIM_DATE, FACT_MOVIES])
    star = warehouse.star
    stripped_label = clean(
        strip_parenthesized_suffix("release_label", stray_quote=True)
    )
    unparsed = (
        star[DIM_DATE]
        .where(F.isnull("full_date"))
        .withColumn("bare_label", stripped_label)
    )
    reparsed = materialize(with_calendar(unparsed, "bare_label").drop("bare_label"))
    backfilled = reparsed.where(F.isnotnull("full_date"))
    unchanged = star[DIM_DATE].join(backfilled, "date_id", "left_anti")
    warehouse.revise({DIM_DATE: unchanged.unionByName(backfilled)})
    report = reparsed.select("date_id", "release_label", "full_date", *DATE_PARTS)
    return with_reference_count(report, star.facts, ["date_id"], "n_facts")
