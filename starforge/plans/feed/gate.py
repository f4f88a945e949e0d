"""Data quality checks applied to the feed before it is loaded."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import coerce_numeric
from starforge.functions.text import join_true_condition_names, clean
from starforge.movies import MEASURE_TYPES, MEASURES
from starforge.operators.cleaning import clean_columns
from starforge.operators.profiling import count_per_column
from starforge.plans.feed.values import TEXT_COLUMNS, with_repaired_release
from starforge.plans.inputs import read_feed
from starforge.scratch import materialize
from starforge.sources.store import TableStore

RULES = ("no_title", "bad_number", "out_of_range", "bad_date")
_MAX_SCORE = 10


def check_rules(feed: DataFrame) -> DataFrame:
    """Add ``passed``, the comma-separated ``failed_rules`` and the parsed ``measures``.

    Missing measures and dates pass validation; they fail only if present and invalid.
    """
    measure_exprs = [
        coerce_numeric(name, data_type).alias(name)
        for name, data_type in MEASURE_TYPES.items()
    ]
    parsed = with_repaired_release(feed).withColumn(
        "measures", F.struct(*measure_exprs)
    )
    measures = {name: F.col("measures")[name] for name in MEASURES}
    violations = (
        clean("movie_name").isNull(),
        reduce(
            or_,
            [measures[name].isNull() & clean(name).isNotNull() for name in MEASURES],
        ),
        (F.least(*measures.values()) < 0) | (measures["score"] > _MAX_SCORE),
        F.isnull("full_date") & clean("release_date").isNotNull(),
    )
    failed_rules = join_true_condition_names(dict(zip(RULES, violations, strict=True)))
    checked = parsed.select(
        *feed.columns, "measures", failed_rules.alias("failed_rules")
    )
    return checked.withColumn("passed", F.col("failed_rules") == "")


def validate_and_publish_feed(feed: DataFrame, store: TableStore) -> DataFrame:
    """Publish ``accepted``, ``quarantine`` and ``rule_counts`` in a single commit.

    Accepted rows are cleaned and cast. Quarantined rows keep their raw values and list their failed
    rules. Returns the validation result for each row.
    """
    checked = materialize(check_rules(feed))
    accepted = clean_columns(checked.where("passed"), TEXT_COLUMNS).withColumns(
        {name: F.col("measures")[name] for name in MEASURES}
    )
    quarantine = checked.where(~F.col("passed")).select(*feed.columns, "failed_rules")
    violations = quarantine.withColumns(
        {rule: F.col("failed_rules").contains(rule) for rule in RULES}
    )
    store.commit(
        replace={
            "accepted": accepted.select(*feed.columns),
            "quarantine": quarantine,
            "rule_counts": count_per_column(violations, RULES, {"n": F.col}).toDF(
                "rule", "n_rows"
            ),
        }
    )
    return checked.select("row_id", "passed", "failed_rules")


def feed_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feed's valid rows and quarantine the rest with every rule they violate.

    The rules are ``no_title``, ``bad_number`` (a measure is present but unparseable),
    ``out_of_range`` (a negative measure or a score above 10) and ``bad_date`` (a release date is
    unparseable even after repair).
    """
    return validate_and_publish_feed(
        read_feed(spark, data_dir), TableStore(spark, output)
    )
