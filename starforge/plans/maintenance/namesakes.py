"""Disambiguation of people who were loaded as one dimension member because they share a name.

A member is split at a long career gap if no collaborator appears both before and after it, and a
single career is implausible: either the gap is unlikely given how often the person works
(especially if their genres also changed), or their credits span too many years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.movies import DATE, DIM_DATE, DIM_PERSON, FACT_MOVIES, ROLES
from starforge.operators.joins import null_safe_join
from starforge.operators.ordering import with_row_numbers
from starforge.operators.star import Star
from starforge.plans.inputs import (
    open_warehouse,
    read_known_members,
    unpivot_role_credits,
)
from starforge.scratch import materialize, scratch_scope

_CAREER_GAP_KEY = ["person_id", "resumed"]


@dataclass(frozen=True)
class SplitThresholds:
    """Thresholds for a split. ``max_chance*`` limit the gap's probability in a steady career."""

    min_pause_years: int = 10
    min_movies_each_side: int = 2
    max_chance: float = 0.05
    max_chance_if_genres_change: float = 0.2
    max_genre_overlap: float = 0.5
    max_career_years: int = 30


def split_namesakes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: SplitThresholds | None = None,
) -> DataFrame:
    """Split members that combine several people's careers, and return their credits.

    ``career`` is numbered chronologically from 1. The first career and any undated credits keep the
    original member. Each later career gets a new member, keyed by ``career_person_id`` and named
    like ``Al (from 2004)``. The person dimension and the remapped facts are published together.
    """
    warehouse = open_warehouse(
        spark, data_dir, output, needed=[DIM_PERSON, DIM_DATE, FACT_MOVIES]
    )
    star = warehouse.star
    rules = rules or SplitThresholds()
    with scratch_scope(spark) as keep:
        crew = F.array_distinct(F.array(*[role.key for role in ROLES]))
        facts = star.join(star.facts, [DATE], "left").withColumn("crew", crew)
        gaps = materialize(_find_career_gaps(star, facts, rules))
        role_credits = materialize(
            unpivot_role_credits(
                facts, ROLES, "movie_id", "release_year", "genre_id", "crew"
            ).join(gaps, "person_id", "left_semi")
        )
        split_points = _find_career_breaks(star, gaps, role_credits, rules)
        last_key = warehouse.last_taken_key(DIM_PERSON)
        careers = with_row_numbers(
            split_points, "career_person_id", _CAREER_GAP_KEY, start=last_key + 1
        )
        assigned_credits = keep(_assign_careers(role_credits, careers))

        new_name = F.format_string("%s (from %d)", "person_name", "resumed")
        people = star[DIM_PERSON].union(careers.select("career_person_id", new_name))
        remapped_facts = _reassign_credits(
            star.facts, assigned_credits.where(F.col("career") > 1)
        )
        warehouse.revise(
            {DIM_PERSON: people, FACT_MOVIES: remapped_facts},
            last_keys={DIM_PERSON: last_key + careers.count()},
        )
    return assigned_credits


def _find_career_gaps(
    star: Star, facts: DataFrame, rules: SplitThresholds
) -> DataFrame:
    """Return each long career gap with the year in which the person ``resumed`` work.

    ``chance`` is an upper bound on the probability of a gap this long if the person's active years
    were uniformly distributed over their ``span``.
    """
    person_window = Window.partitionBy("person_id")
    running_window = person_window.orderBy("resumed")
    n_before = F.sum("n").over(running_window) - F.col("n")
    n_gaps = F.count("*").over(person_window) - 1
    return (
        facts.where(F.isnotnull("release_year"))
        .select(
            F.explode("crew").alias("person_id"), F.col("release_year").alias("resumed")
        )
        .groupBy(*_CAREER_GAP_KEY)
        .agg(F.count("*").alias("n"))
        .join(read_known_members(star, DIM_PERSON), "person_id")
        .withColumn("pause", F.col("resumed") - F.lag("resumed").over(running_window))
        .withColumn(
            "span",
            F.max("resumed").over(person_window) - F.min("resumed").over(person_window),
        )
        .withColumn(
            "chance", n_gaps * F.pow(1 - F.try_divide("pause", "span"), n_gaps - 1)
        )
        .withColumn(
            "n_lesser_side",
            F.least(n_before, F.sum("n").over(person_window) - n_before),
        )
        .where(F.col("pause") >= rules.min_pause_years)
        .where(F.col("n_lesser_side") >= rules.min_movies_each_side)
        .select(*_CAREER_GAP_KEY, "person_name", "chance", "span")
    )


def _find_career_breaks(
    star: Star, gaps: DataFrame, role_credits: DataFrame, rules: SplitThresholds
) -> DataFrame:
    """Return gaps that no collaborator spans and for which a single career is implausible."""
    gap_credits = null_safe_join(role_credits, gaps, ["person_id"], "inner").withColumn(
        "is_after", F.col("release_year") >= F.col("resumed")
    )
    period_counts = [
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    ]
    people = read_known_members(star, DIM_PERSON).select(
        F.col("person_id").alias("partner_id")
    )
    gaps_with_shared_partner = (
        gap_credits.withColumn("partner_id", F.explode("crew"))
        .where(F.col("partner_id") != F.col("person_id"))
        .groupBy(*_CAREER_GAP_KEY, "partner_id")
        .agg(*period_counts)
        .where(F.least("before", "after") > 0)
        .join(people, "partner_id")
        .select(*_CAREER_GAP_KEY)
        .distinct()
    )

    def genre_share(period: str) -> Column:
        return F.col(period) / F.greatest(
            F.sum(period).over(Window.partitionBy(*_CAREER_GAP_KEY)), F.lit(1)
        )

    genre_overlaps = (
        gap_credits.where(F.isnotnull("genre_id"))
        .groupBy(*_CAREER_GAP_KEY, "genre_id")
        .agg(*period_counts)
        .withColumn("common", F.least(genre_share("before"), genre_share("after")))
        .groupBy(*_CAREER_GAP_KEY)
        .agg(
            F.when(F.least(F.sum("before"), F.sum("after")) > 0, F.sum("common")).alias(
                "overlap"
            )
        )
    )
    genres_changed = F.col("overlap") <= rules.max_genre_overlap
    threshold = F.when(genres_changed, rules.max_chance_if_genres_change).otherwise(
        rules.max_chance
    )
    return (
        gaps.join(gaps_with_shared_partner, _CAREER_GAP_KEY, "left_anti")
        .join(genre_overlaps, _CAREER_GAP_KEY, "left")
        .where(
            (F.col("chance") <= threshold) | (F.col("span") > rules.max_career_years)
        )
        .select(*_CAREER_GAP_KEY, "person_name")
    )


def _assign_careers(role_credits: DataFrame, careers: DataFrame) -> DataFrame:
    # Only a few long gaps fit in a person's year range, so the collected lists stay small.
    later_careers = careers.groupBy("person_id", "person_name").agg(
        F.collect_list(F.struct("resumed", "career_person_id")).alias("later")
    )
    started_careers = F.filter(
        "later", lambda career: career.resumed <= F.col("release_year")
    )
    return null_safe_join(role_credits, later_careers, ["person_id"], "inner").select(
        "movie_id",
        "role",
        "person_id",
        "person_name",
        "release_year",
        (F.array_size(started_careers) + 1).alias("career"),
        F.coalesce(F.array_max(started_careers).career_person_id, "person_id").alias(
            "career_person_id"
        ),
    )


def _reassign_credits(facts: DataFrame, reassignments: DataFrame) -> DataFrame:
    roles = [role.name for role in ROLES]
    new_person_ids = (
        reassignments.groupBy("movie_id").pivot("role", roles).max("career_person_id")
    )
    key_updates = {role.key: F.coalesce(role.name, role.key) for role in ROLES}
    return facts.join(new_person_ids, "movie_id", "left").withColumns(key_updates)
