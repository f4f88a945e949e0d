"""Entity resolution for dimension members: spelling variants, typos and truncated names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import drop_ends, fold_name
from starforge.movies import (
    DIM_COMPANY,
    DIM_PERSON,
    FACT_MOVIES,
    MOVIE_STAR,
    NAME_DIMENSIONS,
)
from starforge.operators.dimensions import count_member_references
from starforge.operators.joins import null_safe_join, remap_keys, with_reference_count
from starforge.operators.similarity import find_pairs_within_one_edit
from starforge.operators.star import Star
from starforge.plans.inputs import open_star, open_warehouse, read_known_members
from starforge.scratch import materialize, scratch_scope


def find_name_variants(star: Star) -> DataFrame:
    """Return members that share a normalized name, each with its group's ``survivor_id``.

    The survivor is the variant with the most fact references. Ties go to the lowest key.
    """
    with scratch_scope(star.facts.sparkSession) as keep:
        members = count_member_references(star, NAME_DIMENSIONS)
        members = materialize(members.withColumn("folded", fold_name("member_name")))
        priority = F.struct("n_references", F.bitwise_not("member_id"))
        groups = (
            members.groupBy("table_name", "folded")
            .agg(
                F.max_by("member_id", priority).alias("survivor_id"),
                F.count("*").alias("n"),
            )
            .where(F.col("n") > 1)
        )
        return keep(
            null_safe_join(members, groups, ["table_name", "folded"], "inner").drop(
                "folded", "n"
            )
        )


def merge_name_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge members that differ only in case, spacing or accents, and return the merged groups.

    The five name dimensions and the remapped facts are published together. The merged names are
    stored as aliases, which later loads can optionally apply.
    """
    warehouse = open_warehouse(
        spark, data_dir, output, needed=[*NAME_DIMENSIONS, FACT_MOVIES]
    )
    star = warehouse.star
    variants = find_name_variants(star)
    duplicates = variants.where(F.col("member_id") != F.col("survivor_id"))
    facts, dimensions = star.facts, {}
    for dimension in reversed(NAME_DIMENSIONS):
        key_mapping = duplicates.where(F.col("table_name") == dimension.name).select(
            F.col("member_id").alias(dimension.key), "survivor_id"
        )
        facts = remap_keys(
            facts, [link.key for link in MOVIE_STAR.links_to(dimension)], key_mapping
        )
        dimensions[dimension] = star[dimension].join(
            key_mapping, dimension.key, "left_anti"
        )
    survivors = variants.where(F.col("member_id") == F.col("survivor_id"))
    aliases = duplicates.select(
        "table_name", "survivor_id", F.col("member_name").alias("alias")
    ).join(survivors, ["table_name", "survivor_id"])
    warehouse.revise({**dimensions, FACT_MOVIES: facts}, aliases=aliases)
    return variants


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of people whose names are within an edit distance of 1, ignoring case.

    An edit is a single-character insertion, deletion or substitution. The pairs are merge
    candidates; no data is modified.
    """
    people = read_known_members(open_star(spark, data_dir), DIM_PERSON)
    return find_pairs_within_one_edit(
        people, "person_id", F.lower("person_name")
    ).select(
        "low.person_id",
        F.col("high.person_id").alias("other_id"),
        "low.person_name",
        F.col("high.person_name").alias("other_name"),
        "distance",
    )


def truncated_company_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match company names truncated by cleaning (``Kite, Inc.`` to ``Kit``) to their full names.

    If several full names have the same truncated form, ``full_id`` and ``full_name`` are null.
    """
    star = open_star(spark, data_dir)
    companies = star[DIM_COMPANY]
    truncated_name = F.trim(
        drop_ends(F.substring_index("company_name", ",", 1), last=1)
    )
    is_unambiguous = F.count("*") == 1
    candidates = (
        companies.where(F.col("company_name").contains(",") & (truncated_name != ""))
        .groupBy(truncated_name.alias("cut_form"))
        .agg(
            F.count("*").cast("int").alias("n_candidates"),
            F.when(is_unambiguous, F.min("company_id")).alias("full_id"),
            F.when(is_unambiguous, F.min("company_name")).alias("full_name"),
        )
    )
    matches = companies.join(
        candidates, F.col("company_name") == F.col("cut_form")
    ).drop("cut_form")
    return with_reference_count(matches, star.facts, ["company_id"], "n_facts")
