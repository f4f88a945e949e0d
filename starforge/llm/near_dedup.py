"""Near-duplicate detection using LSH on min-max hash signatures, verified by exact Jaccard.

Large duplicate groups are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated up front.
2. Each candidate is compared with its pivot, the most central document that it shares a bucket
   with. This resolves most of a near-duplicate group in linear time.
3. Templated texts collide in the same buckets without being duplicates. Counting each document's
   unique shingles prunes pairs that cannot match, also in linear time.
4. Remaining candidates that share a bucket are compared in tiles of bounded size. No bucket is
   capped, so the groups are the same as with an all-pairs comparison within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import join_results
from starforge.llm.minmax_hash import Banding, shingle_set, sketch
from starforge.llm.tiles import (
    find_component_roots,
    split_tile_sides,
    tile_columns,
    with_component_id,
)
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, scratch_scope

# Minimum shingle count per document when sizing blocks; longer documents use more capacity.
_TYPICAL_SHINGLE_COUNT = 1024
_COLUMN_BATCH_SIZE = 2048
# Number of originality units that make up the maximum set difference allowed for a match.
_ALLOWANCE = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    n_words: int = 5,
    miss_rate: float = 1e-5,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents match if their sets
    of ``n_words``-word shingles have a Jaccard similarity of at least ``min_percent``; LSH banding
    misses a pair exactly at the threshold with probability ``miss_rate``. Each connected component
    is identified by its lowest id, and that document is kept.

    A text shorter than ``n_words`` is a single shingle. Null or blank texts never match. Duplicate
    rows get the same result, and an id with several texts can match through any of them. A row with
    a null id never matches, has a null component and is kept. Other columns are ignored. Texts are
    never truncated, and empty input returns an empty result.
    """
    if not 10 <= min_percent <= 100:
        raise ValueError("min_percent must lie between 10 and 100.")
    banding = Banding.for_similarity(min_percent / 100, miss_rate)
    texts = docs.select("doc_id", "text")
    with scratch_scope(docs.sparkSession) as keep:
        sketched = texts.select(
            "doc_id", sketch("text", n_words, banding).alias("sketch")
        )
        sketches = materialize(sketched.select("doc_id", "sketch.*"))
        is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        min_doc_id = F.min("doc_id").alias("doc_id")

        distinct_sets = (
            sketches.where(is_eligible)
            .groupBy("fingerprint", "buckets")
            .agg(min_doc_id)
        )
        candidates = materialize(_candidates(distinct_sets))
        with_text = null_safe_join(
            texts, _select_pivots(candidates), ["doc_id"], "inner"
        ).distinct()
        sets = materialize(
            with_text.select(
                "doc_id", "pivot", shingle_set("text", n_words).alias("shingles")
            )
        )
        pivot_results = materialize(_compare_to_pivots(sets, min_percent))
        hot_bucket_docs = candidates.where(F.col("largest_bucket") > block_size).select(
            "doc_id"
        )
        hot_bucket_docs = materialize(
            hot_bucket_docs.join(
                pivot_results.where(~F.col("follows")), "doc_id", "left_semi"
            )
        )
        uniqueness = _score_uniqueness(
            sets.join(hot_bucket_docs, "doc_id", "left_semi"), min_percent
        )
        tiles = _assign_candidate_tiles(
            candidates, pivot_results.join(uniqueness, "doc_id", "left"), block_size
        )
        edges = pivot_results.where("follows").select("doc_id", "pivot")
        edges = edges.union(_links_in_tiles(tiles, sets, min_percent))

        representatives = (
            sketches.where(is_eligible).groupBy("fingerprint").agg(min_doc_id)
        )
        components = with_component_id(representatives, "doc_id", edges).drop("doc_id")
        component = F.when(is_eligible, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        grouped = null_safe_join(sketches, components, ["fingerprint"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return keep(grouped)


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, n_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, min_percent, n_words).where(
        F.isnotnull("doc_id")
    )
    id_status = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(id_status.where(~F.col("kept") | (F.col("n_rows") > 1)))
    unique_docs = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").select(
        docs["*"]
    )

    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    joined, status_col = join_results(docs, repeated_ids, {"doc_id": F.col("doc_id")})
    repeated_docs = joined.where(F.isnotnull(status_col)).drop(status_col)
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _candidates(sketches: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with those ``buckets`` and their ``centrality``.

    Centrality is the sum of the shared bucket sizes, because a group's source text falls in its
    largest buckets. ``largest_bucket`` is the maximum of these sizes.
    """
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where(F.col("count") > 1)
    return (
        null_safe_join(members, shared_buckets, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
            F.max("count").alias("largest_bucket"),
        )
    )


def _select_pivots(candidates: DataFrame) -> DataFrame:
    members = candidates.select(
        "doc_id", "centrality", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("leader")
    )
    with_leader = null_safe_join(members, leaders, ["bucket"], "inner")
    return with_leader.groupBy("doc_id").agg(F.max("leader").doc_id.alias("pivot"))


def _compare_to_pivots(sets: DataFrame, min_percent: int) -> DataFrame:
    """Compare each candidate with its pivot and set ``follows`` to whether they match."""
    pivots = sets.select("doc_id", "shingles").toDF("pivot", "of_pivot")
    intersection_size = F.size(F.array_intersect("shingles", "of_pivot")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("of_pivot")
    return null_safe_join(sets, pivots, ["pivot"], "inner").select(
        "doc_id",
        "pivot",
        F.size("shingles").alias("n_shingles"),
        _meets_jaccard_threshold(intersection_size, size_sum, min_percent).alias(
            "follows"
        ),
    )


def _score_uniqueness(sets: DataFrame, min_percent: int) -> DataFrame:
    """Score each document by its shingles that appear nowhere else in ``sets``.

    Matching sets differ by at most ``(100 - min_percent) / min_percent`` of their intersection.
    This allowance is split into ``_ALLOWANCE`` units, and ``originality`` is the number of units
    that a document's unique shingles exceed. Pairs whose scores sum to the allowance cannot match.
    """
    keyed = sets.withColumn("set_id", F.xxhash64("doc_id", "shingles"))
    shingle_counts = (
        keyed.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("set_id").alias("set_id"))
    )
    unique_counts = (
        shingle_counts.where(F.col("n_holders") == 1).groupBy("set_id").count()
    )
    n_unique = F.zeroifnull("count")
    allowed_diff = (100 - min_percent) * (F.col("size") - n_unique)
    scaled_diff = _ALLOWANCE * min_percent * n_unique
    score = sum(
        (scaled_diff > units * allowed_diff).cast("int")
        for units in range(1, _ALLOWANCE + 1)
    )
    sizes = keyed.select("doc_id", "set_id", F.size("shingles").alias("size"))
    by_document = sizes.join(unique_counts, "set_id", "left").groupBy("doc_id")
    return materialize(by_document.agg(F.min(score).alias("originality")))


def _assign_candidate_tiles(
    candidates: DataFrame, pivot_results: DataFrame, block_size: int
) -> DataFrame:
    """Assign each candidate to one tile per block that may contain an unverified match.

    Candidates that match a pivot form one group (``party``); those that do not form one group per
    originality score. The former are already connected, so are only compared with other groups.
    """
    group_key = F.struct("pivot", "follows", "originality")
    doc_groups = pivot_results.select("doc_id", "n_shingles", group_key.alias("party"))
    weighted_size = (
        F.sum(F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT)))
        / _TYPICAL_SHINGLE_COUNT
    )
    block_counts = doc_groups.groupBy("party").agg(
        F.ceil(weighted_size / block_size).alias("n_blocks")
    )
    joined = null_safe_join(doc_groups, block_counts, ["party"], "inner").join(
        candidates, "doc_id"
    )
    members = materialize(joined.select("doc_id", "party", "n_blocks", "buckets"))
    members = members.withColumn("bucket", F.explode("buckets")).drop("buckets")

    bucket_groups = members.groupBy("bucket", "party", "n_blocks").count()
    bucket_groups = bucket_groups.toDF(
        "bucket", "other_party", "other_blocks", "n_present"
    )
    compare_within_group = ~F.col("party.follows") & (F.col("n_present") > 1)
    originality_sum = F.col("party.originality") + F.col("other_party.originality")
    comparisons = (
        null_safe_join(members, bucket_groups, ["bucket"], "inner")
        .where((F.col("party") != F.col("other_party")) | compare_within_group)
        .where(F.zeroifnull(originality_sum) < _ALLOWANCE)
        .drop("bucket", "n_present")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    )
    doc_block = F.struct(
        "party", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block")
    )
    other_block = F.struct(F.col("other_party").alias("party"), "block")
    return comparisons.withColumns(tile_columns(doc_block, other_block)).select(
        "doc_id", "tile", "side"
    )


def _links_in_tiles(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        left, right = split_tile_sides(tile)
        shingles = tile["shingles"].combine_chunks()
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for incidence in _iter_incidence_chunks(shingles):
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        is_match = _meets_jaccard_threshold(
            intersection_sizes, sizes[left, None] + sizes[right], min_percent
        )
        roots = tile["doc_id"].take(
            find_component_roots(len(tile), left, right, is_match)
        )
        return pa.table({"doc_id": tile["doc_id"], "root": roots}).filter(
            pc.not_equal(tile["doc_id"], roots)
        )

    schema = sets.select("doc_id", F.col("doc_id").alias("root")).schema
    return (
        tiles.join(sets.drop("pivot"), "doc_id")
        .groupBy("tile")
        .applyInArrow(find_edges, schema)
    )


def _iter_incidence_chunks(sets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-element incidence matrix, for elements in multiple sets."""
    elements = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(elements) > 1
    shared_mask = is_shared[elements]
    rows = pc.list_parent_indices(sets).to_numpy()[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[shared_mask]]
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_chunk = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        yield incidence


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    min_percent: int,
) -> Column | np.ndarray:
    return (100 + min_percent) * intersection_size >= min_percent * size_sum
