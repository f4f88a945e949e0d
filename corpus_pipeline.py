"""From raw documents to a training mixture: filter, deduplicate, decontaminate and sample.

Each stage takes a session, the previous stage's output, and the data directory, which also contains
``labels`` and ``benchmark``. It preserves the input columns and keeps ``n_chars`` in sync with the
text; the last stage also adds columns. Extra columns pass through unchanged unless their names
collide with the last stage's output columns, which overwrite them. Texts are never truncated, ties
are broken by the lowest id, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import remove_leaks
from starforge.llm.frames import read_corpus_table
from starforge.llm.line_dedup import remove_repeated_runs
from starforge.llm.mixing import mix_to_targets, with_tokens_and_topic
from starforge.llm.near_dedup import drop_near_duplicates
from starforge.llm.quality import fit_quality_model, score_quality
from starforge.llm.queries import is_held_out
from starforge.scratch import materialize, scratch_scope
from starforge.session import build_session

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_columns(stage: Stage) -> Stage:
    """Alias pass-through columns to avoid name collisions, and drop any columns the stage adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        stage_cols = ("doc_id", "text", "n_chars")
        aliases = [
            c if c in stage_cols else f"_carried_{i}"
            for i, c in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``, also dropping null or blank texts."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    model = fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    )
    return score_quality(docs, model).where(F.col("predicted") == 1)


@_preserve_columns
def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Null or empty texts and rows with a null id pass through; duplicate rows get the same result.
    """
    deduped = remove_repeated_runs(docs).withColumn(
        "changed", F.col("n_deleted_lines") > 0
    )
    return _update_char_count(
        deduped.where(~F.col("changed") | F.col("text").rlike(r"\S"))
    )


@_preserve_columns
def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Null or blank texts and rows with a null id never count as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


@_preserve_columns
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that are more than 20% contaminated.

    Null or empty texts pass through; duplicate rows get the same result.
    """
    cleaned = remove_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _update_char_count(cleaned.withColumn("changed", F.col("n_hit") > 0))


def sample_balanced_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture, adding ``n_tokens``, ``topic`` and ``probability``.

    Texts without words are never sampled; a null source or language forms its own group.
    """
    return mix_to_targets(with_tokens_and_topic(docs)).where("sampled").drop("sampled")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", sample_balanced_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = [stage for _, stage in STAGES]
    with scratch_scope(spark) as keep_result:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sampled documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.when(F.col("changed"), F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars)


if __name__ == "__main__":
    main()
