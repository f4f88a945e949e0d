"""Jobs that run each corpus operator over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_leaks
from starforge.llm.embedding_dedup import VectorSearchParams, find_embedding_groups
from starforge.llm.frames import read_corpus_table
from starforge.llm.html_extraction import extract_main_text
from starforge.llm.language_id import identify_languages
from starforge.llm.language_model import fit_language_model
from starforge.llm.line_dedup import remove_repeated_runs
from starforge.llm.mixing import mix_to_targets, with_tokens_and_topic
from starforge.llm.near_dedup import find_near_duplicate_groups
from starforge.llm.quality import fit_quality_model, score_quality
from starforge.llm.secret_scan import (
    BASE_KINDS,
    LEARNED_KIND,
    fit_secret_model,
    scan_secrets,
)
from starforge.llm.starter_findings import generate_synthetic_findings
from starforge.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags that balance sources, languages and topics."""
    mixed = mix_to_targets(
        with_tokens_and_topic(read_corpus_table(spark, data_dir, "documents"))
    )
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated line runs, keeping the first occurrence, and list the removed runs."""
    return remove_repeated_runs(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to the terms in its URL."""
    verdicts = filter_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("strict_terms", ",").alias("strict_terms"),
        F.array_join("soft_terms", ",").alias("soft_terms"),
        "soft_weight",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and test items that each document shares with the benchmark."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_groups(vectors, VectorSearchParams(min_cosine=0.93))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at five-word shingle Jaccard similarity >= 85%."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), min_percent=85
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base-kind findings.

    A base span covers the full pattern match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def to_sortable_struct(finding: Column) -> Column:
        rank = F.array_position(F.lit([*BASE_KINDS, LEARNED_KIND]), finding.kind)
        label = F.concat_ws(":", finding.kind, finding.match_start, finding.end)
        return F.struct(finding.match_start, rank, finding.end, label.alias("label"))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_struct))["label"], ","
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs))
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_findings(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page with a text model trained on the documents."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)
