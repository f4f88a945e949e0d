"""Tests that each pipeline stage removes its injected defects and leaves other data unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from starforge.scratch import materialize
from tests.llm.corpus import make_documents, make_junk_text, prose
from tests.support import rows

ITEM, PASSAGE = prose(900, 24), prose(901)
ORIGINAL, HOST = prose(902, 200), prose(903, 200)
CLEAN_DOCS = [(doc_id, prose(doc_id, 30 + doc_id)) for doc_id in range(100, 300, 2)]
JUNK_DOCS = [(doc_id, make_junk_text(doc_id)) for doc_id in range(101, 300, 2)]
INJECTED_DOCS = [
    (1, f"{prose(1)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{prose(2)}"),
    (3, ORIGINAL),
    (4, ORIGINAL),
    (5, f"{ORIGINAL} Again."),
    (6, f"{HOST} {ITEM} More."),
    (7, f"{ITEM} {prose(7, 24)}"),
]
EDGE_CASE_DOCS = [
    (None, prose(8)),
    (10, None),
    (11, ""),
    (12, prose(12)),
    (12, prose(12)),
]
EDGE_CASE_DOCS.append((13, prose(13, 40_000)))


def make_documents_with_metadata(spark, input_rows):
    category_col = F.when(F.col("doc_id") % 5 > 0, (F.col("doc_id") % 3).cast("string"))
    metadata_columns = {
        "lang": category_col,
        "source": category_col,
        "n_chars": F.length("text").cast("long"),
    }
    return make_documents(spark, input_rows).withColumns(metadata_columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = range(100, 300)
    tables = {
        "documents": make_documents_with_metadata(
            spark, CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS
        ).toArrow(),
        "labels": pa.table(
            {"doc_id": labelled_ids, "quality": [1 - n % 2 for n in labelled_ids]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, folder):
    expected_changes = {
        "quality": dict.fromkeys(dict(JUNK_DOCS)),
        "line_dedup": {2: prose(2), 4: None},
        "near_dedup": {5: None},
        "decontamination": {6: f"{HOST} More.", 7: None},
    }
    docs_df, texts = spark.read.parquet(f"{folder}/documents.parquet"), dict(
        CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS
    )
    for name, stage in STAGES[:-1]:
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in sorted(texts.items())]
        assert rows(docs_df["doc_id", "text", "n_chars"]) == expected, name

    sample = rows(STAGES[-1][1](spark, docs_df, folder))
    assert 0.4 * len(texts) < len(sample) < 0.8 * len(texts)
    assert all(texts[doc_id] == text for doc_id, text, *_ in sample)
    assert [row[0] for row in rows(run(spark, folder))] == [row[0] for row in sample]


def test_line_dedup_removes_frequent_short_line(spark, folder):
    # The copyright notice and surrounding text are synthetic test data.
    input_rows = [(n, f"Text {n}\nAll rights reserved.") for n in range(200)]
    docs_df = make_documents_with_metadata(
        spark, [*input_rows, (200, "All rights reserved.")]
    )
    result_df = dict(STAGES)["line_dedup"](spark, docs_df, folder)
    expected = [input_rows[0], *[(n, f"Text {n}") for n in range(1, 200)]]
    assert rows(result_df["doc_id", "text", "n_chars"]) == [
        (n, text, len(text)) for n, text in expected
    ]


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_table(spark, folder, name):
    assert (
        rows(dict(STAGES)[name](spark, make_documents_with_metadata(spark, []), folder))
        == []
    )
