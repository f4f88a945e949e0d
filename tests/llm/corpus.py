"""Helpers for building small synthetic corpora and querying corpus tables with DuckDB."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from starforge.definitions import sql_definition

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()


def prose(seed, n_words=60):
    """Generate one line of synthetic sentences. Different seeds share no long word n-grams."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def make_junk_text(seed):
    """Generate low-quality text that is all caps, symbol-heavy or repetitive."""
    words = prose(seed, 40 + seed % 50).split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:2] * len(words)),
    ]
    return variants[seed % len(variants)]


def make_documents(spark, texts):
    """Create a documents DataFrame from strings or ``(doc_id, text)`` tuples."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return make_dataframe(spark, schema, pairs)


def make_pages(spark, pages):
    """Create a pages DataFrame with sequential IDs from ``(url, html)`` tuples."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return make_dataframe(spark, schema, [(i, *page) for i, page in enumerate(pages)])


def make_dataframe(spark, schema, rows):
    """Create a DataFrame with three partitions."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_extra_columns(df, *names):
    """Add columns that may collide with an operator's internal ones, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in ("_result", "a.b", *names)})


def assert_extra_columns_preserved(result, *names):
    """Assert that the columns added by :func:`with_extra_columns` are unchanged."""
    table = result.toArrow()
    for name in ("_result", "a.b", *names):
        assert set(table[name].to_pylist()) == {name}


def run_reference_sql(data_dir, name):
    """Run a reference query in DuckDB over the documents and benchmark tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql_definition(name)))
