"""Test helpers for building input tables and comparing results."""

import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starforge.definitions import expand_macros
from starforge.movies import CLEANED_LINES, FEED, MOVIE_STAR, RAW_LINES
from starforge.sources.store import TableStore

TABLES = [RAW_LINES, CLEANED_LINES, FEED, *MOVIE_STAR.tables]

# Join keys from facts and records to the dimensions that grow with data volume.
GROWING_LINKS = {
    *("company_id", "director_id", "writer_id", "star_id", "date_id"),
    *("company_name", "director", "writer", "star", "release_label"),
}


def write_table(path, table, rows):
    """Write rows to Parquet. Accepts full tuples or dicts, where missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(data_dir, **rows):
    """Write all input tables to a directory. Unspecified tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table in TABLES:
        write_table(
            Path(data_dir, f"{table.name}.parquet"), table, rows.get(table.name, [])
        )
    return str(data_dir)


def write_files(data_dir, **texts):
    """Write each string or list of lines to ``<name>.csv``."""
    data_dir.mkdir(exist_ok=True)
    for name, text in texts.items():
        content = text if isinstance(text, str) else "\n".join(text) + "\n"
        (data_dir / f"{name}.csv").write_bytes(content.encode())
    return str(data_dir)


def build_line_rows(*files):
    """Build ``(line_id, file_id, line_no, line)`` rows from one list of lines per file."""
    numbered_lines = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines, 1)]


def build_feed_records(*records, first_row=1):
    """Add a sequential ``row_id`` and a default ``received_at`` to feed records."""
    defaults = {"received_at": datetime(2025, 3, 1)}
    return [
        {"row_id": row_id, **defaults, **record}
        for row_id, record in enumerate(records, first_row)
    ]


def build_fact_rows(*facts):
    """Add a sequential ``movie_id`` to fact rows, starting at 1."""
    return [{"movie_id": movie_id, **fact} for movie_id, fact in enumerate(facts, 1)]


def sql(data_dir, statement):
    """Run a statement in DuckDB over the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(expand_macros(statement)))


def rows(result):
    """Collect a DataFrame or Arrow table as a deterministically sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_column_indices = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def collect_star_rows(star):
    """Collect every table in a star schema, casting scores to strings so NaNs compare equal."""
    tables = {table.name: star[table] for table in star.spec.tables}
    tables["fact_movies"] = star.facts.withColumn(
        "score", star.facts.score.cast("string")
    )
    return {name: rows(table) for name, table in tables.items()}


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows, allowing for floating-point rounding."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def evaluate(spark, column_fn, values):
    """Apply a column function to string values and return the results in input order."""
    table = pa.table({"n": range(len(values)), "value": pa.array(values, pa.string())})
    df = spark.createDataFrame(table)
    return [result for _, result in rows(df.select("n", column_fn(df.value)))]


def snapshot_files(data_dir):
    """Return the contents of every file under a directory, to check later that none changed."""
    return {
        path: path.read_bytes() for path in Path(data_dir).rglob("*") if path.is_file()
    }


@contextmanager
def failing_writes(table):
    """Inject a task failure into writes to a table and assert that the block raises it."""
    original_commit = TableStore.commit

    def failing_commit(store, **changes):
        for mode in ("append", "replace"):
            if table in (dfs_by_table := changes.get(mode) or {}):
                failing_predicate = F.raise_error(F.lit("made-up failure")).isNull()
                changes[mode] = {
                    **dfs_by_table,
                    table: dfs_by_table[table].where(failing_predicate),
                }
        original_commit(store, **changes)

    with patch.object(TableStore, "commit", failing_commit):
        with pytest.raises(Exception, match="made-up failure"):
            yield


@contextmanager
def recording_writes(describe):
    """Yield a list that records ``describe(df)`` for each write, including scratch writes."""
    descriptions = []

    def wrap_write(write):
        def record_and_write(writer, *args, **kwargs):
            write(writer, *args, **kwargs)
            descriptions.append(describe(writer._df))

        return record_and_write

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "save")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield descriptions


def shuffles(frame):
    """Return the first partition key and input columns of each hash shuffle in the query plan."""
    plan = frame._sc._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    exchange_pattern = (
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((?:coalesce\()?(\w+)"
    )
    return [
        (key, re.findall(r"(\w+)#", columns))
        for columns, key in re.findall(exchange_pattern, plan)
    ]


def run_with_large_table_plan(spark, job, data_dir):
    """Run a job with its large-table plan; return the result and shuffle keys of full fact rows."""
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("starforge.operators.joins._MIN_ROWS_TO_JOIN_APART", 0),
        recording_writes(shuffles) as write_shuffles,
    ):
        result_df = job(spark, data_dir)
        shuffle_keys = [
            key
            for key, columns in sum(write_shuffles, shuffles(result_df))
            if "gross" in columns
        ]
        return result_df.toArrow(), shuffle_keys


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
