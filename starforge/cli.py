"""Clean movie files, load them into a star-schema warehouse and report on it."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import JOBS, JOBS_BY_TOPIC
from starforge.movies import FLAT_MOVIES, MOVIE_STAR
from starforge.operators.star import Star
from starforge.plans.ingest.cleaned_files import csv_lines
from starforge.plans.ingest.headerless import load_headerless_files
from starforge.plans.ingest.raw_cleaning import (
    CLEANED_TABLE,
    RejectedLinesError,
    clean_raw_files,
)
from starforge.plans.ingest.raw_quoted import ingest_quoted_files
from starforge.plans.inputs import open_star
from starforge.plans.loading.chain import run_top_grossing_pipeline
from starforge.plans.loading.database import append_lines_to_database
from starforge.plans.loading.flat import load_flat_files
from starforge.plans.loading.star import load_star_files, merge_lines
from starforge.plans.maintenance.checks import IntegrityError, check_star
from starforge.plans.reports.exports import attached_star, export_flat, export_star
from starforge.plans.reports.questions import run_query
from starforge.plans.reports.top_grossing import top_grossing
from starforge.session import build_session
from starforge.sources.database import Database, ExportError
from starforge.sources.store import LoadId, TableStore
from starforge.sources.tables import read_table
from starforge.streaming.loading import start_raw_file_ingest
from starforge.streaming.runner import read_path_stream
from starforge.warehouse import Warehouse

# Credentials come from the environment, which keeps them out of shell histories and process lists.
_CREDENTIAL_ENV_VARS = {
    "user": "STARFORGE_DB_USER",
    "password": "STARFORGE_DB_PASSWORD",
}

_ARGUMENTS = {
    "raw": {"help": "folder of raw semicolon files"},
    "csv": {"help": "folder of CSV files"},
    "warehouse": {"help": "location of the warehouse"},
    "output": {"help": "location for the written tables"},
    "source": {"help": "a warehouse, a folder of Parquet tables, or a JDBC URL"},
    "data": {"help": "a warehouse or a folder of Parquet tables"},
    "url": {"help": "JDBC URL of the database"},
    "statement": {"help": "Spark SQL over the warehouse's table names"},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the jobs command lists",
    },
    "--output": {"help": "location at which to keep the tables that it writes"},
    "--name": {"help": "name of this delivery; a name is loaded only once"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any line that cannot be repaired",
    },
    "--flat": {"action": "store_true", "help": "load the flat table too"},
    "--rejoin-dates": {
        "action": "store_true",
        "help": "mend the dates that cleaning cut in two",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "--aliases": {
        "action": "store_true",
        "help": "replace the names that were merged away",
    },
    "--constraints": {
        "action": "store_true",
        "help": "declare unique names and foreign keys",
    },
    "--flat-only": {
        "action": "store_true",
        "help": "copy the flat table instead of the star",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--new-only": {
        "action": "store_true",
        "help": "leave movies that are stored as they are",
    },
    "--schema": {"default": "public", "help": "schema of the tables in a database"},
    "--rows": {"type": int, "default": 40, "help": "number of result rows to print"},
    "--save": {"help": "write the whole result as Parquet to this new folder instead"},
    "-k": {"type": int, "default": 10, "help": "number of movies"},
}
_OUTPUT_OPTIONS = ("--rows", "--save")
_READ_OPTIONS = ("--rejoin-dates", "--multi-line")

_EXPECTED_ERRORS = (
    AnalysisException,
    ExportError,
    IntegrityError,
    OSError,
    RejectedLinesError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a message and a non-zero status on invalid data or paths."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    try:
        result = arguments.command(arguments)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(str(error)) from error
    if result is not None and arguments.save:
        result.write.parquet(arguments.save)
    elif result is not None:
        result.show(arguments.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, handler: Callable[[Namespace], DataFrame | None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add("run", _run, "raw", "warehouse", "--name", "--flat", *_OUTPUT_OPTIONS)
    add("clean", _clean, "raw", "output", "--strict")
    add("watch", _watch, "raw", "output", "--every")
    add("ingest", _ingest, "raw", "output", *_OUTPUT_OPTIONS)
    add("load", _load, "csv", "warehouse", "--name", "--aliases", *_READ_OPTIONS)
    add("merge", _merge, "csv", "warehouse", "--new-only", "--aliases", *_READ_OPTIONS)
    add("load-flat", _load_flat, "csv", "warehouse", "--multi-line", *_OUTPUT_OPTIONS)
    add(
        "load-database",
        _load_database,
        "csv",
        "url",
        "--schema",
        "--constraints",
        *_READ_OPTIONS,
    )
    add("load-headerless", _load_headerless, "csv", "data", "output", *_OUTPUT_OPTIONS)
    add("top", _top, "source", "-k", "--schema", *_OUTPUT_OPTIONS)
    add("sql", _sql, "source", "statement", "--schema", *_OUTPUT_OPTIONS)
    add("check", _check, "source", "--output", "--schema", *_OUTPUT_OPTIONS)
    add("export", _export, "data", "url", "--flat-only", "--schema", "--constraints")
    add("tables", _tables, "warehouse")
    add("compact", _compact, "warehouse")
    add("jobs", _jobs)
    add("job", _job, "job", "data", "--output", *_OUTPUT_OPTIONS)
    return parser


def _run(arguments: Namespace) -> DataFrame:
    """Clean raw files, load them and show the ten highest-grossing movies."""
    return run_top_grossing_pipeline(
        build_session(),
        arguments.raw,
        arguments.warehouse,
        arguments.name,
        arguments.flat,
    )


def _clean(arguments: Namespace) -> None:
    """Repair raw files into a CSV folder, and print its path."""
    spark = build_session()
    clean_raw_files(spark, arguments.raw, arguments.output, arguments.strict)
    print(*TableStore(spark, arguments.output).paths(CLEANED_TABLE))


def _watch(arguments: Namespace) -> None:
    """Clean the raw files that have landed since the last call, each exactly once."""
    spark = build_session()
    path_stream = read_path_stream(spark, arguments.raw)
    store = TableStore(spark, arguments.output)
    start_raw_file_ingest(path_stream, store, arguments.every).awaitTermination()


def _ingest(arguments: Namespace) -> DataFrame:
    """Read raw files into a table without losing any field."""
    return ingest_quoted_files(build_session(), arguments.raw, arguments.output)


def _load(arguments: Namespace) -> None:
    """Append CSV files to the star."""
    load_id = LoadId(arguments.name) if arguments.name else None
    options = (arguments.rejoin_dates, arguments.aliases, arguments.multi_line)
    print(
        load_star_files(
            build_session(), arguments.csv, arguments.warehouse, load_id, *options
        )
    )


def _merge(arguments: Namespace) -> None:
    """Merge CSV files into the star, replacing the movies that they restate."""
    spark = build_session()
    lines = csv_lines(spark, arguments.csv, arguments.multi_line)
    warehouse = Warehouse(TableStore(spark, arguments.warehouse), MOVIE_STAR)
    options = (arguments.new_only, arguments.rejoin_dates, arguments.aliases)
    print(merge_lines(lines, warehouse, *options))


def _load_flat(arguments: Namespace) -> DataFrame:
    """Append CSV files to the flat movies table."""
    spark = build_session()
    return load_flat_files(
        spark, arguments.csv, arguments.warehouse, arguments.multi_line
    )


def _load_database(arguments: Namespace) -> None:
    """Append CSV files to a star in a relational database."""
    spark = build_session()
    lines = csv_lines(spark, arguments.csv, arguments.multi_line)
    database = _attach_database(spark, arguments.url, arguments.schema)
    print(
        append_lines_to_database(
            lines, database, arguments.constraints, arguments.rejoin_dates
        )
    )


def _load_headerless(arguments: Namespace) -> DataFrame:
    """Read CSV files without headers into a table, and show where each column was found."""
    return load_headerless_files(
        build_session(), arguments.csv, arguments.data, arguments.output
    )


def _top(arguments: Namespace) -> DataFrame:
    """Show the highest-grossing movies."""
    return top_grossing(_open_source(arguments), arguments.k)


def _sql(arguments: Namespace) -> DataFrame:
    """Run a SQL query over the star or the flat table."""
    return run_query(build_session(), _open_source(arguments), arguments.statement)


def _check(arguments: Namespace) -> DataFrame:
    """Check the star's keys and names, and fail if any rule is broken."""
    store = TableStore(build_session(), arguments.output)
    return check_star(_open_source(arguments), store, fail=True)


def _export(arguments: Namespace) -> None:
    """Copy the star or the flat table to a relational database."""
    spark = build_session()
    database = _attach_database(spark, arguments.url, arguments.schema)
    if arguments.flat_only:
        export_flat(read_table(spark, arguments.data, FLAT_MOVIES), database)
    else:
        export_star(
            open_star(spark, arguments.data),
            database,
            constraints=arguments.constraints,
        )


def _tables(arguments: Namespace) -> None:
    """List the folders that make up each table, and those no longer in use."""
    store = TableStore(build_session(), arguments.warehouse)
    for table in store:
        for path in store.paths(table):
            print(table, path, sep="\t")
    for path in store.unused_folders():
        print("(unused)", path, sep="\t")


def _compact(arguments: Namespace) -> None:
    """Rewrite each table that loads have left in several folders into one."""
    TableStore(build_session(), arguments.warehouse).compact()


def _jobs(_: Namespace) -> None:
    """List all jobs."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"\n{topic}")
        for job in jobs:
            print(f"  {job.__name__:26}{job.__doc__.splitlines()[0]}")


def _job(arguments: Namespace) -> DataFrame:
    """Run any job by name."""
    job = JOBS[arguments.job]
    if arguments.output is None:
        return job(build_session(), arguments.data)
    if "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} writes no tables; --save keeps its result.")
    return job(build_session(), arguments.data, output=arguments.output)


def _open_source(arguments: Namespace) -> Star:
    spark = build_session()
    if arguments.source.startswith("jdbc:"):
        return attached_star(
            _attach_database(spark, arguments.source, arguments.schema)
        )
    return open_star(spark, arguments.source)


def _attach_database(spark: SparkSession, url: str, schema: str) -> Database:
    options = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, "warehouse", url, schema, options)
