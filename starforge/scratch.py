"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.filesystem import TemporaryFolder
from starforge.session import is_local_mode

_WRITE_OPTIONS = {
    # Dictionary encoding slows writes and makes the optimizer underestimate the data size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names.

    Only a single-process session may leave it unset, and then gets a local temporary folder that is
    removed when the application ends.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_application_folder(spark, f"file:{tempfile.gettempdir()}").location


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared folder."""
    return str(output) if output else f"{get_shared_folder(spark)}/output-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialized inside the ``with`` block on exit.

    Yields a function that materializes a result in the enclosing scope, so it survives cleanup.
    """
    outer_folder = _get_scratch_folder(spark)
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield lambda frame: _write_and_read_back(outer_folder, frame, spark)
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and return a DataFrame that reads it back.

    Like a checkpoint, this truncates lineage. It also enables column pruning in later scans and
    gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = reader or frame.sparkSession
    return _write_and_read_back(_get_scratch_folder(spark), frame, spark)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *aggregates)), observation.get


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(frame, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def _write_and_read_back(
    folder: TemporaryFolder, frame: DataFrame, reader: SparkSession
) -> DataFrame:
    path = f"{folder.location}/{uuid4().hex}"
    frame.write.options(**_WRITE_OPTIONS).parquet(path)
    return reader.read.schema(frame.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _get_application_folder(spark, get_shared_folder(spark))


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, parent)
    folder.remove_at_exit()
    return folder
