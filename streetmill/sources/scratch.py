"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate sizes and column pruning.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from streetmill.errors import StreetmillError
from streetmill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise StreetmillError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streetmill-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return a job's output path: ``output`` if given, otherwise a new path in the shared folder."""
    return (
        output or f"{shared_folder(spark)}/streetmill-output/{label}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Return the temporary folder that is deleted when the enclosing ``scratch_scope`` or the application ends."""
    return _scoped_folder.get() or _application_folder(spark)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the ``scratch_folder``."""
    return f"{scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running jobs."""
    with files.temporary_folder(spark, _application_folder(spark), "scope") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    if key not in _application_folders:
        _application_folders[key] = files.make_temporary_folder(
            spark, key[1], "streetmill-scratch"
        )
    return _application_folders[key]


def materialize(rows: DataFrame, options: Mapping[str, int] | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back for reuse. ``options`` are passed to the writer."""
    path = scratch_path(rows.sparkSession)
    writer = rows.write.options(**options or {})
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    table, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return table, metrics["rows_written"]
