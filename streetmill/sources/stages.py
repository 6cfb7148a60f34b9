"""Resumable multi-stage pipelines.

A stage publishes its result together with its *origin*, an identifier of its input. The result's identifier becomes
the origin of the next stage, so a change reruns all downstream stages and no upstream ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from streetmill.sources.versions import latest_version

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession, output: str, stage_fn: Callable[[str], None], origin: str
) -> str:
    """Run a stage unless its output is up to date, and return the output's version name.

    ``stage_fn`` receives the origin and must publish a version of ``output`` that records it in its notes.
    """
    published = latest_version(spark, output)
    if published and published.notes.get("origin") == origin:
        log.info("%s is up to date", output)
        return published.name
    stage_fn(origin)
    return latest_version(spark, output).name


def fingerprint(df: DataFrame) -> str:
    """Return a digest of the DataFrame's contents that is independent of row order."""
    count, digest = df.agg(F.count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{count}:{digest}"
