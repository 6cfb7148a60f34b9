"""Data integrity checks for raw elements and stored tables. They report violations without rejecting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from streetmill.functions.text import as_integer
from streetmill.operators.constraints import (
    find_misnumbered_ways,
    missing_values,
    find_orphan_ids,
)
from streetmill.operators.shaping import filter_nodes_and_ways
from streetmill.operators.validation import find_violations
from streetmill.sources.tables import Tables


def validate_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw node and way fields that are missing or do not parse as the expected numeric type."""
    return find_violations(Tables(spark, data_dir)["raw_elements"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw node and way ids that would fail a load.

    Each duplicate id gets a ``repeated`` row. Null or unparseable ids share one ``unusable`` row per kind.
    """
    elements = filter_nodes_and_ways(Tables(spark, data_dir)["raw_elements"])
    per_id = elements.groupBy("kind", as_integer(col("id")).alias("id")).agg(
        count("*").alias("num"),
        F.min("element_pos").alias("first_pos"),
        F.max("element_pos").alias("last_pos"),
    )
    problem = when(col("id").isNull(), "unusable").when(col("num") > 1, "repeated")
    classified = per_id.select(
        "kind", "id", problem.alias("problem"), "num", "first_pos", "last_pos"
    )
    return classified.filter(col("problem").isNotNull())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report node and way ids that are referenced by stored tags or members but missing from the parent tables."""
    return find_orphan_ids(Tables(spark, data_dir))


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings per column of the five stored tables, and flag the required columns."""
    return missing_values(Tables(spark, data_dir))


def check_way_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored ways whose member positions are not unique and contiguous from 0.

    ``order_known`` is true if the order is still recoverable, meaning no position maps to two different nodes.
    """
    return find_misnumbered_ways(Tables(spark, data_dir)["ways_nodes"])
