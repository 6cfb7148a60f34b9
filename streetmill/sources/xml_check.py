"""Validate incoming XML files before any job depends on them."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    from_xml,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    when,
)

from streetmill.functions.xml import READ_OPTIONS, REST_OF_TAG, SPACE
from streetmill.model import ELEMENT_KINDS
from streetmill.sources.store import publish_table
from streetmill.sources.xml_document import DAMAGE, DOUBT, REFUSAL
from streetmill.sources.xml_split import scan_files

log = logging.getLogger(__name__)


def check_files(
    spark: SparkSession, path: str | list[str], anonymous_user: str = "nobody"
) -> DataFrame:
    """Return one row per ``file``, with a ``verdict`` of ``ok`` for well-formed XML 1.0 and ``malformed`` otherwise.

    A malformed file reports its first error in ``problem`` and does not fail the job. A well-formed file reports its
    ``root_name``, the root's child count for each kind, and the number of nodes by ``anonymous_user``, with entities
    and defaults applied. Its ``warning`` explains why the export would still reject it: text that looks like a broken
    tag, or an external entity, which is never fetched.
    """
    files, rows = scan_files(spark, path)
    kind = regexp_extract(
        "xml_text", rf"\A<({'|'.join(ELEMENT_KINDS)})(?:{SPACE}|/|>)", 1
    )
    # Only the start tag of a node is parsed.
    start_tag = regexp_replace(
        regexp_extract("xml_text", rf"\A<{REST_OF_TAG}", 0), r"/\z", ""
    )
    user = from_xml(concat(start_tag, lit("/>")), "`@user` string", READ_OPTIONS)[
        "@user"
    ]

    def get_first_problem(*roles: str) -> Column:
        return min_by("problem", when(col("role").isin(*roles), col("element_pos")))

    aggregations = {
        "root_name": F.max("root"),
        **{f"{name}_count": count_if(col("kind") == name) for name in ELEMENT_KINDS},
        "anonymous_nodes": count_if("is_anonymous"),
    }
    classified = rows.withColumns(
        {"kind": kind, "is_anonymous": when(kind == "node", user == anonymous_user)}
    )
    file_stats = classified.groupBy("file").agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        get_first_problem(DAMAGE, REFUSAL).alias("problem"),
        get_first_problem(DOUBT).alias("warning"),
    )
    all_files = spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
    problem = when(col("node_count").isNull(), "is empty").otherwise(col("problem"))
    return all_files.join(file_stats, "file", "left").select(
        "file",
        when(problem.isNull(), "ok").otherwise("malformed").alias("verdict"),
        *(
            when(problem.isNull(), col(name)).alias(name)
            for name in [*aggregations, "warning"]
        ),
        problem.alias("problem"),
    )


def report_on_files(
    spark: SparkSession, path: str | list[str], output: str, **options: str
) -> DataFrame:
    """Publish the results of ``check_files`` as the ``verdicts`` table, and log each file's error or warning."""
    results = publish_table(check_files(spark, path, **options), output, "verdicts")
    for file, message in (
        results.select("file", coalesce("problem", "warning"))
        .dropna()
        .toLocalIterator()
    ):
        log.warning("%s %s", file, message)
    return results
