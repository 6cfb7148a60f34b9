"""Sample a large extract to produce a smaller one for development."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, size

from streetmill.model import ELEMENT_KINDS
from streetmill.operators.parsing import parse_elements, with_element_kind
from streetmill.operators.sampling import DEFAULT_STEP, sample_positions
from streetmill.operators.shaping import explode_tags, filter_by_kind
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, materialize_with_count, output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables
from streetmill.sources.versions import new_version
from streetmill.sources.xml_files import write_documents

ELEMENTS_PER_FILE = 500_000


def write_sample(
    fragments: DataFrame,
    output: str,
    step: int = DEFAULT_STEP,
    elements_per_file: int = ELEMENTS_PER_FILE,
) -> DataFrame:
    """Publish every ``step``-th well-formed element to XML files, preserving document order and original text.

    Returns the sampled rows of ``fragments`` with their ``ordinal``.
    """
    element_kinds = materialize(with_element_kind(fragments).drop("xml_text"))
    sample, sample_count = materialize_with_count(
        fragments.join(sample_positions(element_kinds, step), "element_pos")
    )
    file_index = expr(f"ordinal div {step * elements_per_file}")
    with new_version(fragments.sparkSession, output) as version:
        write_documents(
            sample,
            version.folder,
            file_index,
            max(1, math.ceil(sample_count / elements_per_file)),
            ["ordinal"],
        )
        version.notes.update(step=step, elements=sample_count)
    return sample


def sample_xml_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """Write every ``step``-th element to a sample extract and return those elements with their child counts."""
    sample = write_sample(
        Tables(spark, data_dir)["extract_xml"],
        output_path(spark, output, "sample"),
        step,
    )
    return parse_elements(sample).select(
        "ordinal",
        "kind",
        "id",
        size("tags").alias("tag_count"),
        size("node_refs").alias("nd_count"),
        size("members").alias("member_count"),
    )


def sample_with_way_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """Publish every ``step``-th raw element, plus the nodes needed to preserve the geometry of sampled ways.

    Returns the selected elements with their ``reason``: ``sampled`` or ``member``.
    """
    elements = Tables(spark, data_dir)["raw_elements"]
    sample = materialize(
        elements.join(sample_positions(elements, step), "element_pos", "left_semi")
    )
    referenced_ids = (
        filter_by_kind(sample, "way")
        .select(explode("node_refs").alias("id"))
        .distinct()
    )
    way_nodes = salted_join(
        filter_by_kind(elements, "node"), referenced_ids, ["id"], "left_semi"
    )
    members = way_nodes.join(sample, "element_pos", "left_anti")
    selected = sample.withColumn("reason", lit("sampled")).unionByName(
        members.withColumn("reason", lit("member"))
    )
    published = publish_table(
        selected, output_path(spark, output, "sample"), "raw_elements"
    )
    return published.select("element_pos", "kind", "id", "reason")


def sample_count_error(
    spark: SparkSession, data_dir: str, step: int = DEFAULT_STEP
) -> DataFrame:
    """Compute the relative error of tag counts estimated from the sample, per element kind and raw key."""
    elements = filter_by_kind(Tables(spark, data_dir)["raw_elements"], *ELEMENT_KINDS)
    with_ordinals = elements.join(
        sample_positions(elements, step), "element_pos", "left"
    )
    tags = explode_tags(with_ordinals, "kind", "ordinal").filter(col("k").isNotNull())
    full_count = count("*")
    sample_count = count("ordinal")
    return tags.groupBy("kind", "k").agg(
        full_count.alias("full_count"),
        sample_count.alias("sample_count"),
        (sample_count * step).alias("estimate"),
        ((sample_count * step - full_count) / full_count).alias("relative_error"),
    )
