"""Transitive closure of relation membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streetmill.operators.closure import keep_min_depth, transitive_closure
from streetmill.operators.ordering import last_per_key
from streetmill.operators.shaping import filter_by_kind
from streetmill.operators.skew import pairing_join
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables


def relation_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node, way and relation that a relation contains, directly or transitively, with its minimum depth.

    Relations are deduplicated by id, keeping the last in document order. A relation in a cycle contains itself.
    """
    relations = filter_by_kind(
        Tables(spark, data_dir)["raw_elements"], "relation"
    ).filter("id IS NOT NULL")
    members = materialize(
        last_per_key(
            relations.select("id", "element_pos", "members"), ["id"], ["element_pos"]
        )
        .selectExpr("id AS relation_id", "inline(members)")
        .drop("member_role")
        .dropna()
        .distinct()
    )

    # Iterate only over relation-to-relation edges; the far more numerous node and way members are joined once.
    edges = members.filter("member_kind = 'relation'").selectExpr(
        "relation_id AS parent", "member_ref AS child"
    )
    descendant_members = pairing_join(
        transitive_closure(edges),
        members.withColumnRenamed("relation_id", "child"),
        ["child"],
    )
    indirect_members = descendant_members.selectExpr(
        "parent", "member_kind", "member_ref", "depth + 1"
    )
    return keep_min_depth(members.withColumn("depth", lit(1)).union(indirect_members))
