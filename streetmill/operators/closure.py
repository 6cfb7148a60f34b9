"""Transitive closure with shortest-path depths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streetmill.operators.skew import pairing_join
from streetmill.sources.scratch import materialize_with_metrics


def keep_min_depth(paths: DataFrame) -> DataFrame:
    """Return the minimum ``depth``, grouped by all other columns."""
    group_cols = [column for column in paths.columns if column != "depth"]
    return paths.groupBy(group_cols).agg(F.min("depth").alias("depth"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (``parent``, ``child``) pair connected by a directed path, with the shortest path's ``depth``.

    Each iteration doubles the depth up to which the result is complete, by extending the paths of exactly that depth
    with paths that are already known. The loop terminates even on cyclic graphs, because traversing a cycle never
    shortens a path.
    """
    paths = edges.select("parent", "child", lit(1).alias("depth"))
    current_depth = 1
    while True:
        paths, metrics = materialize_with_metrics(
            keep_min_depth(paths), deepest=F.max("depth")
        )
        if metrics["deepest"] != current_depth:
            return paths
        frontier = paths.filter(col("depth") == current_depth).select(
            "parent", col("child").alias("via")
        )
        extended_paths = pairing_join(
            frontier, paths.withColumnRenamed("parent", "via"), ["via"]
        )
        paths = paths.union(
            extended_paths.select("parent", "child", col("depth") + current_depth)
        )
        current_depth *= 2
