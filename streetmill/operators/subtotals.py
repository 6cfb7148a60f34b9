"""Build reports with subtotals in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bool_or, col, grouping_id, lit

from streetmill.operators.columns import unique_column_name


def with_subtotals(
    rows: DataFrame, levels: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Roll up the measures over the ``levels`` columns, coarsest first, with subtotals and a grand ``total``.

    The ``level`` column distinguishes a subtotal from a group whose key is null. A placeholder row of nulls
    guarantees a total even for empty input, so the measures must ignore nulls: count a column, not ``*``.
    """
    source_flag = unique_column_name("is_real", rows)
    level_names = ["total", *levels]
    placeholder = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias(source_flag)
    )
    padded = rows.withColumn(source_flag, lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    level = lit(level_names[::-1])[bit_count(grouping_id())].alias("level")
    rolled_up = padded.rollup(*levels.values()).agg(
        level,
        bool_or(source_flag).alias(source_flag),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return rolled_up.filter(col(source_flag) | (col("level") == "total")).select(
        "level", *levels.values(), *measures
    )
