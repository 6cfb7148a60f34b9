"""Find near-duplicate names without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from streetmill.operators.ordering import with_monotonic_id
from streetmill.operators.sizing import materialize_if_large, spread
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize

_GAP_KEY = ["key_a", "key_b"]
_SEGMENT_CHARS = 64


def find_most_frequent_similar_name(names: DataFrame) -> DataFrame:
    """For each row of ``name``, ``num`` and ``form``, find the most frequent name whose form is within edit distance 1.

    Two forms are within one edit if and only if they share a gap key (see ``_generate_gap_keys``). Selecting the
    most frequent name per key, then the best of those per form, takes two aggregations regardless of how many
    names are similar. Ties are broken by the smaller name. Names not similar to any other name are dropped.
    """
    # Use the rank as a surrogate key, so that long names are not replicated for every gap key.
    ranked = materialize(with_monotonic_id(names, [desc("num"), "name"], "place"))
    gap_keys = _generate_gap_keys(spread(ranked.select("place", "form")))
    rank_bounds = gap_keys.groupBy(_GAP_KEY).agg(
        F.min("place").alias("winner"), F.max("place").alias("last")
    )
    candidates = salted_join(gap_keys, rank_bounds.filter("winner < last"), _GAP_KEY)
    best_matches = materialize_if_large(
        candidates.groupBy("place").agg(F.min("winner").alias("winner"))
    )

    suggestions = ranked.selectExpr(
        "place AS winner", "struct(name, num, form) AS best"
    )
    return salted_join(
        ranked.join(best_matches, "place"),
        suggestions,
        ["winner"],
        sized_by=best_matches,
    ).selectExpr(
        "name",
        "num",
        "best.name AS suggestion",
        "best.num AS suggestion_num",
        "int(form != best.form) AS distance",
    )


def _generate_gap_keys(forms: DataFrame) -> DataFrame:
    """Generate one blocking key per possible gap (wildcard) in a form, either replacing a character or inserted.

    For example, "ca_e" is a key of "cafe", "cake" and "cae". A key is a 128-bit hash of the text around its gap.
    Text outside the gap's segment is hashed once per segment, which limits the cost of long names.
    """
    return (
        forms.withColumn(
            "start", expr(f"explode(sequence(0, length(form), {_SEGMENT_CHARS}))")
        )
        .withColumn("width", expr("explode(array(0, 1))"))
        .selectExpr(
            "place",
            "width",
            f"substr(form, start + 1, {_SEGMENT_CHARS} - 1 + width) AS segment",
            f"md5(left(form, start)) || md5(substr(form, start + {_SEGMENT_CHARS} + width)) AS outside",
        )
        .filter("length(segment) >= width")
        .withColumn("gap", expr("explode(sequence(0, length(segment) - width))"))
        .withColumns(
            {
                "before": expr("left(segment, gap)"),
                "after": expr("substr(segment, gap + width + 1)"),
            }
        )
        .selectExpr(
            "place",
            "xxhash64(outside, before, after) AS key_a",
            "xxhash64(after, before, outside) AS key_b",
        )
    )
