"""Removal of boilerplate, defined as lines that appear on many distinct sites. Runs entirely in the JVM.

Texts are split on line feeds, and lines are compared with surrounding whitespace stripped. Blank lines are never
boilerplate. Documents with a null site do not contribute to a line's site count, but are still cleaned.
Identical texts count only towards their first site. An article syndicated across many sites is a duplicate, of which
document deduplication should keep one copy; treating it as boilerplate would remove every copy.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from streetmill.operators import sizing
from streetmill.operators.columns import unique_column_name
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, materialize_with_count

# An estimate within this many standard errors of the threshold is replaced by an exact count.
_SKETCH_ERROR_MARGIN = 8


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` sites.

    Texts without boilerplate, including null and empty ones, are unchanged. Duplicate rows and rows with a null or
    non-unique ``doc_id`` are each cleaned based on their own text. All rows are kept unless ``drop_emptied`` is set,
    which drops documents that had lines removed and have only whitespace left.

    Texts are never truncated, other columns pass through regardless of name, and empty input gives an empty result.
    """
    lines = materialize(_explode_hashed_lines(docs, site))
    frequent_lines = find_frequent_lines(
        _keep_first_site_lines(lines), min_sites, sketch_bits
    )
    boilerplate = _join_skewed_lines(lines, frequent_lines.select("line"), "left_semi")
    removals = boilerplate.groupBy("document").agg(
        collect_set("line_no").alias("line_nos")
    )

    removal_col = unique_column_name("cut", docs)
    removals = materialize(removals.select(struct("*").alias(removal_col)))
    joined = docs.join(removals, _document_key() == col(removal_col).document, "left")
    is_unchanged = col(removal_col).isNull()
    cleaned = joined.withColumn(
        "text",
        when(is_unchanged, col("text")).otherwise(
            _remove_lines(col(removal_col).line_nos)
        ),
    )
    return (
        cleaned.filter(is_unchanged | (_strip_whitespace(col("text")) != ""))
        if drop_emptied
        else cleaned
    ).drop(removal_col)


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values, and that count as ``n_sites``.

    Each task shuffles one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, regardless of its frequency.
    Only lines whose merged estimate is near the threshold get an exact distinct count, flagged by ``is_exact``.
    """
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    estimates = materialize(
        lines.groupBy("line").agg(estimate).filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    borderline = _join_skewed_lines(
        lines.select("line", "site"),
        estimates.filter(~is_above_margin).select("line"),
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return (
        estimates.filter(is_above_margin)
        .withColumn("is_exact", lit(False))
        .union(confirmed)
    )


def _document_key() -> Column:
    """Build a document join key that handles null or duplicate ids and avoids skew from identical texts."""
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(string.whitespace))


def _explode_hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    keyed = docs.select(
        _document_key().alias("document"), col(site).alias("site"), "text"
    )
    lines = keyed.select(
        "document", "site", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    content = _strip_whitespace(col("line"))
    return lines.filter(content != "").withColumn("line", xxhash64(content))


def _keep_first_site_lines(lines: DataFrame) -> DataFrame:
    """Return each ``line`` with its hashed ``site``, keeping only the first site in sort order for identical texts."""
    with_site = lines.filter("site IS NOT NULL").select(
        "document.text_hash", "site", "line"
    )
    site_bounds = with_site.groupBy("text_hash").agg(
        F.min("site").alias("first"), F.max("site").alias("last")
    )
    deduped = _join_skewed_lines(
        with_site, site_bounds.filter("first != last").drop("last"), "left"
    ).filter("nvl(site = first, true)")
    return deduped.select("line", xxhash64("site").alias("site"))


def _join_skewed_lines(lines: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join on the first column of ``lookup`` by broadcasting or salting, as ``lines`` may be skewed on that key."""
    lookup, count = materialize_with_count(lookup)
    if count <= sizing.BROADCAST_ROWS:
        return lines.join(broadcast(lookup), lookup.columns[0], how)
    return salted_join(lines, lookup, lookup.columns[:1], how)


def _remove_lines(line_nos: Column) -> Column:
    """Remove the given lines from ``text``. Binding the array in a lambda splits the text once, not once per line."""

    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return transform(array(split("text", "\n")), join_remaining)[0]
