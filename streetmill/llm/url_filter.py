"""URL filtering against allowlists and blocklists of any size. Everything runs in the JVM.

Each URL is expanded into every (host suffix, path prefix) pair that a rule could match. These expressions are
semi-joined with the rules on a short prefix of their SHA-256 digests. The prefixes are small enough to broadcast even
for long lists and filter out nearly all expressions. The remaining candidates are verified against the full digests.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    least,
    length,
    lit,
    max_by,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from streetmill.operators import sizing
from streetmill.operators.columns import unique_column_name
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, materialize_with_metrics

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to a DataFrame with a ``url`` column.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule takes precedence, with ties broken by the longer host and then in favor of ``block``.
    ``rule`` is the selected rule's host and path. If no rule matches, as for a null URL or one without ``://``,
    ``rule`` is null and the verdict is ``default``.

    Rules without a host, or with a verdict other than ``allow`` or ``block``, are ignored. A null path is treated as
    empty. Duplicate rows are preserved. Existing columns with the four output names are replaced; all others are kept.

    URLs may have any length. Empty input yields no rows, and without rules every page gets the default verdict.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    rules, metrics = materialize_with_metrics(
        _prepare_rules(rules),
        count=count("*"),
        labels=F.max(size(split("host", r"\."))),
        path_lengths=collect_set(length("path")),
        open_lengths=collect_set(when(~col("path").endswith("/"), length("path"))),
    )
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    expressions = _expand_url_expressions(
        parsed, metrics["labels"] or 1, metrics["path_lengths"], metrics["open_lengths"]
    )

    prefix = (
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("bigint")
        .alias("prefix")
    )
    broadcast_prefixes = metrics["count"] <= sizing.BROADCAST_ROWS
    candidates = _broadcast_or_salted_join(
        expressions.select("*", prefix),
        rules.select(prefix),
        "prefix",
        "left_semi",
        broadcast_prefixes,
    )
    matches = _broadcast_or_salted_join(
        candidates, rules, "digest", "inner", sizing.has_small_input(rules)
    )
    rule = concat("host", "path").alias("rule")
    best_match = max_by(struct(rule, "verdict"), struct(length(rule), length("host")))

    location_col = unique_column_name("location", pages)
    match_col = unique_column_name("judged", pages)
    best_matches = materialize(
        matches.groupBy("location").agg(best_match).toDF(location_col, match_col)
    )
    keyed = parsed.withColumn(location_col, _location_digest())
    joined = _broadcast_or_salted_join(
        keyed, best_matches, location_col, "left", sizing.has_small_input(best_matches)
    )
    output_cols = {
        "rule": col(match_col).rule,
        "verdict": coalesce(col(match_col).verdict, lit(default)),
    }
    return joined.withColumns(output_cols).drop(location_col, match_col)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column | str, path: Column | str) -> Column:
    """Hash a host and path with SHA-256. Neither URL component can contain ``?``, so it is an unambiguous separator."""
    return unhex(sha2(concat_ws("?", host, path), 256))


def _location_digest() -> Column:
    return _digest("host", "path")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    valid_rules = rules.select("verdict", host, path).filter(
        "host != '' AND verdict IN ('allow', 'block')"
    )
    return (
        valid_rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", _location_digest())
    )


def _expand_url_expressions(
    pages: DataFrame,
    max_labels: int,
    path_lengths: list[int],
    no_slash_lengths: list[int],
) -> DataFrame:
    """Return the URL's ``location`` and a ``digest`` for each (host suffix, path prefix) pair of each URL.

    Host suffixes have at most ``max_labels`` labels. Path prefixes must have the length of a rule's path and end in a
    slash, unless a rule path of that length has no trailing slash. The rules therefore bound the expansion, even for
    URLs with thousands of segments.
    """
    path = col("path")
    label_counts = sequence(lit(1), least(lit(max_labels), size(split("host", r"\."))))
    suffixes = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    lengths = F.filter(
        lit(list(path_lengths)).cast("array<int>"),
        lambda n: (n <= length(path))
        & ((substring(path, n, 1) == "/") | n.isin(list(no_slash_lengths))),
    )
    prefixes = transform(lengths, lambda n: F.left(path, n))
    url_parts = pages.select(
        _location_digest().alias("location"),
        suffixes.alias("suffixes"),
        prefixes.alias("prefixes"),
    )
    pairs = url_parts.withColumn("suffix", explode("suffixes")).withColumn(
        "prefix", explode("prefixes")
    )
    return pairs.select("location", _digest("suffix", "prefix").alias("digest"))


def _broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str, right_is_small: bool
) -> DataFrame:
    """Broadcast the right side if it is small. Otherwise salt the join, as pages may be skewed by host or URL."""
    return (
        left.join(broadcast(right), key, how)
        if right_is_small
        else salted_join(left, right, [key], how)
    )
