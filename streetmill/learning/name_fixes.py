"""Propose new company-name fixes based on existing fixes and name usage in the map.

1. Learn two kinds of filler words from the existing fixes: *branch words*, which they remove ("Filiale"), and
   *category words*, which they add ("Bäckerei").
2. Find each name's *core*: the token that most often appears with only filler words, falling back to the
   name's rarest token. Names with the same core form a family.
3. Treat a family as a company if its places mostly share a category. Bakeries with a common token are likely a
   chain, whereas a pub, a bank and a car park with a common token are likely unrelated.
4. Select the canonical name: the target of an existing fix, or else the most frequent full name. Propose fixes
   for its short forms, branch names and spelling variants.

Every step aggregates by token, normalized form or family, which avoids pairwise comparison of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    col,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    md5,
    size,
    sqrt,
    struct,
    when,
)

from streetmill.functions.cleaning import NAME_KEYS
from streetmill.functions.text import normalize_nfc, tokenize_words
from streetmill.operators.ordering import last_per_key
from streetmill.operators.shaping import explode_tags, union_by_name
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize
from streetmill.sources.tables import Tables

CATEGORY_KEYS = ("amenity", "shop")
MIN_CONFIDENCE = 0.5


def _normalize_name(column: str) -> Column:
    """Tokenize a name, normalizing case, punctuation and Unicode form."""
    return tokenize_words(normalize_nfc(col(column)))


def _count_name_usage(elements: DataFrame) -> DataFrame:
    """Count distinct elements per ``name`` and category (``trade``)."""
    category = array_min(
        F.filter("tags", lambda tag: tag["k"].isin(*CATEGORY_KEYS))["v"]
    )
    return (
        explode_tags(elements.withColumn("trade", category), "kind", "id", "trade")
        .filter(col("k").isin(*NAME_KEYS) & col("v").isNotNull())
        .groupBy(col("v").alias("name"), "trade")
        .agg(count_distinct(struct("kind", "id")).alias("uses"))
    )


def _learn_filler_words(name_fixes: DataFrame) -> DataFrame:
    """Find the words that are mostly removed (``is_branch``) or mostly added by fixes that retain part of a name."""
    return (
        name_fixes.dropna()
        .select(
            _normalize_name("old_name").alias("old"),
            _normalize_name("new_name").alias("new"),
        )
        .filter("arrays_overlap(old, new)")
        .withColumn(
            "word",
            expr(
                "explode(array_except(array_union(old, new), array_intersect(old, new)))"
            ),
        )
        .groupBy("word")
        .agg(expr("2 * count_if(array_contains(old, word)) > count(*) AS is_branch"))
    )


def _with_core_names(name_usage: DataFrame, filler_words: DataFrame) -> DataFrame:
    """Add each name's ``form``, ``core`` and ``branch_words``. Drop names with only filler words and numbers."""
    normalized = materialize(
        name_usage.withColumn("form", _normalize_name("name")).withColumn(
            "form_id", md5(array_join("form", " "))
        )
    )
    form_counts = normalized.groupBy("form_id", "form").agg(F.sum("uses").alias("uses"))
    form_tokens = form_counts.selectExpr(
        "form_id", "uses", "explode(array_distinct(form)) AS word"
    )
    flagged_tokens = (
        salted_join(form_tokens, filler_words, ["word"], "left")
        .withColumn(
            "is_distinctive", col("is_branch").isNull() & col("word").rlike(r"\p{L}")
        )
        .withColumn(
            "stands_alone",
            count_if("is_distinctive").over(Window.partitionBy("form_id")) == 1,
        )
    )
    token_scores = flagged_tokens.groupBy("word").agg(
        expr("struct(sum(if(stands_alone, uses, 0)), -count(*), word) AS claim")
    )
    core_tokens = (
        salted_join(flagged_tokens, token_scores, ["word"])
        .groupBy("form_id")
        .agg(
            expr("max(if(is_distinctive, claim, NULL)).word AS core"),
            expr("collect_list(if(is_branch, word, NULL)) AS branch_words"),
        )
    )
    return salted_join(normalized, core_tokens.filter("core IS NOT NULL"), ["form_id"])


def _wilson_lower_bound(successes: Column, total: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval (95% by default), which penalizes small samples."""
    margin = z * sqrt(successes / total * (total - successes) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (total + z**2)


def _compute_family_confidence(name_usage: DataFrame) -> DataFrame:
    """Compute each family's most frequent category (``trade``) and the ``confidence`` that it is a single company."""
    category_counts = (
        name_usage.filter("trade IS NOT NULL")
        .groupBy("core", "trade")
        .agg(F.sum("uses").alias("uses"))
    )
    return category_counts.groupBy("core").agg(
        F.max(struct("uses", "trade"))["trade"].alias("trade"),
        _wilson_lower_bound(F.max("uses"), F.sum("uses")).alias("confidence"),
    )


def _select_canonical_names(names: DataFrame) -> DataFrame:
    """Select each family's canonical ``new_name`` and flag whether an existing fix already maps to it."""
    candidates = names.filter("NOT is_replaced AND size(branch_words) = 0")
    # Prefer a full name to the core token alone, as the existing fixes do, unless it is much less frequent.
    weighted_count = expr("uses * if(size(form) > 1, 4, 1)")
    # Break ties by mixed case, then by shortest spelling, which avoids extra spaces and combining accents.
    tiebreakers = [expr("name NOT IN (lower(name), upper(name))"), -length("name")]
    canonical_names = last_per_key(
        candidates, ["core"], ["is_target", weighted_count, *tiebreakers, "name"]
    )
    return canonical_names.selectExpr(
        "core", "name AS new_name", "form AS new_form", "is_target AS is_known"
    )


def _classify_variant() -> Column:
    """Classify how ``form`` differs from the canonical ``new_form``; null if it is likely a different business."""
    extra_tokens = array_except("form", "new_form")
    has_all_tokens = size(array_except("new_form", "form")) == 0
    return (
        when(
            size(extra_tokens) == 0,
            when(has_all_tokens, "spelling").otherwise("short_form"),
        )
        .when(size(array_except(extra_tokens, "branch_words")) == 0, "branch")
        .when(has_all_tokens & (size("new_form") > 1), "branch")
    )


def propose_name_fixes(
    elements: DataFrame, name_fixes: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Propose new ``old_name`` to ``new_name`` rules, with supporting evidence for manual review.

    ``variant`` is ``spelling``, ``short_form`` or ``branch``; ``uses`` counts the elements that the rule would
    change. Names that are the source or target of an existing fix are never proposed for replacement.
    """
    existing_fix_names = (
        name_fixes.unpivot([], ["old_name", "new_name"], "side", "name")
        .dropna()
        .withColumn("uses", lit(0))
    )
    name_usage = materialize(
        _with_core_names(
            union_by_name([_count_name_usage(elements), existing_fix_names]),
            _learn_filler_words(name_fixes),
        )
    )
    names = name_usage.groupBy("core", "name", "form", "branch_words").agg(
        expr("sum(uses) AS uses"),
        expr("bool_or(side <=> 'old_name') AS is_replaced"),
        expr("bool_or(side <=> 'new_name') AS is_target"),
    )
    families = _compute_family_confidence(name_usage).join(
        _select_canonical_names(names), "core"
    )
    companies = families.filter(col("is_known") | (col("confidence") >= min_confidence))
    return (
        salted_join(
            names.filter("NOT is_replaced AND NOT is_target"),
            companies,
            ["core"],
            sized_by=name_usage,
        )
        .withColumn("variant", _classify_variant())
        .filter("variant IS NOT NULL AND name != new_name")
        .selectExpr(
            "name AS old_name", "new_name", "variant", "trade", "uses", "confidence"
        )
    )


def learn_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose fixes for raw names that are short forms, branch names or spelling variants of a company name."""
    tables = Tables(spark, data_dir)
    return propose_name_fixes(tables["raw_elements"], tables["name_fixes"])
