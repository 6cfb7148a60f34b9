"""Ingest dirty or overlapping extracts: deduplicate elements and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from streetmill.functions.cleaning import STANDARD_RULES, CleaningRules
from streetmill.functions.text import as_integer, version_rank
from streetmill.model import ELEMENT_KINDS, STORED_KINDS
from streetmill.operators.ordering import last_per_key
from streetmill.operators.parsing import parse_elements
from streetmill.operators.shaping import (
    sort_for_storage,
    filter_by_kind,
    to_tables,
    cast_tables,
)
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.operators.skew import salted_join
from streetmill.operators.validation import first_failing_field
from streetmill.sources.scratch import materialize, materialize_with_count, output_path
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

_DEDUP_KEYS = ["kind", "numeric_id"]


def _recency_sort_key() -> Column:
    """Return a key that sorts duplicates from oldest to newest by version, breaking ties by document position."""
    return struct(version_rank(col("version_no")).alias("version"), "element_pos")


def triage(fragments: DataFrame, only_ids: bool = False) -> DataFrame:
    """Parse XML fragments and assign each row a ``status``. The result is cheap to read repeatedly.

    The status is ``malformed``, ``skipped`` (neither a node nor a way), ``invalid``, ``superseded`` (by a newer
    valid duplicate), or ``loaded``. With ``only_ids``, only the element's id is validated.
    """
    kind = col("kind")
    numeric_id = as_integer(col("id"))
    rejection_reason = (
        when(kind.isNull(), "malformed")
        .when(~kind.isin(*STORED_KINDS), "skipped")
        .when(
            numeric_id.isNull() if only_ids else first_failing_field().isNotNull(),
            "invalid",
        )
    )
    validated = parse_elements(fragments).withColumn("status", rejection_reason)
    validated = materialize(
        validated.withColumn("numeric_id", when(col("status").isNull(), numeric_id))
    )

    # Compare duplicates on a narrow projection; the wide rows are only joined on their unique position.
    valid_keys = validated.filter(col("status").isNull()).select(
        *_DEDUP_KEYS, _recency_sort_key().alias("recency")
    )
    key_stats = valid_keys.groupBy(_DEDUP_KEYS).agg(
        F.max("recency").alias("newest"), count("*").alias("copies")
    )
    older_duplicates = salted_join(
        valid_keys, key_stats.filter("copies > 1"), _DEDUP_KEYS
    ).filter("recency < newest")
    superseded, superseded_count = materialize_with_count(
        older_duplicates.select(
            "recency.element_pos", lit("superseded").alias("rivalry")
        )
    )
    joined = validated.join(
        broadcast_if_few_rows(superseded, superseded_count), "element_pos", "left"
    )
    return joined.withColumn(
        "status", coalesce("status", "rivalry", lit("loaded"))
    ).drop("rivalry")


def loaded(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == "loaded").drop(
        "xml_text", "status", "numeric_id"
    )


def get_quarantined_rows(classified: DataFrame) -> DataFrame:
    quarantined = classified.filter(
        col("status").isin("malformed", "invalid", "superseded")
    )
    return quarantined.select("element_pos", "status", "xml_text")


def ingest(
    fragments: DataFrame,
    name_fixes: DataFrame,
    output: str,
    rules: CleaningRules = STANDARD_RULES,
) -> TableStore:
    """Publish the five typed tables, a ``quarantine`` table, and a ``ledger`` with each input row's status."""
    classified = triage(fragments)
    is_loaded = col("status") == "loaded"
    retained_tags = F.filter("tags", lambda tag: rules.keeps(tag["k"], tag["v"]))
    ledger = classified.select(
        "element_pos",
        "status",
        "kind",
        col("numeric_id").alias("id"),
        when(is_loaded, size(retained_tags)).otherwise(0).alias("tag_rows"),
        when(is_loaded & (col("kind") == "way"), size("node_refs"))
        .otherwise(0)
        .alias("member_rows"),
    )
    tables = sort_for_storage(
        cast_tables(to_tables(loaded(classified), name_fixes, rules))
    )
    store = TableStore(fragments.sparkSession, output)
    return store.commit(
        {**tables, "quarantine": get_quarantined_rows(classified), "ledger": ledger}
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the extract into typed tables, quarantining bad rows, and return the status of every input row."""
    tables = Tables(spark, data_dir)
    return ingest(
        tables["extract_xml"],
        tables["name_fixes"],
        output_path(spark, output, "tables"),
    ).read("ledger")


def merge_extracts(elements: DataFrame, output: str) -> TableStore:
    """Publish the latest record per element as ``raw_elements``, and rows without a numeric id as ``unusable``."""
    keyed_elements = filter_by_kind(elements.drop("copies"), *ELEMENT_KINDS).withColumn(
        "numeric_id", as_integer(col("id"))
    )
    has_valid_id = col("numeric_id").isNotNull()
    latest = last_per_key(
        keyed_elements.filter(has_valid_id),
        _DEDUP_KEYS,
        [_recency_sort_key()],
        copies=count("*"),
    )
    tables = {
        "raw_elements": latest.drop("numeric_id"),
        "unusable": keyed_elements.filter(~has_valid_id).drop("numeric_id"),
    }
    return TableStore(elements.sparkSession, output).commit(tables)


def merge_overlapping_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping district extracts and return the deduplicated elements with their occurrence counts."""
    store = merge_extracts(
        Tables(spark, data_dir)["raw_elements"], output_path(spark, output, "merged")
    )
    return store.read("raw_elements").select(
        "kind",
        col("id").cast("bigint"),
        "element_pos",
        "version_no",
        "edited_at",
        "tags",
        "copies",
    )
