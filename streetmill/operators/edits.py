"""Edit feed processing. Edits can be late, duplicated or out of order, so only version and edit id set precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from streetmill.functions.cleaning import STANDARD_RULES, CleaningRules
from streetmill.operators.ordering import last_per_key
from streetmill.operators.shaping import clean_tag_rows, explode_tags

# A node's latest edit is the one that sorts last by these columns.
EDIT_ORDER_COLUMNS = ("version_no", "edit_id")


def is_delete() -> Column:
    return col("edit_op") == "delete"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each node."""
    return last_per_key(edits, ["id"], EDIT_ORDER_COLUMNS)


def deduplicate_node_versions(edits: DataFrame) -> DataFrame:
    """Keep the edit with the highest ``edit_id`` for each node and version."""
    return last_per_key(edits, ["id", "version_no"], ["edit_id"])


def drop_stale_edits(latest_edits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edits newer than their node's stored version, if any, and add ``is_stored`` to flag existing nodes."""
    stored_versions = nodes.select(
        "id", col("version_no").alias("stored_version"), lit(True).alias("is_stored")
    )
    newer_edits = latest_edits.join(stored_versions, "id", "left").filter(
        "stored_version IS NULL OR stored_version < version_no"
    )
    return newer_edits.drop("stored_version").fillna(False, "is_stored")


def clean_edit_tags(
    edits: DataFrame, name_fixes: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the cleaned tag rows for each edit, excluding deletes."""
    tags = explode_tags(edits.filter(~is_delete()), "edit_id", "id")
    return clean_tag_rows(
        tags.select("edit_id", "tag_pos", "id", "k", "v"), name_fixes, rules
    )
