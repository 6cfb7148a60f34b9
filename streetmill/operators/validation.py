"""Schema validation for raw nodes and ways: all fields are required, and numeric fields must be well-formed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from streetmill.functions.text import DECIMAL_PATTERN, INTEGER
from streetmill.model import ATTRIBUTES, name_in_files
from streetmill.operators.shaping import filter_nodes_and_ways

# Maps each fixed-format field to its regex and the rule reported when a value does not match.
_FORMATS = {
    "id": (INTEGER, "not_integer"),
    "lat": (DECIMAL_PATTERN, "not_decimal"),
    "lon": (DECIMAL_PATTERN, "not_decimal"),
    "uid": (INTEGER, "not_integer"),
    "changeset": (INTEGER, "not_integer"),
    "ref": (INTEGER, "not_integer"),
}

# Maps each child element field to the SQL expression for the array of its values.
_CHILD_FIELDS = {
    "ref": "if(kind = 'way', node_refs, NULL)",
    "k": "tags.k",
    "v": "tags.v",
}


def _violated_rule_sql(field: str, value_sql: str) -> str:
    """Build SQL that returns the rule a field's value violates, or null if the value is valid."""
    cases = ["WHEN kind != 'node' THEN NULL"] if field in ("lat", "lon") else []
    cases.append(f"WHEN {value_sql} IS NULL THEN 'missing'")
    if field in _FORMATS:
        pattern, rule = _FORMATS[field]
        cases.append(rf"WHEN {value_sql} NOT RLIKE r'\A{pattern}\z' THEN '{rule}'")
    return f"CASE {' '.join(cases)} END"


def first_failing_field() -> Column:
    """Return the XML name of an element's first invalid field, or null if the element is valid."""
    failure_conditions = {
        name_in_files(field): f"{_violated_rule_sql(field, field)} IS NOT NULL"
        for field in ATTRIBUTES
    }
    for field, array_sql in _CHILD_FIELDS.items():
        failure_conditions[field] = (
            f"exists({array_sql}, text -> {_violated_rule_sql(field, 'text')} IS NOT NULL)"
        )
    cases = " ".join(
        f"WHEN {condition} THEN '{field}'"
        for field, condition in failure_conditions.items()
    )
    return expr(f"CASE {cases} END")


def find_violations(elements: DataFrame) -> DataFrame:
    """Return one row per invalid field of a node or way. ``child_pos`` is -1 for the element's own attributes."""

    def field_check_sql(field: str, value_sql: str, position_sql: str) -> str:
        rule_sql = _violated_rule_sql(field, value_sql)
        return f"struct('{field}' AS field, {position_sql} AS child_pos, {rule_sql} AS rule, {value_sql} AS bad_value)"

    attribute_checks = ", ".join(
        field_check_sql(field, field, "-1") for field in ATTRIBUTES
    )
    child_checks = ", ".join(
        f"coalesce(transform({array_sql}, (text, index) -> {field_check_sql(field, 'text', 'index')}), array())"
        for field, array_sql in _CHILD_FIELDS.items()
    )
    return (
        filter_nodes_and_ways(elements)
        .filter(first_failing_field().isNotNull())
        .selectExpr(
            "element_pos",
            "kind",
            "id",
            f"inline(concat(array({attribute_checks}), {child_checks}))",
        )
        .filter("rule IS NOT NULL")
    )


def find_first_violation(elements: DataFrame) -> DataFrame:
    """Return one row stating whether all nodes and ways ``passed`` and, if not, the first invalid element and field."""
    validated = filter_nodes_and_ways(elements).withColumn(
        "field", first_failing_field()
    )
    first_violation = F.min(struct("element_pos", "kind", "id", "field")).alias("first")
    summary = validated.filter(col("field").isNotNull()).agg(first_violation)
    return summary.select(col("first").isNull().alias("passed"), "first.*")
