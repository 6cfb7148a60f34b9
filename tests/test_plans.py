"""Tests for query plan properties that affect scalability on large and skewed tables."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, desc

from streetmill.catalog import discover_queries
from streetmill.operators import skew
from streetmill.operators.ordering import with_next, with_ordinal, with_running_totals
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize_with_count, scratch_scope
from tests.support import assert_same_rows, max_partition_share

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's intermediate writes and final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clean_tags",
        "shape_elements",
        "type_attributes",
        "explode_way_members",
        "normalize_phones",
        "validate_elements",
    ],
)
def test_cleaning_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "report_stored_tables",
            "duplicate_places",
            "nearest_accessible_cafe",
            "postcode_area_check",
        ),
        *("build_routing_graph", "check_address_streets", "evaluate_hours_by_region"),
        *(
            "check_road_crossings",
            "place_coverage_report",
            "way_neighbours_at_edit",
            "fetch_map_areas",
        ),
    ],
)
def test_queries_use_only_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


def test_top_n_uses_pushdown_and_avoids_global_sort(plan_of):
    plan = plan_of("top_amenities")
    assert (
        "EqualTo(tag_key,amenity)" in plan
        and "ReadSchema: struct<tag_key:string,tag_value:string>" in plan
    )
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("key", ["key", "nullif(key, -1) AS key"])
def test_salted_join_balances_duplicate_rows_and_null_keys(spark, lopsided, key):
    duplicates = lopsided.selectExpr(key)
    names = spark.range(-1, 900).selectExpr("id AS key", "string(id) AS name")
    unsalted = duplicates.join(names, "key", "left")
    salted = salted_join(duplicates, names, ["key"], "left")
    assert_same_rows(salted, unsalted)
    assert max_partition_share(salted) < 0.25 < 1 / 3 < max_partition_share(unsalted)


def test_salted_join_preserves_columns_of_any_name_and_type(spark, lopsided):
    extra_columns = [
        "array(map('step', step)) AS `a.b`",
        "parse_json('1') AS json",
        "'left' AS _lane",
    ]
    names = spark.range(-1, 1000).selectExpr("id AS key", "'right' AS _LANES")
    joined = salted_join(lopsided.selectExpr("*", *extra_columns), names, ["key"])
    assert (
        joined.columns == ["key", "step", "a.b", "json", "_lane", "_LANES"]
        and max_partition_share(joined) < 0.25
    )
    assert (
        joined.filter(
            "`a.b`[0].step = step AND _lane = 'left' AND _LANES = 'right'"
        ).count()
        == 30_000
    )


def test_heavy_keys_are_cached_until_scratch_folder_is_deleted(spark, lopsided):
    for _ in range(2):
        with scratch_scope(spark):
            skewed_keys = skew.heavy_keys(lopsided, ["key"])
            assert skew.heavy_keys(lopsided, ["key"]) is skewed_keys
            assert [row.key for row in skewed_keys.collect()] == [-1]


def test_with_next_distributes_skewed_group_across_partitions(lopsided):
    result = with_next(lopsided, ["key"], ["step"], ["step"])
    skewed_group = result.filter("key = -1").selectExpr(
        "step", "next.step AS next_step"
    )
    assert_same_rows(
        skewed_group, zip(range(0, 30_000, 3), [*range(3, 30_000, 3), None])
    )
    assert max_partition_share(skewed_group) < 0.25


def test_ordinals_and_running_totals_continue_across_range_partitions(lopsided):
    numbered = with_ordinal(lopsided, [desc("step")])
    assert (
        numbered.filter("ordinal = 29999 - step").count() == 30_000
        and max_partition_share(numbered) < 0.25
    )
    running_totals = with_running_totals(lopsided, ["step"], total=col("step"))
    assert running_totals.filter("total = step * (step + 1) / 2").count() == 30_000


def test_task_retries_do_not_affect_counts_or_ordinals(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = spark.range(0, 900, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    materialized_df, count = materialize_with_count(flaky_df)
    assert count == materialized_df.count() == 900
    assert with_ordinal(flaky_df, ["id"]).filter("ordinal = id").count() == 900
