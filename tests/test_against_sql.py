"""Compare every query that has reference SQL with DuckDB on the same tables, and run all queries on empty tables."""

import importlib
import pkgutil

import pytest

from streetmill.catalog import QUERY_PACKAGES, discover_queries
from streetmill.plans import common_sql
from tests.support import assert_matches_sql, run_checks_concurrently

QUERIES = discover_queries()
SQL_MODULES = [
    importlib.import_module(module.name)
    for package in QUERY_PACKAGES
    for module in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    if module.name.endswith("_sql")
]
SQL = {
    name: getattr(module, constant)
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, constant := name.removeprefix("stream_").upper())
}

SIZE_DEPENDENT_QUERIES = """
    cafe_opening_hours cafe_wheelchair check_address_streets check_coordinates clean_tags duplicate_places
    frequent_key_sets name_variants nearest_accessible_cafe node_version_history places_table postcode_area_check
    report_stored_tables sample_with_way_nodes search_tags shape_elements split_into_tiles stream_edit_conflicts
    stream_edit_sessions stream_hourly_edits stream_moved_nodes tag_changes top_amenities_per_postcode
    upsert_node_tags way_geometries wheelchair_by_amenity write_tables_to_xml
    audit_key_collisions build_routing_graph export_geojson repair_stored_tables stream_amenity_counts
    check_bucketed_keys check_road_crossings diff_map_snapshots fetch_elements_by_id report_bucketed_tables
    way_neighbours_at_edit fetch_map_areas apply_map_patch
""".split()

# Expected row counts for queries without reference SQL that still return rows on empty tables.
SUMMARY_ROWS = {
    "approx_unique_users": 1,
    "export_with_validation": 1,
    "extract_to_report": 5,
    "extract_to_report_legacy": 5,
}


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def run_check(request, outcomes, name):
    """Run a test's check for its query. Small queries are latency-bound, so the first case runs all concurrently."""

    def run(check):
        test_func = request.function
        if test_func not in outcomes:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is test_func
            ]
            outcomes[test_func] = run_checks_concurrently(
                check, [case.callspec.params["name"] for case in cases]
            )
        outcomes[test_func][name].result()

    return run


def sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), SQL[name], data_dir
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, run_check):
    run_check(sql_check(spark, sample_dir))


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, run_check):
    run_check(sql_check(spark, odd_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_plans_for_large_tables_and_skewed_keys(
    spark, odd_dir, run_check, as_if_large
):
    run_check(sql_check(spark, odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, run_check):
    def check(name):
        result = QUERIES[name](spark, empty_dir)
        if name in SQL:
            assert_matches_sql(result, SQL[name], empty_dir)
        else:
            assert len(result.collect()) == SUMMARY_ROWS.get(name, 0)

    run_check(check)


def test_every_reference_sql_statement_has_a_query():
    statements = {
        statement
        for module in SQL_MODULES
        for constant, statement in vars(module).items()
        if constant.isupper()
        and not constant.startswith("_")
        and not hasattr(common_sql, constant)
    }
    assert statements == set(SQL.values())
