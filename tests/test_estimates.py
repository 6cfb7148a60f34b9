"""Tests comparing sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

from streetmill.plans import estimates
from streetmill.plans.common_sql import ELEMENTS, TAGS, VALID_TIME
from streetmill.sources.store import TableStore
from tests.support import read_table, sorted_rows, run_sql

NON_NULL_TAGS = f"{TAGS} WHERE tag_key IS NOT NULL AND tag_value IS NOT NULL"


def assert_distinct_counts_are_close(estimated, exact):
    estimated, exact = sorted_rows(estimated), sorted_rows(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_unique_users_per_period_and_from_stored_sketches(
    spark, data_dir, tmp_path
):
    dated_elements = f"{ELEMENTS} WHERE uid IS NOT NULL AND {VALID_TIME}"
    exact_sql = f"""
        SELECT edited_at[:7], count(*), count(DISTINCT uid) FROM {dated_elements} GROUP BY 1
        UNION ALL SELECT edited_at[:4], count(*), count(DISTINCT uid) FROM {dated_elements} GROUP BY 1
        UNION ALL SELECT 'all', count(uid), count(DISTINCT uid) FROM {ELEMENTS}"""
    estimated_df = estimates.approx_unique_users(spark, data_dir, str(tmp_path))
    assert_distinct_counts_are_close(estimated_df, run_sql(exact_sql, data_dir))

    recent_df = (
        TableStore(spark, str(tmp_path))
        .read("monthly_users")
        .filter("month >= '2019-02'")
    )
    exact_sql = f"SELECT count(*), count(DISTINCT uid) FROM {dated_elements} AND edited_at >= '2019-02'"
    assert_distinct_counts_are_close(
        estimates.merge_user_sketches(recent_df), run_sql(exact_sql, data_dir)
    )


def test_approx_unique_users_is_zero_for_empty_input(spark, empty_dir):
    assert sorted_rows(estimates.approx_unique_users(spark, empty_dir)) == [
        ("all", 0, 0)
    ]


def test_approx_values_per_key(spark, large_dir, odd_dir):
    exact_sql = f"SELECT tag_key, count(*), count(DISTINCT tag_value) FROM {NON_NULL_TAGS} GROUP BY 1"
    for data_dir in (large_dir, odd_dir):
        assert_distinct_counts_are_close(
            estimates.approx_values_per_key(spark, data_dir),
            run_sql(exact_sql, data_dir),
        )


def test_approx_frequent_tags(spark, large_dir, odd_dir):
    for data_dir in (large_dir, odd_dir):
        exact_counts = Counter(
            sorted_rows(
                run_sql(f"SELECT tag_key, tag_value FROM {NON_NULL_TAGS}", data_dir)
            )
        )
        error_bound = exact_counts.total() / 1000
        estimated = {
            row[:2]: row.num
            for row in estimates.approx_frequent_tags(spark, data_dir).collect()
        }
        assert {
            tag for tag, count in exact_counts.items() if count >= 2 * error_bound
        } <= set(estimated)
        assert all(
            abs(num - exact_counts[tag]) <= error_bound <= exact_counts[tag]
            for tag, num in estimated.items()
        )


def test_approx_size_quantiles(spark, data_dir):
    tags = read_table(data_dir, "nodes_tags")
    observed = {
        "way_members": sorted(
            Counter(row["id"] for row in read_table(data_dir, "ways_nodes")).values()
        ),
        "node_tags": sorted(
            Counter(row["id"] for row in tags if row["id"] is not None).values()
        ),
        "value_length": sorted(
            len(row["tag_value"]) for row in tags if row["tag_value"] is not None
        ),
    }
    rows = estimates.approx_size_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == 15
    for measure, percentile, count, estimate in rows:
        values = observed[measure]
        assert count == len(values) and estimate in values
        assert bisect_right(values, estimate) >= (percentile - 0.5) / 100 * count
        assert bisect_left(values, estimate) <= (percentile + 0.5) / 100 * count
