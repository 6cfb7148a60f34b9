"""Tests for diffing snapshots and applying the resulting patches."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from streetmill.cli import main
from streetmill.errors import PatchError
from streetmill.jobs.compare import apply_patch, diff_map_snapshots, write_patch
from streetmill.model import NODES
from streetmill.operators import differences
from streetmill.operators.differences import (
    bag_difference,
    apply_difference,
    filter_mismatched_ranges,
    table_digest,
)
from streetmill.sources.tables import Tables
from tests.support import assert_same_rows, write_tables

SCHEMA = "id bigint, sign string, range string"


def test_diff_counts_duplicates_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(differences, "LEAF_ROWS", 4)
    monkeypatch.setattr(differences, "_COPIES_PER_ROW", 70)
    rng = random.Random(0)
    shared = [
        (rng.choice([5, rng.randrange(-300, 300)]), "a", rng.choice(["b", None]))
        for _ in range(900)
    ]
    old = shared + [
        (1, "x", None),
        (2, "", "x"),
        (None, "a", "b"),
        (-(2**63), "a", "b"),
        (3, "é", "b"),
    ]
    new = shared + [
        (1, None, "x"),
        (2, None, "x"),
        (2**63 - 1, "a", "b"),
        (3, "e\N{COMBINING ACUTE ACCENT}", "b"),
    ]
    new += [(5, "a", "b"), (290, "twice", None)] * 2
    before, after = Counter(old), Counter(new)
    old, new = (
        spark.createDataFrame(rows, SCHEMA).coalesce(2) for rows in (old, new[::-1])
    )
    diff = bag_difference(old, new)
    assert_same_rows(
        diff,
        [
            (*row, before[row], after[row])
            for row in (before - after) | (after - before)
        ],
    )
    assert_same_rows(apply_difference(old, diff), new)


@pytest.mark.parametrize("changed", [[], [17, 250_000, 250_001, 499_999]])
def test_unchanged_ranges_are_pruned_before_shuffle(spark, changed):
    # IDs form widely separated clusters.
    old = spark.range(500_000).selectExpr(
        "id + id div 200000 * 1000000000000 AS id", "id AS value"
    )
    new = old.withColumn(
        "value", when(col("value").isin(changed), -1).otherwise(col("value"))
    )
    combined = old.withColumn("sign", lit(-1)).union(new.withColumn("sign", lit(1)))
    candidates = filter_mismatched_ranges(combined, "id", "sign").collect()
    assert set(changed) <= {row.value for row in candidates} and len(
        candidates
    ) <= 300 * len(changed)


@pytest.mark.parametrize(
    "ids", ["id", "id + 9000000000", "id * id", "-1000 * id", "xxhash64(id)"]
)
def test_diff_scans_at_most_three_times_for_any_id_distribution(spark, ids):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    old = spark.range(0, 100_000, numPartitions=2).selectExpr(
        f"{ids} AS id", "id AS value"
    )
    outliers = [(None, -1), (None, -1), (2**63 - 1, -1), (-(2**63), -1)]
    new = old.filter("value != 777").union(
        spark.createDataFrame(outliers, "id bigint, value bigint").coalesce(1)
    )
    diff = bag_difference(old.mapInArrow(count_rows, old.schema), new)
    removed = (*old.filter("value = 777").first(), 1, 0)
    assert_same_rows(
        diff, [removed, *((*row, 0, count) for row, count in Counter(outliers).items())]
    )
    assert rows_read.value <= 3 * 100_000


def test_skewed_id_adjacent_to_change_is_pruned_before_shuffle(spark):
    old = spark.range(100_000).selectExpr(
        "if(id % 5 = 0, 500, id) + 9000000000 AS id", "id AS value"
    )
    combined = old.withColumn("sign", lit(-1)).union(
        old.filter("value != 501").withColumn("sign", lit(1))
    )
    candidates = filter_mismatched_ranges(combined, "id", "sign").collect()
    assert 501 in {row.value for row in candidates} and len(candidates) <= 300


def test_patch_rebuilds_new_snapshot_and_rejects_wrong_base(spark, odd_dir, tmp_path):
    snapshot, patch, rebuilt = (
        str(tmp_path / name) for name in ("snapshot", "patch", "rebuilt")
    )
    assert diff_map_snapshots(spark, odd_dir, str(tmp_path)).count() > 0
    assert main(["patch", odd_dir, patch, rebuilt]) == 0
    for name in ("nodes", "nodes_tags"):
        assert_same_rows(Tables(spark, rebuilt)[name], Tables(spark, snapshot)[name])
    with pytest.raises(PatchError, match="that the patch expects"):
        apply_patch(Tables(spark, rebuilt), patch, str(tmp_path / "twice"))
    assert (
        main(["diff", snapshot, rebuilt, patch, "--tables", "nodes", "nodes_tags"]) == 0
    )
    assert (
        Tables(spark, patch)["nodes"].count()
        == Tables(spark, patch)["nodes_tags"].count()
        == 0
    )


def test_digest_is_sensitive_to_duplicates_and_nulls_but_not_row_order(spark):
    def digest(*rows):
        return tuple(table_digest(spark.createDataFrame(list(rows), SCHEMA)))

    a, b = (1, "x", None), (None, "", "y")
    assert digest(a, b, b) == digest(b, a, b) and digest() == (0, 0, 0)
    assert len({digest(a, b, b), digest(a, a, b), digest((1, None, "x"), b, b)}) == 3


def test_patch_rejects_mirror_with_drift_in_unpatched_rows(spark, tmp_path):
    def make_snapshot(name, *nodes):
        return Tables(spark, write_tables(tmp_path / name, nodes=nodes))

    patch = str(tmp_path / "patch")
    mirror = tmp_path / "mirror"
    write_patch(
        make_snapshot("old", (1, 1.0), (2, 2.0)),
        make_snapshot("new", (1, 1.5), (2, 2.0)),
        patch,
        [NODES],
    )
    with pytest.raises(PatchError, match="the rows of nodes"):
        apply_patch(make_snapshot("drifted", (1, 1.0), (2, 2.5)), patch, str(mirror))
    assert not mirror.exists()
    rebuilt = apply_patch(
        make_snapshot("reordered", (2, 2.0), (1, 1.0)), patch, str(mirror)
    )
    assert_same_rows(rebuilt.read("nodes").select("id", "lat"), [(1, 1.5), (2, 2.0)])
