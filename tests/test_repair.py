"""Tests for how much data the repair job processes and how it handles key constraint violations."""

import pytest

from streetmill.jobs import repair
from streetmill.operators import skew
from streetmill.sources.tables import Tables
from tests.support import assert_same_rows, write_tables

NODES = [(id, 0.0, 0.0) for id in (1, 2, 3)]


@pytest.fixture
def repaired(spark, tmp_path):
    def run_repair(**tables):
        data_dir = write_tables(
            tmp_path / "in",
            **{"nodes": NODES, "nodes_tags": [], "ways_tags": [], **tables}
        )
        return repair.repair_tables(Tables(spark, data_dir), str(tmp_path / "out"))

    return run_repair


def test_renumbering_skips_members_of_valid_ways(spark, repaired, monkeypatch):
    inputs, original_renumber = [], repair._renumbered
    monkeypatch.setattr(
        repair,
        "_renumbered",
        lambda members: inputs.append(members) or original_renumber(members),
    )
    valid_members = [
        (id, position + 1, position) for id in range(1, 100) for position in range(3)
    ]
    store = repaired(
        ways=[(id,) for id in range(100)],
        ways_nodes=[(0, 2, 4), (0, 1, 9), *valid_members],
    )
    assert_same_rows(store.read("ways_nodes"), [(0, 2, 0), (0, 1, 1), *valid_members])
    assert spark.read.parquet(*inputs[0].inputFiles()).count() == 2


def test_skew_detection_does_not_recompute_duplicate_counts(
    repaired, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "heavy_keys", lambda df, *_: df.explain())
    repaired(ways=[(1,)], ways_nodes=[(1, 1, 0), (1, 2, 1)])
    tag_plans = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "tag_key" in plan
    ]
    assert len(tag_plans) == 2 and not any("Exchange" in plan for plan in tag_plans)


@pytest.mark.parametrize("large", [False, True])
def test_handles_null_fields_and_duplicate_ids(repaired, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    members = {
        1: [(1, 0), (2, 1)],
        2: [(1, 0), (2, None), (1, 2)],
        3: [(1, 0), (None, 1)],
        4: [(1, 0), (None, 0)],
        5: [(3, 0)],
        6: [(1, -1), (2, 1), (1, 2)],
        7: [(1, 0), *[(2, 1)] * 20],
        None: [(1, 0), (2, 1)],
    }
    store = repaired(
        nodes=[*NODES, (3, 0.0, 0.0)],
        ways=[(id,) for id in (1, *members, 8)],
        ways_nodes=[(id, *member) for id, rows in members.items() for member in rows],
    )
    valid = {1: [1, 1, 2, 2], 6: [1, 2, 1], 7: [1, 2]}
    assert_same_rows(
        store.read("ways_nodes"),
        [(id, node, pos) for id in valid for pos, node in enumerate(valid[id])],
    )
    removed = {2: "unordered", 3: "incomplete", 4: "unordered", 5: "unordered"}
    assert_same_rows(
        store.read("ways_quarantine").select("id", "outcome"),
        [*removed.items(), (8, "too_short"), (None, "too_short")],
    )
    quarantined = [
        (id, *member, "parent_removed") for id in removed for member in members[id]
    ]
    quarantined += [(None, *member, "orphan") for member in members[None]] + [
        (7, 2, 1, "repeat")
    ] * 19
    assert_same_rows(store.read("ways_nodes_quarantine"), quarantined)
