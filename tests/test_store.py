"""Tests for versioned table commits, incremental updates and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from streetmill.errors import ConcurrentWriteError, StreetmillError
from streetmill.jobs.ingest import merge_extracts, merge_overlapping_extracts
from streetmill.jobs.tiles import read_tile, split_into_tiles
from streetmill.jobs.update import apply_edits, open_or_create_store
from streetmill.jobs.update_sql import UPSERT_NODE_EDITS, UPSERT_NODE_TAGS
from streetmill.sources.scratch import materialize, scratch_scope, shared_folder
from streetmill.sources.store import Change, TableStore, upsert
from streetmill.sources.tables import Tables
from streetmill.sources.versions import latest_version, new_version
from tests import by_hand
from tests.support import assert_matches_sql, assert_same_rows, read_table


def test_latest_version_is_found_for_any_version_count(spark, tmp_path):
    assert latest_version(spark, str(tmp_path)) is None
    for version_no in range(1, 19):
        with new_version(spark, str(tmp_path)) as version:
            version.notes["run"] = version_no
        assert (
            latest_version(spark, str(tmp_path)) == version
            and version.number == version_no
        )


def test_reads_are_consistent_before_and_after_compaction(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id int, text string")

    store = TableStore(spark, str(tmp_path), max_changes=3)
    store.commit({"t": create_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))})
    snapshot_df = store.read("t")
    store.commit({"t": upsert(create_df((1, "f"), (4, "g")), "id")})
    store.commit(
        {"t": Change(create_df((4, "h")), create_df((2, ""), (4, "")).select("id"))}
    )
    store.commit({"t": Change(create_df((2, "i")))})
    expected = [(1, "f"), (2, "i"), (3, "d"), (4, "h"), (None, "e")]
    assert_same_rows(TableStore(spark, str(tmp_path)).read("t"), expected)

    store.commit({"t": upsert(create_df((1, "j")), "id")})
    assert_same_rows(store.read("t"), [(1, "j"), *expected[1:]])
    assert store.folders_in_use() == {store.version.name}
    assert snapshot_df.filter("id = 1").count() == 2


def test_small_changes_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path), max_changes=3).commit(
        {"t": spark.range(200_000).selectExpr("id", "0 n")}
    )
    base_folder = store.version.name
    for i in range(1, 7):
        store.commit(
            {
                "t": upsert(
                    spark.range(i, 9, numPartitions=1).selectExpr("id", f"{i} n"), "id"
                )
            }
        )
    assert base_folder in store.folders_in_use() and len(store.folders_in_use()) <= 4
    assert_same_rows(
        store.read("t").filter("id < 10"), enumerate([0, 1, 2, 3, 4, 5, 6, 6, 6, 0])
    )


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path)).commit(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.commit({"a": spark.range(5), "b": failing_df})
    assert TableStore(spark, str(tmp_path)).read("a").count() == 1


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    first_writer.commit({"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit({"a": spark.range(2)})


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(StreetmillError, match="spark.checkpoint.dir"):
        shared_folder(Mock(**mock_config, **{"sparkContext.master": "yarn"}))


def test_updates_are_idempotent_and_independent_of_order_and_batching(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    edits_df = tables["node_edits"]
    fixes_df = tables["name_fixes"]
    store = open_or_create_store(str(tmp_path), tables["nodes"], tables["nodes_tags"])
    for batch_no in (2, 0, 1):
        apply_edits(store, edits_df.filter(col("edit_id") % 3 == batch_no), fixes_df)
    assert_matches_sql(store.read("nodes"), UPSERT_NODE_EDITS, odd_dir)
    assert_matches_sql(store.read("nodes_tags"), UPSERT_NODE_TAGS, odd_dir)

    version = store.version
    assert (
        apply_edits(
            open_or_create_store(str(tmp_path), tables["nodes"]), edits_df, fixes_df
        ).version
        == version
    )


def test_merging_extracts_is_idempotent(spark, odd_dir, tmp_path):
    merged_store = merge_extracts(Tables(spark, odd_dir)["raw_elements"], str(tmp_path))
    remerged_df = merge_overlapping_extracts(spark, str(tmp_path))
    assert_same_rows(
        remerged_df.select("element_pos", "copies"),
        merged_store.read("raw_elements").selectExpr("element_pos", "1L"),
    )
    elements = [
        row
        for row in read_table(odd_dir, "raw_elements")
        if row["kind"] in ("node", "way", "relation")
    ]
    assert_same_rows(
        merged_store.read("unusable"),
        [row for row in elements if by_hand.integer(row["id"]) is None],
    )


def test_read_tile_scans_only_its_partition(spark, odd_dir, tmp_path):
    tile_entries = (
        split_into_tiles(spark, odd_dir, str(tmp_path))
        .filter("tile_y = 0 AND tile_x = 0")
        .collect()
    )
    for name, df in read_tile(spark, str(tmp_path), 0, 0).items():
        ids = {entry.id for entry in tile_entries if name.startswith(entry.kind)}
        assert ids and all("tile_y=0/tile_x=0/" in file for file in df.inputFiles())
        assert_same_rows(
            df, [row for row in read_table(odd_dir, name) if row["id"] in ids]
        )
    assert all(df.isEmpty() for df in read_tile(spark, str(tmp_path), 77, 77).values())
