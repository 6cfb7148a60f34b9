"""Tests for change file replication and the changed-tiles stream. All files and edits are synthetic, even malformed ones."""

import gzip
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from streetmill.cli import main
from streetmill.errors import ConcurrentWriteError
from streetmill.model import SCHEMAS
from streetmill.sources.change_files import write_change_files
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from streetmill.streaming.changed_tiles import (
    close_remaining_hours,
    publish_changed_tiles,
    published_rows,
)
from streetmill.streaming.final_results_sql import CHANGED_TILES
from streetmill.streaming.replication import replicate
from streetmill.streaming.runner import read_feed, replay_feed
from tests.support import assert_matches_sql, assert_same_rows, read_table, write_rows
from tests.test_streaming import remove_last_checkpoint_commit


def replace_invalid_xml_chars(text):
    return text and re.sub(
        r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "\N{REPLACEMENT CHARACTER}", text
    )


def test_edits_round_trip_through_change_files(spark, odd_dir, tmp_path):
    changes_dir = str(tmp_path / "change files")
    output_dir = str(tmp_path / "replica")
    edits = read_table(odd_dir, "node_edits")
    hours = sorted({edit["published_at"].timestamp() // 3600 for edit in edits})
    assert main(["publish", odd_dir, changes_dir, "--after", "40"]) == 0
    assert (
        len(
            replicate(
                spark, changes_dir, output_dir, after=40, files_per_batch=8
            ).recentProgress
        )
        >= len(hours) / 8
        > 2
    )
    remove_last_checkpoint_commit(output_dir)
    assert main(["replicate", changes_dir, output_dir]) == 0

    def to_replicated_edit(edit):
        return edit | {
            "sequence_no": 41 + hours.index(edit["published_at"].timestamp() // 3600),
            "edit_op": edit["edit_op"].replace("Delete", "modify"),
            "user_name": replace_invalid_xml_chars(edit["user_name"]),
            "edited_at": edit["edited_at"] and edit["edited_at"].replace(microsecond=0),
            "tags": [
                (
                    replace_invalid_xml_chars(tag and tag["k"]),
                    replace_invalid_xml_chars(tag and tag["v"]),
                )
                for tag in edit["tags"] or []
            ],
        }

    replicated_df = Tables(spark, output_dir)["edits"]
    expected = {edit["edit_id"]: to_replicated_edit(edit) for edit in edits}
    assert_same_rows(
        replicated_df,
        [tuple(map(edit.get, replicated_df.columns)) for edit in expected.values()],
    )
    with pytest.raises(ConcurrentWriteError, match="change file 41"):
        write_change_files(
            Tables(spark, odd_dir)["node_edits"].filter("edit_id = 0"),
            changes_dir,
            after=40,
        )


def test_replication_fails_on_missing_or_malformed_file_and_resumes_once_fixed(
    spark, tmp_path
):
    changes_dir = tmp_path / "changes"
    output_dir = str(tmp_path / "replica")
    changes_dir.mkdir()

    def build_change_xml(node_id):
        elements = f'<node id="{node_id}"><tag k="a" v="b"/></node><way id="9"><tag k="c"/></way><node id="-{node_id}"/>'
        return f"<osmChange><modify>{elements}</modify></osmChange>".encode()

    def assert_replication_fails(error_pattern, expected_ids):
        with pytest.raises(StreamingQueryException, match=error_pattern):
            replicate(spark, str(changes_dir), output_dir, files_per_batch=4)
        assert (
            sorted(
                edit.id
                for edit in Tables(spark, output_dir)["edits"]
                .filter("id > 0")
                .collect()
            )
            == expected_ids
        )

    files = {
        "000000001.osc": build_change_xml(1),
        "3.osc": build_change_xml(3)[:-4],
        "4.osc": b"<osmChange/>",
        "5.osc": build_change_xml("x"),
    }
    for name, data in files.items():
        (changes_dir / name).write_bytes(data)
    assert_replication_fails("change file 000000002 of .* is missing", [1])
    (changes_dir / "2.osc.gz").write_bytes(gzip.compress(build_change_xml(2)))
    assert_replication_fails("change file 000000003 of .* is malformed", [1, 2])
    (changes_dir / "3.osc").write_bytes(build_change_xml(3))
    assert_replication_fails(
        "change file 000000005 of .* has a node whose id is", [1, 2, 3]
    )
    (changes_dir / "5.osc").write_bytes(build_change_xml(5))
    replicate(spark, str(changes_dir), output_dir)
    expected = [
        row
        for seq in (1, 2, 3, 5)
        for row in ((seq, seq, [("a", "b")]), (seq, -seq, []))
    ]
    assert_same_rows(
        Tables(spark, output_dir)["edits"].select("sequence_no", "id", "tags"), expected
    )


def test_published_tiles_are_final_and_closed_hours_are_evicted_from_state(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    output_dir = str(tmp_path / "tiles")
    snapshots = []
    for feed in replay_feed(tables["node_edits"], str(tmp_path / "inbox"), 8):
        publish_changed_tiles(feed, tables["nodes"], output_dir).awaitTermination()
        remove_last_checkpoint_commit(output_dir)
        store = TableStore(spark, output_dir)
        open_hours = {edit.hour_start for edit in store.read("open_edits").collect()}
        snapshots.append(set(store.read("changed_tiles").collect()))
        assert len(open_hours) <= 2 and open_hours.isdisjoint(
            row.hour_start for row in snapshots[-1]
        )
    assert all(earlier < later for earlier, later in zip(snapshots, snapshots[1:]))
    for _ in range(2):
        close_remaining_hours(spark, output_dir)
    assert_matches_sql(published_rows(spark, output_dir), CHANGED_TILES, odd_dir)


def test_clock_skew_does_not_close_hours_and_redelivered_edits_count_once(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tiles")
    nodes_df = spark.sql("SELECT 1L AS id, 0.07D AS lat, -0.01D AS lon")

    def to_timestamp(minutes):
        return (
            None
            if minutes is None
            else datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)
        )

    def process_batch(*edits):
        rows = [
            {
                "edit_id": edit_id,
                "id": 1,
                "edited_at": to_timestamp(edit_minute),
                "published_at": to_timestamp(publish_minute),
            }
            for edit_id, edit_minute, publish_minute in edits
        ]
        write_rows(
            tmp_path / "feed" / f"{edits[0][0]}.parquet", SCHEMAS["node_edits"], rows
        )
        publish_changed_tiles(
            read_feed(spark, str(tmp_path / "feed")), nodes_df, output_dir
        ).awaitTermination()
        return published_rows(spark, output_dir)

    undated_row = ("undated", None, 1, -1, 3, 1, 1)
    expected_after_close = [
        undated_row,
        ("timely", to_timestamp(0), 1, -1, None, 2, 1),
        ("late", to_timestamp(0), 1, -1, 5, 1, 1),
    ]
    assert_same_rows(
        process_batch((1, 5, 6), (2, 60_000, 7), (3, None, 8)), [undated_row]
    )
    assert_same_rows(
        process_batch((4, 59, 69), (5, 59, 70), (1, 5, 6)), expected_after_close
    )
    assert_same_rows(
        process_batch((5, 59, 70), (3, None, 8), (1, 5, 6), (2, 60_000, 7)),
        expected_after_close,
    )
    for table, edit_id in {"stale_deliveries": 1, "open_edits": 2}.items():
        assert [
            edit.edit_id for edit in Tables(spark, output_dir)[table].collect()
        ] == [edit_id]
