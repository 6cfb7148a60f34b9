"""Tests for streaming queries with batched, late, duplicate and out-of-order input, and restarts between batches."""

import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streetmill.jobs.update import open_or_create_store
from streetmill.jobs.update_sql import UPSERT_NODE_EDITS, UPSERT_NODE_TAGS
from streetmill.model import MAP_TABLES, SCHEMAS
from streetmill.operators.shaping import to_export_format, stack_tables
from streetmill.sources import lookup
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from streetmill.streaming import activity, alerts, current_state, intake
from streetmill.streaming import final_results_sql as sql
from streetmill.streaming.runner import (
    read_appended_rows,
    read_feed,
    deduplicate_within_partitions,
)
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    check_each,
    read_table,
    write_rows,
)


def remove_last_checkpoint_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


def test_results_are_independent_of_batching_order_and_restarts(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    nodes_df = tables["nodes"]
    tags_df = tables["nodes_tags"]
    fixes_df = tables["name_fixes"]
    streams = {
        "edit_tags": (intake.keep_edit_tags, [fixes_df], sql.CLEAN_EDIT_TAGS),
        "latest_nodes": (current_state.keep_latest_nodes, [], sql.LATEST_NODES),
        "amenity_counts": (
            current_state.keep_amenity_counts,
            [nodes_df, tags_df],
            sql.AMENITY_COUNTS,
        ),
        "hourly_edits": (activity.keep_hourly_edits, [], sql.HOURLY_EDITS),
        "sessions": (activity.keep_edit_sessions, [], sql.EDIT_SESSIONS),
        "conflicts": (alerts.alert_on_conflicts, [], sql.EDIT_CONFLICTS),
        "moved_nodes": (alerts.alert_on_moves, [nodes_df], sql.MOVED_NODES),
    }
    edits = read_table(odd_dir, "node_edits")
    batches_by_run = [[edits[0::3]], [edits[1::3], edits[2::3] + edits[:30]]]

    def check_stream(name):
        start_query, static_dfs, expected_sql = streams[name]
        feed_dir = tmp_path / f"{name}-feed"
        output_dir = str(tmp_path / name)
        for run_no, batches in enumerate(batches_by_run):
            for batch_no, rows in enumerate(batches):
                file = feed_dir / f"{run_no}-{batch_no}.parquet"
                write_rows(file, SCHEMAS["node_edits"], rows)
                # Backdate later runs' files, as if written months before being moved into the feed directory.
                os.utime(file, (0, file.stat().st_mtime - run_no * 90 * 86400))
            start_query(
                read_feed(spark, str(feed_dir), files_per_batch=1),
                *static_dfs,
                output_dir,
            ).awaitTermination()
            remove_last_checkpoint_commit(output_dir)
        store = TableStore(spark, output_dir)
        result_df = (
            store.read(name)
            if store.version
            else read_appended_rows(spark, output_dir, intake.EDIT_TAGS_SCHEMA)
        )
        assert_matches_sql(result_df, expected_sql, odd_dir)

    check_each(check_stream, streams)


def test_streaming_upsert_matches_batch_upsert(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    edits = read_table(odd_dir, "node_edits")
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "copy")
    for batch_no, rows in enumerate([edits[::2], edits[1::2], edits[:20]]):
        write_rows(feed_dir / f"{batch_no}.parquet", SCHEMAS["node_edits"], rows)
        store = open_or_create_store(output_dir, tables["nodes"], tables["nodes_tags"])
        current_state.keep_map_current(
            read_feed(spark, str(feed_dir)), store, tables["name_fixes"]
        ).awaitTermination()
        remove_last_checkpoint_commit(output_dir)
    assert_matches_sql(Tables(spark, output_dir)["nodes"], UPSERT_NODE_EDITS, odd_dir)
    assert_matches_sql(
        Tables(spark, output_dir)["nodes_tags"], UPSERT_NODE_TAGS, odd_dir
    )


def test_lookup_by_id_prunes_node_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "FILE_ROWS", 100)
    node_lookup = lookup.Lookup.open(
        str(tmp_path), spark.range(10_000).selectExpr("id", "-id AS version_no")
    )
    matched_df = node_lookup.rows_for(spark.range(10))
    assert_same_rows(matched_df, [(id, -id) for id in range(10)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 1_500


def test_skewed_edit_id_is_deduplicated_to_one_row_per_partition(spark):
    edits_df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS edit_id"
    )
    counts_df = deduplicate_within_partitions(edits_df).selectExpr(
        "count_if(edit_id = -1)", "count_if(edit_id > 0)"
    )
    assert_same_rows(counts_df, [(2, 60_000)])


def test_late_edit_merges_two_published_sessions(spark, tmp_path):
    def to_timestamp(minutes):
        return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)

    def process_batch(*edits):
        rows = [
            {"edit_id": minutes, "id": id, "uid": 9, "edited_at": to_timestamp(minutes)}
            for minutes, id in edits
        ]
        write_rows(
            tmp_path / "feed" / f"{edits[0][0]}.parquet", SCHEMAS["node_edits"], rows
        )
        output_dir = str(tmp_path / "out")
        activity.keep_edit_sessions(
            read_feed(spark, str(tmp_path / "feed")), output_dir
        ).awaitTermination()
        return TableStore(spark, output_dir).read("sessions")

    unaffected_session = (9, to_timestamp(200), to_timestamp(200), 1, 1)
    assert_same_rows(
        process_batch((10, 1), (70, 1), (75, 2), (200, 1)),
        [
            (9, to_timestamp(10), to_timestamp(10), 1, 1),
            (9, to_timestamp(70), to_timestamp(75), 2, 2),
            unaffected_session,
        ],
    )
    assert_same_rows(
        process_batch((40, 3), (5, 1)),
        [(9, to_timestamp(5), to_timestamp(75), 5, 3), unaffected_session],
    )


def test_each_xml_file_is_appended_exactly_once(spark, odd_dir, tmp_path):
    elements = by_hand.extract(odd_dir)
    xml_texts = [
        row["xml_text"]
        for row in read_table(odd_dir, "extract_xml")
        if elements[row["element_pos"]] is not None
    ]
    random.Random(1).shuffle(xml_texts)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for file_no in range(2):
        (input_dir / f"{file_no}.osm").write_bytes(
            f"<osm>{''.join(xml_texts[file_no::2])}</osm>".encode()
        )
        intake.watch_extracts(
            str(input_dir), Tables(spark, odd_dir)["name_fixes"], output_dir
        ).awaitTermination()
        remove_last_checkpoint_commit(output_dir)

    store = TableStore(spark, output_dir)
    appended_df = to_export_format(
        stack_tables({table.name: store.read(table.name) for table in MAP_TABLES})
    )
    expected = by_hand.expected_export_rows(
        by_hand.extract(odd_dir, "node", "way").values(), by_hand.name_fixes(odd_dir)
    )
    assert_same_rows(appended_df, expected)


@pytest.mark.parametrize("text", ['<osm><node id="1"/>', "<osm><bou"])
def test_truncated_file_fails_stream_before_commit(spark, odd_dir, tmp_path, text):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The XML is intentionally truncated.
    (input_dir / "cut [1].osm").write_text(text)
    with pytest.raises(StreamingQueryException, match="cut short"):
        intake.watch_extracts(
            str(input_dir), Tables(spark, odd_dir)["name_fixes"], output_dir
        ).awaitTermination()
    assert TableStore(spark, output_dir).version is None


def test_streaming_ingest_matches_export_and_is_idempotent(spark, sample_dir, tmp_path):
    elements = by_hand.extract(sample_dir, "node", "way").values()
    expected = by_hand.expected_export_rows(elements, by_hand.name_fixes(sample_dir))
    for _ in range(2):
        assert_same_rows(
            intake.stream_xml_ingest(spark, sample_dir, str(tmp_path)), expected
        )
