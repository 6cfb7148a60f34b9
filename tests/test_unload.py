"""Tests for writing XML extracts: table scan counts and handling of rows that violate key constraints."""

from pathlib import Path

import pytest

from streetmill.jobs import unload
from streetmill.sources.tables import Tables
from tests.support import write_tables


@pytest.mark.parametrize(("kind", "child_tables"), [("node", 1), ("way", 2)])
def test_start_and_end_tags_share_one_scan(spark, odd_dir, capsys, kind, child_tables):
    unload._build_element_lines(kind, Tables(spark, odd_dir)).explain("formatted")
    # Each child table adds one scan of the parent table to look up parent ids.
    assert capsys.readouterr().out.count(f"/{kind}s.parquet") == 1 + child_tables


def test_only_start_tags_are_sorted_as_text(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    assert (
        unload._build_element_lines("way", tables).dropna(subset="xml_text").count()
        == tables["ways"].count()
    )


def test_write_extract_handles_null_fields_duplicate_ids_and_orphan_rows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        nodes=[(1, None, 8.5, ""), (1, None, 8.5, ""), (None, 50.0)],
        nodes_tags=[
            (1, "a", ""),
            (1, "a", ""),
            (1, None, "b"),
            (1, "b", None),
            (None, "a", "b"),
            (9, "a", "b"),
        ],
        ways=[(1,), (2,)],
        ways_tags=[],
        ways_nodes=[(1, 7, 0), (1, None, 1), (1, 8, None), (9, 1, 0)],
    )
    extract = unload.write_extract(Tables(spark, data_dir), str(tmp_path / "out"))

    def read_element_lines(subdir):
        (file,) = Path(extract.folder, subdir).glob("part-*")
        return [
            line
            for line in file.read_text().splitlines()
            if not line.startswith(("<?xml", "<osm", "</osm"))
        ]

    duplicate_node_lines = (
        ['<node id="1" lon="8.5" user="">'] * 2
        + ['  <tag k="a" v=""/>'] * 2
        + ["</node>"] * 2
    )
    assert read_element_lines("nodes") == [
        '<node lat="50.0">',
        "</node>",
        *duplicate_node_lines,
    ]
    member_lines = ['  <nd ref="8"/>', '  <nd ref="7"/>', "  <nd/>"]
    assert read_element_lines("ways") == [
        '<way id="1">',
        *member_lines,
        "</way>",
        '<way id="2">',
        "</way>",
    ]
