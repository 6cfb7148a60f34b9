"""Tests for jobs that read XML, checked against a per-element reference implementation in plain Python."""

import csv
from pathlib import Path
from xml.etree import ElementTree

import pytest

from streetmill.jobs import chain
from streetmill.jobs.export import (
    export_with_validation,
    export_xml_to_csv,
    export_xml_to_csv_legacy,
)
from streetmill.jobs.ingest import ingest_with_quarantine
from streetmill.jobs.sample import sample_xml_extract
from streetmill.jobs.unload import write_tables_to_xml
from streetmill.jobs.unload_sql import WRITE_TABLES_TO_XML
from streetmill.plans.cleaning import scan_xml_elements
from streetmill.plans.report_sql import REPORT_STORED_TABLES
from streetmill.sources.store import TableStore
from streetmill.sources.versions import current_folder, latest_version
from streetmill.streaming.intake import stream_xml_ingest
from tests import by_hand
from tests.odd_map import NAME_FIXES
from tests.support import assert_matches_sql, assert_same_rows, read_table, write_tables

KINDS = ("node", "way", "relation")
VALID_NODE = '<node id="1" lat="1" lon="2.5" user="" uid="3" version="x" changeset="4" timestamp=""/>'


def loaded_tables(data_dir, legacy=False):
    """Build the five typed tables from the latest valid elements. Legacy rules require only a valid id."""
    elements = by_hand.extract(data_dir)
    loaded_elements = [
        elements[position]
        for position, status in by_hand.statuses(elements, legacy).items()
        if status == "loaded"
    ]
    tables = {name: [] for name in by_hand.HEADERS}
    for row in by_hand.table_rows(
        loaded_elements, by_hand.name_fixes(data_dir), legacy
    ):
        table = row.pop("table_name")
        fields = ["" if value is None else str(value) for value in row.values()]
        (typed_record,) = by_hand.typed_records([list(row), fields], table)
        tables[table].append(list(typed_record.values()))
    return tables


def assert_report_matches_tables(report, tables, base_dir):
    nodes_without_versions = [node[:5] for node in tables["nodes"]]
    expected_dir = write_tables(
        base_dir / "expected", **(tables | {"nodes": nodes_without_versions})
    )
    assert_matches_sql(report, REPORT_STORED_TABLES, expected_dir)


def test_scan_matches_strict_xml_parser(spark, data_dir, caplog):
    expected = [
        (
            position,
            element.tag,
            *map(element.get, by_hand.ATTRIBUTES),
            by_hand.children(element, "tag", "k", "v"),
            [ref for (ref,) in by_hand.children(element, "nd", "ref")],
            by_hand.children(element, "member", "type", "ref", "role"),
        )
        for position, element in by_hand.extract(data_dir, *KINDS).items()
    ]
    assert_same_rows(scan_xml_elements(spark, data_dir), expected)
    assert f"{list(by_hand.extract(data_dir).values()).count(None)} rows" in caplog.text


@pytest.mark.parametrize("export", [export_xml_to_csv, export_xml_to_csv_legacy])
def test_export_writes_standard_csv(spark, data_dir, tmp_path, export):
    elements = by_hand.extract(data_dir, "node", "way").values()
    fixes = by_hand.name_fixes(data_dir)
    legacy = export is export_xml_to_csv_legacy
    assert_same_rows(
        export(spark, data_dir, str(tmp_path)),
        by_hand.expected_export_rows(elements, fixes, legacy),
    )

    written_rows = []
    for table, expected_header in by_hand.HEADERS.items():
        for part_file in Path(
            current_folder(spark, str(tmp_path)), f"{table}.csv"
        ).glob("*.csv"):
            with part_file.open(newline="", encoding="utf-8") as file:
                header, *records = csv.reader(file, strict=True)
            assert header == expected_header
            written_rows += [(table, *record) for record in records]
    expected_rows = by_hand.table_rows(elements, fixes, legacy)
    assert_same_rows(
        written_rows,
        [
            ["" if value is None else str(value) for value in row.values()]
            for row in expected_rows
        ],
    )


def test_validation_reports_first_invalid_element_and_writes_nothing(
    spark, data_dir, tmp_path
):
    elements = by_hand.extract(data_dir, "node", "way").items()
    failures = [
        (False, position, e.tag, e.get("id"), field)
        for position, e in elements
        if (field := by_hand.first_invalid_field(e))
    ]
    assert_same_rows(
        export_with_validation(spark, data_dir, str(tmp_path)), failures[:1]
    )
    assert not list(tmp_path.iterdir())


def test_validation_exports_valid_extract(spark, tmp_path):
    # The last row is intentionally truncated.
    extract = [(1, VALID_NODE), (2, "<relation/>"), (3, "<node")]
    data_dir = write_tables(tmp_path / "in", extract_xml=extract, name_fixes=NAME_FIXES)
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        export_with_validation(spark, data_dir, output_dir),
        [(True, None, None, None, None)],
    )
    assert {
        table_dir.stem
        for table_dir in Path(current_folder(spark, output_dir)).iterdir()
    } == set(by_hand.HEADERS)


@pytest.mark.parametrize(
    "query",
    [scan_xml_elements, export_xml_to_csv, export_xml_to_csv_legacy, stream_xml_ingest],
)
def test_reads_only_top_level_elements(spark, tmp_path, query):
    extract = enumerate(
        [
            '<note><node id="99"/></note>',
            '<way id="2"><node id="98"/></way>',
            '<node id="1"/>',
        ]
    )
    data_dir = write_tables(tmp_path, extract_xml=extract, name_fixes=[])
    assert_same_rows(query(spark, data_dir).select("id"), [("1",), ("2",)])


def test_sample_takes_every_thirtieth_element(spark, data_dir):
    elements = by_hand.extract(data_dir, *KINDS).values()
    summaries = [
        (
            ordinal,
            element.tag,
            element.get("id"),
            *(len(element.findall(name)) for name in ("tag", "nd", "member")),
        )
        for ordinal, element in enumerate(elements)
    ]
    assert_same_rows(sample_xml_extract(spark, data_dir), summaries[::30])


def test_ingest_accounts_for_every_row(spark, data_dir, tmp_path):
    elements = by_hand.extract(data_dir)
    fixes = by_hand.name_fixes(data_dir)
    statuses = by_hand.statuses(elements)
    expected_audit_rows = []
    for position, element in elements.items():
        status, counts = statuses[position], (0, 0)
        if status == "loaded":
            member_count = len(element.findall("nd")) if element.tag == "way" else 0
            counts = (len(list(by_hand.cleaned_tags(element, fixes))), member_count)
        id = int(element.get("id")) if status in ("loaded", "superseded") else None
        expected_audit_rows.append(
            (position, status, getattr(element, "tag", None), id, *counts)
        )
    assert_same_rows(
        ingest_with_quarantine(spark, data_dir, str(tmp_path)), expected_audit_rows
    )

    store = TableStore(spark, str(tmp_path))
    for name, expected in loaded_tables(data_dir).items():
        assert_same_rows(store.read(name), expected)
    xml_rows = [
        (row["element_pos"], row["xml_text"])
        for row in read_table(data_dir, "extract_xml")
    ]
    quarantined_rows = [
        (position, statuses[position], text)
        for position, text in xml_rows
        if statuses[position] not in ("loaded", "skipped")
    ]
    assert_same_rows(store.read("quarantine"), quarantined_rows)


def test_pipeline_resumes_after_interruption_and_skips_completed_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("streetmill.jobs.load.load_blockers", raise_interrupted)
        chain.extract_to_report(spark, data_dir, output_dir)
    assert latest_version(spark, f"{output_dir}/tables") is None

    monkeypatch.setattr(chain, "triage", raise_interrupted)
    monkeypatch.setattr(chain, "export_elements", raise_interrupted)
    assert_report_matches_tables(
        chain.extract_to_report(spark, data_dir, output_dir),
        loaded_tables(data_dir),
        tmp_path,
    )


def test_legacy_pipeline_report_matches_legacy_tables(spark, data_dir, tmp_path):
    tables = loaded_tables(data_dir, legacy=True)
    report_df = chain.extract_to_report_legacy(spark, data_dir)
    has_anonymous_user = None in [node[4] for node in tables["nodes"]] + [
        way[2] for way in tables["ways"]
    ]
    anonymous_count_expr = f"int({has_anonymous_user} AND section = 'unique_users')"
    adjusted_report_df = report_df.selectExpr(
        "section", "label", "detail", f"num - {anonymous_count_expr} AS num"
    )
    assert_report_matches_tables(adjusted_report_df, tables, tmp_path)


def test_pipeline_reruns_when_input_changes(spark, tmp_path):
    def get_reported_node_count(*xml_texts):
        data_dir = write_tables(
            tmp_path / "in", extract_xml=enumerate(xml_texts), name_fixes=[]
        )
        report_df = chain.extract_to_report(spark, data_dir, str(tmp_path / "out"))
        return report_df.filter("section = 'node_count'").first().num

    assert get_reported_node_count(VALID_NODE) == 1
    assert (
        get_reported_node_count(VALID_NODE, VALID_NODE.replace('id="1"', 'id="2"')) == 2
    )


def test_written_extract_is_well_formed_xml_with_large_elements(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        nodes=[(1, 1e-7, None, "a\u2028</node>"), (2,)],
        nodes_tags=[(1, f"key{i}", "two\nlines") for i in range(3000)],
        ways=[(1,)],
        ways_tags=[(1, "street", "", "addr")],
        ways_nodes=[(1, i % 7, i) for i in range(150_000)],
    )
    output_dir = str(tmp_path / "out")
    assert_matches_sql(
        write_tables_to_xml(spark, data_dir, output_dir), WRITE_TABLES_TO_XML, data_dir
    )
    roots = [
        ElementTree.parse(file).getroot()
        for file in Path(current_folder(spark, output_dir)).glob("*/part-*")
    ]
    written_elements = [
        (element.tag, element.get("lat"), len(element))
        for root in roots
        for element in root
    ]
    assert_same_rows(
        written_elements,
        [("node", "0.0000001", 3000), ("node", None, 0), ("way", None, 150_001)],
    )
