"""Tests for loading CSV exports. The invalid exports are synthetic."""

import bz2
import random

import pytest

from streetmill.errors import LoadError
from streetmill.jobs.load import check_csv_exports, load_csv_files, load_csv_to_tables
from streetmill.model import NODES_TAGS
from streetmill.sources import csv_files
from streetmill.sources.csv_files import read_csv_table, read_csv_tables
from streetmill.sources.csv_split import split_on_records
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables
from tests import by_hand
from tests.support import assert_same_rows, settings

FILES = {
    "nodes": 'timestamp,id,note,lat,lon,user,uid,version,changeset\r\n,1,x,1.5,north," a,""b"" ",,2,3\r\n',
    "ways": "id,user,uid,version,changeset,timestamp\n1,c\\,4,v,5,t\n",
    "nodes_tags": 'id,key,value,type\n,name,"two\nlines",regular\n',
    "ways_tags": "id,key,value,type\n1,name,,regular\n",
    "ways_nodes": "id,node_id,position\n",
}


def write_export(folder, **overrides):
    folder.mkdir()
    for table, text in (FILES | overrides).items():
        if text is not None:
            (folder / f"{table}.csv").write_bytes(text.encode())
    return str(folder)


def expected_verdicts(data_dir):
    return [
        (
            export_id,
            by_hand.verdict(files),
            sum(len(records[1:]) for records in files.values()),
        )
        for export_id, files in by_hand.csv_exports(data_dir).items()
    ]


def test_reports_first_validation_error_per_export(spark, data_dir):
    assert_same_rows(check_csv_exports(spark, data_dir), expected_verdicts(data_dir))


def test_splitting_large_exports_preserves_validation_results(
    spark, odd_dir, as_if_large
):
    expected = expected_verdicts(odd_dir)
    assert len({status for _, status, _ in expected}) == 6
    assert_same_rows(check_csv_exports(spark, odd_dir), expected)


def test_loads_valid_exports_and_rejects_invalid_ones(spark, data_dir, tmp_path):
    loaded = load_csv_to_tables(spark, data_dir, str(tmp_path))
    expected = [
        (export_id, table, *map(row.get, loaded.columns[2:]))
        for export_id, files in by_hand.csv_exports(data_dir).items()
        if by_hand.verdict(files) == "ok"
        for table, records in files.items()
        for row in by_hand.typed_records(records, table)
    ]
    assert_same_rows(loaded, expected)
    rejected = [row for row in expected_verdicts(data_dir) if row[1] != "ok"]
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("rejected_exports"), rejected
    )


def test_columns_are_mapped_by_header_and_tables_are_queryable(spark, tmp_path):
    output = str(tmp_path / "tables")
    load_csv_files(spark, write_export(tmp_path / "csv"), output)
    Tables(spark, output).register_views()
    assert_same_rows(
        spark.sql("SELECT * FROM nodes"), [(1, 1.5, None, ' a,"b" ', None, 2, 3, "")]
    )
    assert_same_rows(spark.sql("SELECT * FROM ways"), [(1, "c\\", 4, "v", 5, "t")])
    assert_same_rows(
        spark.sql("SELECT * FROM nodes_tags"), [(None, "name", "two\nlines", "regular")]
    )
    assert_same_rows(spark.sql("SELECT * FROM ways_tags"), [(1, "name", "", "regular")])


def test_load_overwrites_existing_tables_only_on_success(spark, tmp_path):
    output = str(tmp_path / "tables")
    load_csv_files(spark, write_export(tmp_path / "first"), output)
    error_cases = {
        "ways repeats 1 ids": {"ways": FILES["ways"] + "01,,,,,\n"},
        "ways_nodes.node_id is missing": {
            "ways_nodes": FILES["ways_nodes"] + "1,x,0\n"
        },
        "lacks the columns position": {"ways_nodes": "id,node_id\n"},
        "nodes.csv is missing": {"nodes": None},
    }
    for i, (message, overrides) in enumerate(error_cases.items()):
        with pytest.raises(LoadError, match=message):
            load_csv_files(
                spark, write_export(tmp_path / f"faulty{i}", **overrides), output
            )
    assert [way.id for way in Tables(spark, output)["ways"].collect()] == [1]

    load_csv_files(
        spark,
        write_export(tmp_path / "second", ways=FILES["ways"].replace("\n1", "\n2")),
        output,
    )
    assert [way.id for way in Tables(spark, output)["ways"].collect()] == [2]


def test_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    members_csv = FILES["ways_nodes"] + "".join(f"1,{i},{i}\n" for i in range(2000))
    source = write_export(
        tmp_path / "csv", ways_nodes=members_csv, nodes_tags=FILES["ways_tags"]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = read_csv_tables(spark, source, line_breaks=False)["ways_nodes"]
        node_partitions = df.selectExpr(
            "int(node_id)", "spark_partition_id()"
        ).collect()
    assert sorted(node_id for node_id, _ in node_partitions) == list(range(2000))
    assert len({partition_id for _, partition_id in node_partitions}) > 1


@pytest.mark.parametrize(
    "odd_value",
    ["plain", '5" disk', '"' + "\n" * 3000 + '"'],
    ids=["strict", "stray", "long"],
)
def test_splitting_large_multiline_file_preserves_rows(
    spark, tmp_path, monkeypatch, odd_value
):
    values = ['"a\r\n1,b,c,d\n\n""ä"""', '"\n"', "", '""'] * 60
    records = [
        f"{id},key,{value},type"
        for id, value in enumerate([odd_value, *values, odd_value])
    ]
    source = write_export(
        tmp_path / "csv", nodes_tags="\r\n".join(["id,key,value,type", *records])
    )
    unsplit_df = read_csv_tables(spark, source)["nodes_tags"]
    monkeypatch.setattr(csv_files, "MAX_TASK_BYTES", 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        split_df = read_csv_tables(spark, source)["nodes_tags"]
    assert_same_rows(split_df, unsplit_df)
    assert len(split_df.inputFiles()) > 4


@pytest.mark.parametrize(
    ("line_end", "block_bytes"), [("\n", 40), ("\r\n", 700), ("\r", 300)]
)
def test_splitting_randomly_quoted_file_preserves_rows(
    spark, tmp_path, line_end, block_bytes
):
    rng = random.Random(block_bytes)
    file = tmp_path / "loose.csv"
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        " ",
        "a",
        '5" pipe',
        "ü",
        "\\",
        "\r",
        "\n",
        line_end,
        line_end,
    ]
    body = "".join(rng.choices(tokens, k=8_000))
    file.write_bytes(
        f'{line_end}id,"long{line_end}name"{line_end}{body}a",b{line_end}last'.encode()
        + b"\xff"
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    ):
        split_dir = split_on_records(spark, str(file))
    schema = ", ".join(f"field{i} string" for i in range(30))
    reader = spark.read.schema(schema).options(header=True, escape='"', multiLine=True)
    unsplit_df = reader.csv(str(file))
    split_df = reader.csv(split_dir)
    assert len(split_df.inputFiles()) > 4 and unsplit_df.count() > 500
    assert_same_rows(split_df, unsplit_df)


@pytest.mark.parametrize("name", ["old [mac].csv", "old.csv.bz2"])
def test_file_with_cr_line_endings_is_split(spark, tmp_path, name):
    rng = random.Random(0)
    tags = [(str(id), '5" pipe', f"a,\n{rng.random()}", "") for id in range(12_000)]
    text = "".join(f'{id},{key},"{value}",\n' for id, key, value, _ in tags)
    content = f"id,key,value,type\n{text}".replace("\n", "\r").encode()
    (tmp_path / name).write_bytes(
        bz2.compress(content, 1) if name.endswith(".bz2") else content
    )
    df = read_csv_table(spark, str(tmp_path), NODES_TAGS, max_task_bytes=30_000)
    assert_same_rows(df, tags)
    assert len(df.inputFiles()) > 3


def test_large_files_are_split_and_small_file_is_read_in_place(spark, tmp_path):
    tags = [(str(id), '5" pipe', "one\ntwo", "regular") for id in range(301)]
    for start in range(0, len(tags), 100):
        records = (
            f'{id},{key},"{value}",{tag_type}'
            for id, key, value, tag_type in tags[start : start + 100]
        )
        (tmp_path / f"from{start}.csv").write_text(
            "\n".join(["id,key,value,type", *records])
        )
    df = read_csv_table(spark, str(tmp_path), NODES_TAGS, max_task_bytes=1_000)
    assert_same_rows(df, tags)
    assert [
        file.rsplit("/")[-1] for file in df.inputFiles() if file.endswith(".csv")
    ] == ["from300.csv"]


def test_crlf_file_is_not_split_on_bare_lf_in_unquoted_field(spark, tmp_path):
    tags = [(str(id), "note", "one\ntwo\nthree", "regular") for id in range(200)]
    (tmp_path / "tags.csv").write_bytes(
        "\r\n".join(["id,key,value,type", *map(",".join, tags)]).encode()
    )
    split_df = read_csv_table(spark, str(tmp_path), NODES_TAGS, max_task_bytes=500)
    assert_same_rows(read_csv_table(spark, str(tmp_path), NODES_TAGS), tags)
    assert_same_rows(split_df, tags)
    assert len(split_df.inputFiles()) > 4


@pytest.mark.parametrize(
    "text", ["\n" * 300, "\r" * 300, "a,b\n" * 50 + '1,"never closed']
)
def test_unsplittable_file_returns_original_path(spark, tmp_path, text):
    (tmp_path / "odd.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert split_on_records(spark, str(tmp_path / "odd.csv")) == str(
            tmp_path / "odd.csv"
        )
