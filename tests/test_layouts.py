"""Tests for the two storage layouts used in place of database keys: the id index and bucketed tables."""

import random
import re
from pathlib import Path

import pytest

from streetmill.errors import LoadError, StreetmillError
from streetmill.jobs.colocate import write_bucketed_tables
from streetmill.jobs.fetch import ElementIndex, write_index
from streetmill.jobs.load import load_csv_files
from streetmill.model import MAP_TABLES
from streetmill.plans.integrity import check_foreign_keys
from streetmill.plans.report import cafe_opening_hours, cafe_wheelchair
from streetmill.sources import lookup
from streetmill.sources.lookup import Lookup
from streetmill.sources.tables import Tables, table_parts_by_key
from tests.support import assert_same_rows, settings, write_tables
from tests.test_load import FILES, write_export


def bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def ids_table(spark, ids):
    return spark.sql(
        f"SELECT bigint(id) FROM VALUES ({'), ('.join(map(str, ids))}) AS listed(id)"
    )


def test_lookup_reads_small_fraction_of_bytes_for_adjacent_and_scattered_ids(
    spark, tmp_path
):
    nodes_df = spark.range(2_000_000).selectExpr(
        "3 * id AS id", "rand(1) AS lat", "rand(2) AS lon", "id % 999 AS uid"
    )
    index = Lookup.open(str(tmp_path), nodes_df)
    stored_bytes = sum(
        file.stat().st_size for file in Path(index.folder).glob("rows/*.parquet")
    )
    for ids in (
        range(3_000_000, 3_000_060, 3),
        random.Random(0).sample(range(0, 6_000_000, 3), 20),
    ):
        # Disable vectored reads, which bypass the file system's byte counters.
        with settings(spark, {"parquet.hadoop.vectored.io.enabled": False}):
            bytes_before = bytes_read(spark)
            assert sorted(
                row.id for row in index.rows_for(ids_table(spark, ids)).collect()
            ) == sorted(ids)
        assert 0 < bytes_read(spark) - bytes_before < 0.05 * stored_bytes


def test_lookup_is_exact_for_skewed_ids_boundary_ids_and_large_batches(
    spark, tmp_path, monkeypatch
):
    for name, value in {"FILE_ROWS": 300, "GROUP_ROWS": 4, "MAX_SPANS": 900}.items():
        monkeypatch.setattr(lookup, name, value)
    boundary_ids = [-(2**63), 2**63 - 1]
    skewed_df = spark.range(-3_000, 3_000).selectExpr("if(id % 3 = 0, 7, id) AS id")
    index = Lookup.open(
        str(tmp_path), skewed_df.union(ids_table(spark, [*boundary_ids, "NULL"]))
    )
    stored_ids = [
        7 if id % 3 == 0 else id for id in range(-3_000, 3_000)
    ] + boundary_ids
    for ids in (
        [7, 7, "NULL"],
        boundary_ids,
        [9_999],
        ["NULL"],
        range(-4_000, 4_000, 10),
        range(-2_000, 4_000, 2),
    ):
        assert_same_rows(
            index.rows_for(ids_table(spark, ids)),
            [(id,) for id in stored_ids if id in ids],
        )
    assert len(index.rows_for(ids_table(spark, boundary_ids)).inputFiles()) == 2


def test_fetch_returns_complete_elements_regardless_of_other_requested_ids(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        nodes=[(1, 1.5, None, "ada", 7, 2, 9, "t"), (2,)],
        nodes_tags=[
            (1, "b", "\x00", None),
            (1, "city", "X", "addr"),
            (1, "b", None, None),
            (3, "a", "b", None),
        ],
        ways=[(1, None, None, "x", None, None)],
        ways_tags=[(1, "a", "b", "regular")] * 2,
        ways_nodes=[(1, 3, 1), (1, 1, 2), (1, 1, 0), (8, 1, 0)],
    )
    index = write_index(Tables(spark, data_dir), str(tmp_path / "index"))
    node = (
        "node",
        1,
        True,
        1.5,
        None,
        "ada",
        7,
        "2",
        9,
        "t",
        [("addr:city", "X"), ("b", "\x00")],
        [],
        [1, 8],
    )
    way = (
        "way",
        1,
        True,
        None,
        None,
        None,
        None,
        "x",
        None,
        None,
        [("a", "b")] * 2,
        [1, 3, 1],
        [],
    )
    empty_node = ("node", 2, True, *[None] * 7, [], [], [])
    missing_node = ("node", 3, False, *[None] * 9, [1])
    assert_same_rows(
        index.fetch([1, 1, 2, 3, None], [1]), [node, empty_node, missing_node, way]
    )
    assert_same_rows(
        index.fetch([1], with_their_ways=True),
        [node, way, ("way", 8, False, *[None] * 9, [])],
    )
    with pytest.raises(StreetmillError, match="no index"):
        ElementIndex(spark, data_dir)


def test_bucketed_tables_join_on_id_without_shuffle(
    spark, sample_dir, tmp_path, capsys
):
    output_dir = str(tmp_path / "it's bucketed")
    write_bucketed_tables(Tables(spark, sample_dir), output_dir, 5)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    # Only each query's small result set may still be shuffled, keyed by its output columns.
    expected_shuffles = {
        check_foreign_keys: [],
        cafe_wheelchair: ["tag_value"],
        cafe_opening_hours: ["opening_hours"],
    }
    for query, shuffle_keys in expected_shuffles.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            result_df = query(spark, output_dir)
            result_df.explain()
        plan = capsys.readouterr().out
        assert (
            "SortMergeJoin" in plan
            and re.findall(r"Exchange \w+\((\w+)", plan) == shuffle_keys
        )
        assert_same_rows(result_df, query(spark, sample_dir))


def test_skewed_and_null_ids_are_excluded_from_buckets(spark, tmp_path, as_if_large):
    tags = [([1, None, id][id % 3], "name", str(id), "regular") for id in range(600)]
    data_dir = write_tables(
        tmp_path, **{table.name: [] for table in MAP_TABLES} | {"nodes_tags": tags}
    )
    tables = write_bucketed_tables(
        Tables(spark, data_dir), str(tmp_path / "bucketed"), 3
    )
    bucketed_df, skewed_df = table_parts_by_key("id", tables, "nodes_tags")
    assert bucketed_df.count() == 200 and {row.id for row in skewed_df.collect()} == {
        1,
        None,
    }
    assert_same_rows(tables["nodes_tags"], tags)
    tables["nodes_tags"] = skewed_df
    assert table_parts_by_key("id", tables, "nodes_tags") == [skewed_df]


def test_bucketed_load_validates_keys_before_publishing(spark, tmp_path):
    output = str(tmp_path / "tables")
    load_csv_files(spark, write_export(tmp_path / "sound"), output, buckets=2)
    with pytest.raises(LoadError, match="ways repeats 1 ids"):
        load_csv_files(
            spark,
            write_export(tmp_path / "faulty", ways=FILES["ways"] + "01,,,,,\n"),
            output,
            buckets=2,
        )
    Tables(spark, output).register_views()
    assert_same_rows(
        spark.sql("SELECT id, tag_key FROM ways JOIN ways_tags USING (id)"),
        [(1, "name")],
    )
