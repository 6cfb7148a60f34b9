"""End-to-end CLI tests on a small synthetic OSM extract."""

import pytest

from streetmill.cli import main
from streetmill.model import MAP_TABLES
from streetmill.sources.store import TableStore
from streetmill.sources.versions import latest_version
from tests.support import assert_same_rows, write_tables

EDIT = 'version="1" changeset="100" timestamp="2017-01-01T10:00:00Z"'
EXTRACT = f"""<?xml version="1.0" encoding="ISO-8859-1"?>
<osm version="0.6">
  <bounds minlat="49.4" minlon="8.4" maxlat="49.6" maxlon="8.6"/>
  <!-- <node id="3"/> --> <?editor <node id="4"/>?> <![CDATA[<node id="5"/>]]>
  <node id="1" lat="49.48" lon="8.46" user="jörg" uid="10" {EDIT}>
    <tag k="amenity" v="cafe"/> <tag k="cuisine" v="cafe"/> <tag k="name" v="Grimminger"/>
    <tag k="opening_hours" v="0:00-24:00"/> <tag k="wheelchair" v="yes"/>
  </node>
  <node id="2" lat="49.49" lon="8.47" user="ada" uid="11" {EDIT}>
    <tag k="amenity" v="restaurant"/> <tag k="wheelchair" v="limited"/> <tag k="toilets:wheelchair" v="no"/>
    <tag k="phone" v="+49 621 123456"/> <tag k="addr:postcode" v="68159"/> <tag k="name" v="A &amp; B"/>
  </node>
  <node id="5000000000" lat="49.5" lon="8.48" {EDIT}/>
  <way id="1" user="ada" uid="11" {EDIT}>
    <nd ref="1"/> <nd ref="2"/> <tag k="postal_code" v="68161"/> <nd ref="99"/> <nd ref="1"/>
  </way>
  <relation id="7" user="rel" uid="12" {EDIT}>
    <member type="way" ref="1" role="outer"/> <tag k="name" v="Grimminger"/>
  </relation>
</osm>
"""


@pytest.fixture
def at(spark, tmp_path):
    (tmp_path / "map.osm").write_text(EXTRACT, encoding="iso-8859-1")
    return lambda name: str(tmp_path / name)


@pytest.mark.parametrize(
    ("flags", "name", "users", "node_tags", "positions"),
    [
        ([], "Grimminger Bäckerei", 2, 10, [0, 1, 2, 3]),
        (["--legacy"], "", 3, 9, [0, 1, 1, 1]),
    ],
)
def test_export_load_and_report(spark, at, flags, name, users, node_tags, positions):
    assert main(["export", at("map.osm"), at("csv"), *flags]) == 0
    assert main(["load", at("csv"), at("tables")]) == 0
    assert main(["report", at("tables"), "--save", at("report"), *flags]) == 0

    members_df = TableStore(spark, at("tables")).read("ways_nodes").drop("id")
    assert_same_rows(members_df, zip([1, 2, 99, 1], positions))
    assert_same_rows(
        TableStore(spark, at("report")).read("report").filter("section != 'top_keys'"),
        [
            ("node_count", None, None, 3),
            ("way_count", None, None, 1),
            ("unique_users", None, None, users),
            ("node_tag_count", None, None, node_tags),
            ("total_contributions", None, None, 4),
            ("top_contributors", "ada", None, 2),
            ("top_contributors", "jörg", None, 1),
            ("top_contributors", "", None, 1),
            ("top_amenities", "cafe", None, 1),
            ("top_amenities", "restaurant", None, 1),
            ("top_names", name, None, 1),
            ("top_postal_codes", "68161", None, 1),
            ("opening_hours_counts", "24/7", None, 1),
            ("cafe_opening_hours", name, "24/7", None),
            ("cafe_wheelchair", "yes", None, 2),
            ("restaurant_wheelchair", "limited", None, 1),
            ("restaurant_wheelchair", "no", None, 1),
        ],
    )


def test_validation_error_fails_export_and_preserves_previous_version(
    spark, at, capsys
):
    assert main(["sample", at("map.osm"), at("sample"), "--step", "3"]) == 0
    assert main(["export", at("sample"), at("csv"), "--validate"]) == 0
    previous_version = latest_version(spark, at("csv"))
    assert main(["export", at("map.osm"), at("csv"), "--validate"]) == 1
    assert (
        "node '5000000000' has a missing or malformed 'user'" in capsys.readouterr().err
    )
    assert latest_version(spark, at("csv")) == previous_version


def test_audit(spark, at):
    assert main(["audit", at("map.osm"), "--save", at("audit")]) == 0
    assert_same_rows(
        TableStore(spark, at("audit"))
        .read("audit")
        .select("audit", "id", "v", "proposed"),
        [
            ("name", "1", "Grimminger", "Grimminger Bäckerei"),
            ("name", "7", "Grimminger", "Grimminger Bäckerei"),
            ("phone", "2", "+49 621 123456", "(+49) 621 123456"),
            ("hours", "1", "0:00-24:00", "24/7"),
            ("postcode", None, "68159", None),
        ],
    )


def test_named_queries_run_on_ingested_tables(at, capsys):
    assert main(["ingest", at("map.osm"), at("tables")]) == 0
    assert "invalid" in capsys.readouterr().out
    assert main(["query", "places_table", at("tables"), "--output", at("places")]) == 0
    assert "(+49) 621 123456" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "evaluate_opening_hours",
                at("tables"),
                "--moments",
                "2031-01-02T03:04",
            ]
        )
        == 0
    )
    assert "2031-01-02T03:04|  open" in capsys.readouterr().out


def test_chain(at, capsys):
    assert main(["chain", at("map.osm"), at("run")]) == 0
    assert "Grimminger Bäckerei" in capsys.readouterr().out


def test_legacy_chain_matches_separate_export_load_and_report(spark, at):
    assert main(["chain", at("map.osm"), at("run"), "--legacy"]) == 0
    assert main(["export", at("map.osm"), at("csv"), "--legacy"]) == 0
    assert main(["load", at("csv"), at("tables"), "--legacy"]) == 0
    assert main(["report", at("tables"), "--save", at("report"), "--legacy"]) == 0
    chain_report_df = TableStore(spark, at("run/report")).read("report")
    assert_same_rows(chain_report_df, TableStore(spark, at("report")).read("report"))
    assert_same_rows(
        chain_report_df.filter("section IN ('node_count', 'unique_users')").select(
            "num"
        ),
        [(3,), (3,)],
    )


def test_preview_accepts_old_and_new_names(at, capsys):
    assert main(["preview", at("map.osm"), "Grimminger", "G & Sons"]) == 0
    assert capsys.readouterr().out.count("G & Sons") == 2


def test_malformed_xml_fails_export_and_is_quarantined_on_ingest(spark, at, tmp_path):
    (tmp_path / "map.osm").write_text(
        EXTRACT.replace("<way ", "<nod <way "), encoding="iso-8859-1"
    )
    assert (
        main(["export", at("map.osm"), at("csv")])
        == main(["export", at("map.osm"), at("csv"), "--validate"])
        == 1
    )
    assert main(["ingest", at("map.osm"), at("tables")]) == 0
    malformed_df = (
        TableStore(spark, at("tables"))
        .read("quarantine")
        .filter("status = 'malformed'")
    )
    assert_same_rows(malformed_df.select("xml_text"), [("<nod",)])


def test_loaded_tables_match_schema_and_accept_upserts(spark, at, tmp_path):
    assert (
        main(["export", at("map.osm"), at("csv")])
        == main(["load", at("csv"), at("tables")])
        == 0
    )
    for table in MAP_TABLES:
        assert (
            dict(TableStore(spark, at("tables")).read(table.name).dtypes)
            == table.columns
        )

    edit = {
        "edit_id": 1,
        "edit_op": "create",
        "id": 9,
        "version_no": 1,
        "tags": [("amenity", "pub")],
    }
    write_tables(tmp_path / "tables", node_edits=[edit], name_fixes=[])
    for query in ("upsert_node_edits", "upsert_node_tags"):
        assert main(["query", query, at("tables"), "--output", at(query)]) == 0
        assert TableStore(spark, at(query)).read("nodes").count() == 4
    assert (
        main(
            [
                "report",
                at("tables"),
                "--updated",
                at("upsert_node_tags"),
                "--save",
                at("report"),
            ]
        )
        == 0
    )
    amenities_df = (
        TableStore(spark, at("report"))
        .read("report")
        .filter("section = 'top_amenities'")
    )
    assert_same_rows(
        amenities_df.select("label"), [("cafe",), ("pub",), ("restaurant",)]
    )


def test_check_bucketed_load_index_and_fetch(spark, at):
    assert main(["check", at("map.osm"), "--save", at("verdicts")]) == 0
    check_results_df = TableStore(spark, at("verdicts")).read("verdicts").drop("file")
    assert_same_rows(check_results_df, [("ok", "osm", 3, 1, 1, 0, None, None)])

    assert main(["export", at("map.osm"), at("csv")]) == 0
    assert main(["load", at("csv"), at("tables"), "--buckets"]) == 0
    assert main(["index", at("tables"), at("index")]) == 0
    assert (
        main(
            [
                "fetch",
                at("index"),
                "--nodes",
                "99",
                "5000000000",
                "--their-ways",
                "--save",
                at("found"),
            ]
        )
        == 0
    )
    df = (
        TableStore(spark, at("found"))
        .read("elements")
        .select("kind", "id", "found", "node_ids")
    )
    assert_same_rows(
        df,
        [
            ("node", 99, False, None),
            ("node", 5 * 10**9, True, []),
            ("way", 1, True, [1, 2, 99, 1]),
        ],
    )
