"""Clean, load and analyse street map extracts on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, substring_index

from streetmill.catalog import discover_queries
from streetmill.errors import StreetmillError
from streetmill.functions.cleaning import LEGACY_RULES, STANDARD_RULES
from streetmill.jobs.chain import run_pipeline_from_files
from streetmill.jobs.compare import apply_patch, write_patch
from streetmill.jobs.export import export_extract
from streetmill.jobs.fetch import ElementIndex, write_index
from streetmill.jobs.ingest import ingest
from streetmill.jobs.load import load_csv_files
from streetmill.jobs.sample import write_sample
from streetmill.model import ELEMENT_KINDS, MAP_TABLES, SCHEMAS
from streetmill.operators.sampling import DEFAULT_STEP
from streetmill.operators.shaping import stack_tables
from streetmill.plans.audits import audit_elements, preview_replacement
from streetmill.plans.report import full_report
from streetmill.sources.change_files import write_change_files
from streetmill.sources.positions import BOUNDS
from streetmill.sources.scratch import output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables, default_name_fixes
from streetmill.sources.xml_check import report_on_files
from streetmill.sources.xml_files import read_extract
from streetmill.sources.xml_split import split_extract
from streetmill.streaming.intake import watch_extracts
from streetmill.streaming.replication import replicate

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# How to read a query's parameter from the command line, by its type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "int": {"type": int, "help": "default: %(default)s"},
    "float": {"type": float, "help": "default: %(default)s"},
    "str": {"help": "default: %(default)s"},
    "str | None": {
        "metavar": "FOLDER",
        "help": "where the query keeps its files and state",
    },
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date] | None": {
        "type": date.fromisoformat,
        "nargs": "*",
        "metavar": "YYYY-MM-DD",
    },
    "Sequence[datetime]": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DDTHH:MM",
    },
}


def _load_name_fixes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.name_fixes:
        return spark.read.schema(SCHEMAS["name_fixes"]).parquet(options.name_fixes)
    return default_name_fixes(spark, options.rules)


def _save_if_requested(
    rows: DataFrame, options: argparse.Namespace, name: str
) -> DataFrame:
    return publish_table(rows, options.save, name) if options.save else rows


def _sort_report(report: DataFrame) -> DataFrame:
    is_long = col("section").isin("opening_hours_counts", "cafe_opening_hours")
    return report.orderBy(is_long, "section", desc("num"), "label", "detail")


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tell for each XML file whether a strict parser accepts it, and what it holds or what is wrong with it."""
    verdicts = report_on_files(
        spark, options.source, output_path(spark, options.save, "xml-check")
    )
    return verdicts.withColumn("file", substring_index("file", "/", -1)).orderBy(
        "verdict", "file"
    )


def _sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every k-th element of an XML extract to a small one."""
    write_sample(split_extract(spark, options.source), options.output, options.step)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preview the name, phone and hours cleaning of an XML extract, and list its postcodes."""
    elements = read_extract(spark, options.source, ELEMENT_KINDS)
    findings = audit_elements(
        elements,
        _load_name_fixes(spark, options),
        STANDARD_RULES if options.standard_phones else LEGACY_RULES,
    )
    return _save_if_requested(findings, options, "audit").orderBy(
        "audit", "element_pos", "v"
    )


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show what replacing one name by another would change in an XML extract."""
    elements = read_extract(spark, options.source, ELEMENT_KINDS)
    findings = preview_replacement(elements, options.old_name, options.new_name)
    return _save_if_requested(findings, options, "preview").orderBy(
        "element_pos", "tag_pos"
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean an XML extract and write five CSV tables."""
    fixes = _load_name_fixes(spark, options)
    export = export_extract(
        spark,
        options.source,
        options.output,
        fixes,
        validate=options.validate,
        rules=options.rules,
    )
    print(export.folder)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load five CSV tables into typed Parquet tables."""
    settings = {
        "line_breaks": options.line_breaks,
        "only_ids": options.legacy,
        "buckets": options.buckets,
    }
    print(load_csv_files(spark, options.source, options.output, **settings).folder)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index stored tables, for the commands fetch and area."""
    write_index(
        Tables(spark, options.source), options.output, positions=options.positions
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up whole nodes and ways in an index, reading little else."""
    found = ElementIndex(spark, options.source).fetch(
        options.nodes, options.ways, with_their_ways=options.their_ways
    )
    return _save_if_requested(found, options, "elements").orderBy("kind", "id")


def _area(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the nodes in some boxes, the ways that use them, and the rest of those ways' nodes."""
    boxes = spark.createDataFrame(
        [(0, *box) for box in options.box], ["area_id", *BOUNDS]
    )
    found = ElementIndex(spark, options.source).fetch_areas(boxes).drop("area_id")
    return _save_if_requested(found, options, "elements").orderBy("kind", "id")


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer the fifteen standard questions about stored tables."""
    tables = Tables(spark, options.source)
    if options.updated:
        updated = Tables(spark, options.updated)
        tables.update(nodes=updated["nodes"], nodes_tags=updated["nodes_tags"])
    report = full_report(tables, anonymous_as_user=options.legacy)
    return _sort_report(_save_if_requested(report, options, "report"))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a dirty XML extract straight into tables, setting bad and repeated elements aside."""
    fragments = split_extract(spark, options.source)
    store = ingest(
        fragments, _load_name_fixes(spark, options), options.output, options.rules
    )
    return store.read("ledger").groupBy("status").count().orderBy("status")


def _chain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Go from an XML extract to CSV, tables and the report, resuming where an earlier run stopped."""
    fixes = _load_name_fixes(spark, options)
    return _sort_report(
        run_pipeline_from_files(
            spark, options.source, options.output, fixes, options.rules
        )
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the cleaned rows of each new XML file in a folder to five tables."""
    fixes = _load_name_fixes(spark, options)
    stream = watch_extracts(
        options.source, fixes, options.output, options.rules, follow=options.follow
    )
    stream.awaitTermination()


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare stored tables with a newer snapshot, and write the difference as a patch."""
    tables = [table for table in MAP_TABLES if table.name in options.tables]
    patch = write_patch(
        Tables(spark, options.source),
        Tables(spark, options.new),
        options.output,
        tables,
    )
    gains = stack_tables(
        {
            name: rows.selectExpr("num_new - num_old AS gain")
            for name, rows in patch.items()
        }
    )
    totals = expr("sum(greatest(gain, 0)) AS added"), expr(
        "sum(greatest(-gain, 0)) AS removed"
    )
    return gains.groupBy("table_name").agg(*totals).orderBy("table_name")


def _patch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the newer snapshot from stored tables and a patch."""
    print(
        apply_patch(
            Tables(spark, options.source), options.patch, options.output
        ).version.folder
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the edit feed of a folder of tables as numbered XML change files, one per hour."""
    print(
        write_change_files(
            Tables(spark, options.source)["node_edits"],
            options.output,
            after=options.after,
        )
    )


def _replicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the edits of numbered XML change files to a table, each once and in sequence."""
    replicate(
        spark,
        options.source,
        options.output,
        after=options.after,
        follow=options.follow,
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    settings = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_parameters(options.query)
    }
    return _save_if_requested(
        options.query(spark, options.source, **settings), options, options.name
    )


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """The parameters of a query that can be given on the command line."""
    _, _, *settings = inspect.signature(query).parameters.values()
    return [
        setting
        for setting in settings
        if setting.annotation in _ARGPARSE_OPTIONS_BY_TYPE
    ]


def _add_subparser(
    choices: argparse.Action, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    return choices.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streetmill", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=200, help="how many result rows to print"
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *, writes: bool, cleans: bool, **more_inputs: str
    ) -> argparse.ArgumentParser:
        added = _add_subparser(choices, run.__name__.lstrip("_"), run)
        added.set_defaults(run=run, rules=STANDARD_RULES)
        added.add_argument(
            "source", help="a file, a folder of files, or the output of another command"
        )
        for name, description in more_inputs.items():
            added.add_argument(name, help=description)
        if writes:
            added.add_argument("output", help="the folder to publish to")
        else:
            added.add_argument(
                "--save", metavar="FOLDER", help="publish the whole result as a table"
            )
        if cleans:
            added.add_argument(
                "--name-fixes",
                metavar="PATH",
                help="Parquet table of old_name and new_name",
            )
            added.add_argument(
                "--legacy",
                dest="rules",
                action="store_const",
                const=LEGACY_RULES,
                help="match old exports",
            )
        return added

    command(_check, writes=False, cleans=False)
    command(_sample, writes=True, cleans=False).add_argument(
        "--step", type=int, default=DEFAULT_STEP
    )
    audit = command(_audit, writes=False, cleans=True)
    audit.add_argument(
        "--standard-phones",
        action="store_true",
        help="preview these instead of the legacy format",
    )
    preview = command(_preview, writes=False, cleans=False)
    preview.add_argument("old_name")
    preview.add_argument("new_name")
    export = command(_export, writes=True, cleans=True)
    export.add_argument(
        "--validate", action="store_true", help="stop at the first invalid element"
    )
    load = command(_load, writes=True, cleans=False)
    load.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no field has any, so files can be split",
    )
    load.add_argument(
        "--legacy",
        action="store_true",
        help="stop only at bad node and way ids, as old loads do",
    )
    load.add_argument(
        "--buckets",
        type=int,
        nargs="?",
        const=0,
        help="store in buckets, so that joins need no shuffle",
    )
    index = command(_index, writes=True, cleans=False)
    index.add_argument(
        "--positions",
        action="store_true",
        help="also index the nodes by where they lie",
    )
    area = command(_area, writes=False, cleans=False)
    area.add_argument(
        "--box",
        type=float,
        nargs=4,
        action="append",
        required=True,
        metavar=BOUNDS,
        help="may repeat",
    )
    fetch = command(_fetch, writes=False, cleans=False)
    for flag in ("--nodes", "--ways"):
        fetch.add_argument(flag, type=int, nargs="+", default=(), metavar="ID")
    fetch.add_argument(
        "--their-ways",
        action="store_true",
        help="also fetch the ways that use the nodes",
    )
    report = command(_report, writes=False, cleans=False)
    report.add_argument(
        "--legacy",
        action="store_true",
        help="count anonymous edits as one user, as old reports do",
    )
    report.add_argument(
        "--updated",
        metavar="FOLDER",
        help="take nodes and their tags from this updated copy",
    )
    command(_ingest, writes=True, cleans=True)
    command(_chain, writes=True, cleans=True)
    replica = command(_replicate, writes=True, cleans=False)
    for stream in (replica, command(_watch, writes=True, cleans=True)):
        stream.add_argument(
            "--follow", action="store_true", help="keep running after catching up"
        )
    for numbered in (replica, command(_publish, writes=True, cleans=False)):
        numbered.add_argument(
            "--after",
            type=int,
            default=0,
            help="the number before that of the first change file",
        )
    names = [table.name for table in MAP_TABLES]
    diff = command(_diff, writes=True, cleans=False, new="the newer snapshot")
    diff.add_argument("--tables", nargs="+", choices=names, default=names)
    command(_patch, writes=True, cleans=False, patch="the output of diff")

    queries = _add_subparser(choices, "query", _query).add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, function in discover_queries().items():
        query = _add_subparser(queries, name, function)
        query.set_defaults(run=_query, query=function)
        query.add_argument("source", help="the folder of tables")
        query.add_argument(
            "--save", metavar="FOLDER", help="publish the whole result as a table"
        )
        for setting in _get_query_parameters(function):
            flag = f"--{setting.name.replace('_', '-')}"
            query.add_argument(
                flag,
                default=setting.default,
                **_ARGPARSE_OPTIONS_BY_TYPE[setting.annotation],
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("streetmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("streetmill").getOrCreate()
    try:
        result = options.run(spark, options)
    except StreetmillError as error:
        print(f"streetmill: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.rows, truncate=60)
    return 0
