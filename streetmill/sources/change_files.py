"""Write the edit feed as a folder of numbered XML change files, and read such a folder as a stream.

File 7 is named ``000000007.osc``, optionally with a ``.gz`` suffix. Each ``create``, ``modify`` or ``delete`` under the
root contains nodes in the extract format, with an additional ``edit_id`` attribute. Ways and relations are ignored.

Spark's built-in file source relies on modification times and cannot detect a missing file. This source uses the
sequence number as its offset, so each batch is a contiguous range and a missing file is reported like a malformed one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    row_number,
    transform,
    when,
)
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetmill.errors import ConcurrentWriteError
from streetmill.functions.text import plain_decimal
from streetmill.functions.times import time_bucket, utc_text
from streetmill.functions.xml import escape, start_tag
from streetmill.model import NODES, name_in_files
from streetmill.operators.ordering import last_per_key
from streetmill.operators.sizing import broadcast_if_few_rows
from streetmill.sources import files
from streetmill.sources.scratch import materialize_with_count
from streetmill.sources.xml_files import write_documents

OPERATIONS = ("create", "modify", "delete")
FILES_PER_BATCH = 100

_ATTRIBUTES = {"edit_id": "bigint"} | NODES.columns | {"edited_at": "timestamp"}
_FILE_NAME = re.compile(r"([0-9]+)\.osc(?:\.gz)?")
_READ_BYTES = 1 << 20
_BATCH_ROWS = 10_000


def write_change_files(
    edits: DataFrame, folder: str, period_seconds: int = 3600, after: int = 0
) -> int:
    """Write deduplicated edits to one file per non-empty ``published_at`` period and return the last sequence number.

    Numbering starts at ``after + 1``. Files are published atomically, in order, and never overwritten. Unknown
    operations are written as ``modify``, timestamps are truncated to seconds, and invalid XML characters become U+FFFD.
    """
    spark = edits.sparkSession
    period = time_bucket("published_at", period_seconds).alias("period")
    # The unpartitioned window has only one row per period, regardless of the number of edits.
    file_no = row_number().over(Window.orderBy("period")) - 1
    periods, num_files = materialize_with_count(
        edits.select(period).distinct().withColumn("file_no", file_no)
    )
    formatters = {"string": escape, "double": plain_decimal, "timestamp": utc_text}
    attributes = {
        name_in_files(column): (
            formatters[data_type](col(column))
            if data_type in formatters
            else col(column)
        )
        for column, data_type in _ATTRIBUTES.items()
    }
    tags_xml = transform(
        "tags",
        lambda tag: start_tag("tag", {name: escape(tag[name]) for name in "kv"}, True),
    )
    operation = when(col("edit_op").isin(*OPERATIONS), col("edit_op")).otherwise(
        "modify"
    )
    node_xml = concat_ws("", start_tag("node", attributes), tags_xml)
    line = format_string("<%1$s>%2$s</node></%1$s>", operation, node_xml)
    lines = edits.select("edit_id", period, line.alias("xml_text"))
    file_lines = last_per_key(lines, ["edit_id"], ["period"]).join(
        broadcast_if_few_rows(periods, num_files), "period"
    )
    with files.temporary_folder(spark, folder, "_drafts") as staging_dir:
        if num_files:
            write_documents(
                file_lines,
                f"{staging_dir}/parts",
                col("file_no"),
                num_files,
                ["edit_id"],
                root="osmChange",
            )
        part_files = sorted(
            files.glob_paths(spark, staging_dir, "parts/part-*"),
            key=lambda path: (len(path), path),
        )
        for seq_no, part_file in enumerate(part_files, after + 1):
            if not files.rename_if_absent(
                spark, part_file, f"{folder}/{seq_no:09d}.osc"
            ):
                raise ConcurrentWriteError(
                    f"{folder} already has a change file {seq_no}"
                )
    return after + num_files


def read_change_files(
    spark: SparkSession,
    folder: str,
    after: int = 0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream edits from files numbered higher than ``after``, each with its file's ``sequence_no``.

    Each sequence number also produces a status row with a null ``edit_op``. Its ``problem`` is set if the file is
    malformed, or missing while a later file exists. ``problem`` is also set on edits with a value that fails to cast.
    """
    spark.dataSource.register(ChangeFilesDataSource)
    uri = quote(
        re.sub("^s3[an]:", "s3:", files.qualify_path(spark, folder)), safe="/:@"
    )
    options = {
        "after": after,
        "files_per_batch": files_per_batch,
        "tasks": spark.sparkContext.defaultParallelism,
    }
    raw_edits = (
        spark.readStream.format(ChangeFilesDataSource.name())
        .options(uri=uri, **options)
        .load()
    )
    typed_columns = {
        column: col(column).try_cast(data_type)
        for column, data_type in _ATTRIBUTES.items()
    }
    cast_errors = (
        when(
            value.isNull(),
            concat(lit(f"has a node whose {name_in_files(column)} is "), col(column)),
        )
        for column, value in typed_columns.items()
    )
    return raw_edits.withColumns(
        typed_columns | {"problem": coalesce("problem", *cast_errors)}
    )


class ChangeFilesDataSource(DataSource):
    """Streaming data source used by ``read_change_files``. Returns all attributes as strings."""

    @classmethod
    def name(cls) -> str:
        return "change_files"

    def schema(self) -> str:
        attributes = ", ".join(f"{column} string" for column in NODES.columns)
        tags = "tags array<struct<k: string, v: string>>"
        return f"edit_id string, sequence_no bigint, edit_op string, {attributes}, {tags}, problem string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        int_options = (
            int(self.options[name]) for name in ("after", "files_per_batch", "tasks")
        )
        return _ChangeFilesStreamReader(
            self.options["uri"], to_arrow_schema(schema), *int_options
        )


class _ChangeFilesStreamReader(DataSourceStreamReader):
    def __init__(
        self, uri: str, schema: pa.Schema, after: int, files_per_batch: int, tasks: int
    ):
        self._uri = uri
        self._schema = schema
        self._files_per_batch = files_per_batch
        self._tasks = tasks
        self._after = self._planned = after

    def initialOffset(self) -> dict:
        return {"sequence_no": self._after}

    def latestOffset(self) -> dict:
        batch_end = min(
            max(self._paths(), default=0), self._planned + self._files_per_batch
        )
        return {"sequence_no": max(self._planned, batch_end)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._planned, paths = max(self._planned, end["sequence_no"]), self._paths()
        seq_range = range(
            max(self._after, start["sequence_no"]) + 1, end["sequence_no"] + 1
        )
        task_ranges = (
            seq_range[task :: self._tasks]
            for task in range(max(1, min(self._tasks, len(seq_range))))
        )
        return [
            InputPartition({seq_no: paths.get(seq_no) for seq_no in task_range})
            for task_range in task_ranges
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        entries = partition.value.items()
        rows = (
            row | {"sequence_no": seq_no}
            for seq_no, path in entries
            for row in _iter_file_rows(filesystem, path)
        )
        while batch := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, self._schema)

    def _paths(self) -> dict[int, str]:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        listing = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return {
            int(match[1]): file.path
            for file in listing
            if (match := _FILE_NAME.fullmatch(file.base_name))
        }


def _iter_file_rows(filesystem: fs.FileSystem, path: str | None) -> Iterator[dict]:
    """Parse a file in 1 MiB chunks, yielding its nodes and then a status row with the error, if any."""
    if path is None:
        yield {"problem": "is missing"}
        return
    parser = expat.ParserCreate()
    element_stack = []
    nodes = []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        element_stack.append(name)
        if element_stack[2:] == ["node"] and element_stack[1] in OPERATIONS:
            values = {
                column: attributes.get(name_in_files(column)) for column in _ATTRIBUTES
            }
            nodes.append(values | {"edit_op": element_stack[1], "tags": []})
        elif element_stack[2:] == ["node", "tag"] and element_stack[1] in OPERATIONS:
            nodes[-1]["tags"].append((attributes.get("k"), attributes.get("v")))
        elif name == "node" and len(element_stack) <= 3:
            raise ValueError(f"a node lies outside {', '.join(OPERATIONS)}")

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: element_stack.pop(),
    )
    try:
        with filesystem.open_input_stream(path) as stream:
            while chunk := stream.read(_READ_BYTES):
                parser.Parse(chunk)
                # Keep the last node buffered, as its tags may continue in the next chunk.
                yield from nodes[:-1]
                del nodes[:-1]
        parser.Parse(b"", True)
    except (expat.ExpatError, LookupError, ValueError) as error:
        yield {"problem": f"is malformed: {error}"}
    except OSError as error:
        yield {"problem": f"cannot be read: {error}"}
    else:
        yield from [*nodes, {"problem": None}]
