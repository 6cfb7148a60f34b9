"""Split a large multiline CSV file into part files that can each be read by a single task.

At the start of a line the parser is either between records or inside a quoted field, and a task cannot know which.
Each block is therefore summarized as a state transition: the record it leaves open for each initial state. Composing
the transitions from the start of the file gives the actual state at every block. A second pass then writes each
block's complete records from the same partition, and shuffles only the records that span block boundaries.

Quote handling follows Spark's parser, which is more lenient than RFC 4180: a quote that does not start a field, as in
``5" pipe``, is literal text, as is the rest of a field after its closing quote. Each part file contains the header and
the original lines, and is read by the same parser, so splitting changes only the number of tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from streetmill.functions.text import matches
from streetmill.operators.ordering import ROW_OFFSET_BITS
from streetmill.sources.files import read_first_bytes
from streetmill.sources.scratch import scratch_path

_QUOTED = '"(?:[^"]++|"")*+"'
# Even with CR or CRLF line endings, a bare LF terminates a field unless the field started with unquoted text.
_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^",\n][^,]*+)?+'
_WHOLE_RECORD = rf"{_FIELD}(?:[,\n]{_FIELD})*+"

_HEADER_LINES = 100
_FIRST_LINE_BYTES = 1 << 20
# Sentinel line numbers that sort before and after every line in a block.
_BEFORE, _AFTER = -1, 2**63 - 1


def split_on_records(
    spark: SparkSession, path: str, block_bytes: int | None = None
) -> str:
    """Split a CSV file into about one part per block, or per ``block_bytes`` if smaller, and return the output folder.

    Supports LF, CRLF and CR line endings. Returns the input path without writing anything if the file has no usable
    header or ends inside a quoted field.
    """
    line_sep = _detect_line_ending(spark, path)
    text_df = _session_with_fixed_splits(spark, block_bytes).read.text(
        path, lineSep=line_sep
    )
    lines = text_df.selectExpr(
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value",
    )
    header = _read_header_lines(
        [row[0] for row in text_df.selectExpr("binary(value)").head(_HEADER_LINES)],
        line_sep.encode(),
    )
    blocks = sorted(_quote_state_transitions(lines).collect())
    if not header or len(header) > blocks[0].line_count:
        return path
    if not (boundaries := _resolve_block_boundaries(blocks, len(header))):
        return path

    schema = "block bigint, earlier_record bigint, head_end bigint, tail_start bigint"
    joined = lines.join(
        broadcast(text_df.sparkSession.createDataFrame(boundaries, schema)), "block"
    )
    in_head = col("line_no") <= col("head_end")
    in_tail = col("line_no") >= col("tail_start")
    record_key = when(in_head, col("earlier_record")).when(in_tail, col("block"))
    output_lines = joined.filter(~in_head & ~in_tail).select("value")
    if any(tail_start < _AFTER for *_, tail_start in boundaries):
        boundary_lines = (
            joined.filter(record_key.isNotNull())
            .repartition(record_key)
            .sortWithinPartitions("block", "line_no")
        )
        output_lines = output_lines.union(boundary_lines.select("value"))

    is_partition_start = monotonically_increasing_id() % (1 << ROW_OFFSET_BITS) == 0
    header_prefix = when(
        is_partition_start, lit(line_sep.encode().join(header)).cast("string")
    )
    folder = scratch_path(spark)
    lines_with_header = output_lines.select(concat_ws(line_sep, header_prefix, "value"))
    lines_with_header.write.options(maxRecordsPerFile=0).text(folder, lineSep=line_sep)
    return folder


def _session_with_fixed_splits(
    spark: SparkSession, block_bytes: int | None
) -> SparkSession:
    """Clone the session so that input splits stay the same across passes, even if executors are added or removed."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    if (
        block_bytes
        and block_bytes
        < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        cloned_session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return cloned_session


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending from the first line. The parser expects all other lines to use the same one."""
    match = re.search(b"\r\n?|\n", read_first_bytes(spark, path, _FIRST_LINE_BYTES))
    return match[0].decode() if match else "\n"


def _read_header_lines(lines: Sequence[bytes], line_sep: bytes) -> Sequence[bytes]:
    """Return the lines up to the end of the first non-blank record."""
    for line_count in range(1, len(lines) + 1):
        record = line_sep.join(lines[:line_count]).lstrip(b"\r\n")
        if record and re.fullmatch(_WHOLE_RECORD.encode(), record):
            return (
                []
                if re.search(b"[\r\n]", re.sub(_QUOTED.encode(), b"", record))
                else lines[:line_count]
            )
    return []


def _quote_state_transitions(lines: DataFrame) -> DataFrame:
    """Compute ``leaves_open`` per block: its unterminated record's first line, when starting outside and inside quotes.

    An entry is null if no record is left open. ``first_close`` is the line that ends a record from an earlier block.
    """
    line = col("value")
    opens_record = line.contains('"') & ~matches(line, _WHOLE_RECORD)
    closes_record = line.contains('"') & matches(concat(lit('"'), line), _WHOLE_RECORD)
    block_summaries = (
        lines.withColumns({"opens": opens_record, "closes": closes_record})
        .groupBy("block")
        .agg(
            F.min("line_no").alias("first_line"),
            count("*").alias("line_count"),
            expr("min(line_no) FILTER (WHERE closes) AS first_close"),
            # A line that ends a record in both states resets the parser, so earlier lines can be ignored.
            expr("max(line_no) FILTER (WHERE closes AND NOT opens) AS settled"),
            expr(
                "collect_list(struct(line_no, closes)) FILTER (WHERE opens) AS openings"
            ),
        )
    )
    pending_openings = (
        f"sort_array(filter(openings, line -> line.line_no > nvl(settled, {_BEFORE})))"
    )
    transition = "(since, line) -> CASE WHEN since IS NULL THEN line.line_no WHEN NOT line.closes THEN since END"
    initial_states = f"array(bigint(NULL), if(settled IS NULL, {_BEFORE}L, NULL))"
    leaves_open = expr(
        f"transform({initial_states}, state -> aggregate({pending_openings}, state, {transition}))"
    )
    return block_summaries.withColumn("leaves_open", leaves_open).drop(
        "settled", "openings"
    )


def _resolve_block_boundaries(
    blocks: Sequence[Row], header_line_count: int
) -> list[tuple]:
    """Return each block with the block whose record its head continues, its head's last line and its tail's first line.

    The first block's head is the header. Returns an empty list if the last record is unterminated.
    """
    boundaries = []
    open_record_block = None
    head_end = blocks[0].first_line + header_line_count - 1
    for block in blocks:
        if open_record_block is not None:
            head_end = _AFTER if block.first_close is None else block.first_close
        start_line = block.leaves_open[open_record_block is not None]
        boundaries.append(
            (
                block.block,
                open_record_block,
                head_end,
                _AFTER if start_line in (None, _BEFORE) else start_line,
            )
        )
        if start_line != _BEFORE:
            open_record_block = None if start_line is None else block.block
        head_end = _BEFORE
    return boundaries if open_record_block is None else []
