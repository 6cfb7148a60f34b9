"""Shared utilities for streaming jobs: sources, checkpointing and exactly-once sinks.

Each job stores its checkpoint in its output directory, so restarting it with the same directory resumes it. Edits can
be days late and must still count, so state is retained indefinitely, in RocksDB or in tables next to the output. Only
jobs that emit final results, such as ``changed_tiles``, use a watermark and evict older state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from streetmill.model import SCHEMAS
from streetmill.sources.files import is_file, escape_glob
from streetmill.sources.scratch import is_local, scratch_path, scratch_scope
from streetmill.sources.store import Change, TableStore
from streetmill.sources.tables import table_path
from streetmill.sources.versions import latest_version, new_version

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 8 << 30

BatchTransform = Callable[[DataFrame, TableStore], Mapping[str, DataFrame | Change]]


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader. With the default ``maxFileAge``, Spark would skip files a week older than the newest."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(**rate_limit, maxFileAge="36500d")


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream edits from a single Parquet file, or from the existing and new files in a directory."""
    if is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        file_stream(spark, files_per_batch).schema(SCHEMAS["node_edits"]).parquet(path)
    )


def stored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``node_edits`` table in ``data_dir`` as a stream."""
    return read_feed(spark, table_path(data_dir, "node_edits"))


def replay_feed(
    edits: DataFrame, landing_dir: str, num_batches: int
) -> Iterator[DataFrame]:
    """Write edits to ``landing_dir`` in batches ordered by ``published_at``, yielding its stream after each batch.

    The caller must let its job catch up before requesting the next batch. Edits written by an earlier run are skipped.
    """
    spark = edits.sparkSession
    published = unix_micros("published_at")
    quantiles = edits.agg(
        percentile_approx(published, [i / num_batches for i in range(num_batches)])
    ).first()[0]
    for end in [*sorted(set(quantiles or []))[1:], 2**63 - 1]:
        prev_version = latest_version(spark, landing_dir)
        if (start := prev_version.notes["end"] if prev_version else -(2**63)) < end:
            with new_version(spark, landing_dir) as version:
                edits.filter((published >= start) & (published < end)).write.parquet(
                    version.folder
                )
                version.notes["end"] = end
        # Files within a version are unordered, so they must all be read in a single micro-batch.
        yield read_feed(
            spark, f"{escape_glob(landing_dir)}/v*", files_per_batch=2**31 - 1
        )


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by ``edit_id``. Only the ids are kept as state."""
    return deduplicate_within_partitions(edits).dropDuplicates(["edit_id"])


def deduplicate_within_partitions(edits: DataFrame) -> DataFrame:
    """Drop edits already seen in the current or previous Arrow batch, to limit skew from heavily duplicated edits.

    Unlike an aggregation, streaming ``dropDuplicates`` does no map-side reduction before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_ids = []
        for batch in batches:
            ids, first_indices = np.unique(
                batch["edit_id"].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices[~np.isin(ids, prev_ids)])
            prev_ids = ids

    return edits.mapInArrow(deduplicate_batches, edits.schema)


def append_rows(df: DataFrame, output: str, follow: bool) -> StreamingQuery:
    """Append a stream to a Parquet table through Spark's file sink, which commits every batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/rows")
    return _start_query(df.sparkSession, writer, output, follow)


def read_appended_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows that ``append_rows`` has committed so far."""
    return spark.read.schema(schema).parquet(f"{output}/rows")


def commit_batches(
    df: DataFrame,
    output: str,
    transform: BatchTransform,
    follow: bool,
    mode: str = "append",
) -> StreamingQuery:
    """Apply ``transform`` to each batch and atomically commit the resulting changes to the tables under ``output``.

    Each commit records its batch id, so replaying a batch after a restart is idempotent.
    """

    def commit_batch(batch_df: DataFrame, store: TableStore, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            store.commit(transform(batch_df, store), batch_id=batch_id)

    return start_foreach_batch(df, output, commit_batch, follow, mode)


def start_foreach_batch(
    df: DataFrame,
    output: str,
    handler: Callable[[DataFrame, TableStore, int], None],
    follow: bool,
    mode: str = "append",
    poll_seconds: int = 0,
) -> StreamingQuery:
    """Call ``handler`` with each batch, the table store at ``output`` and the batch id. Batches may be replayed."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Every batch must be computed exactly once, even a replayed one, for Spark to advance its state.
            path = scratch_path(spark)
            batch_df.write.parquet(path)
            handler(
                spark.read.schema(batch_df.schema).parquet(path),
                TableStore(spark, output),
                batch_id,
            )

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(processingTime=f"{poll_seconds} seconds")
    )
    return _start_query(spark, writer, output, follow)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, follow: bool
) -> StreamingQuery:
    """Start a query that runs indefinitely if ``follow`` is set, and otherwise stops once it has caught up."""
    if not follow:
        writer = writer.trigger(availableNow=True)
    with _state_defaults(spark):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts.

    The number of state partitions is fixed when a checkpoint is created. Since a cluster may be resized, it is left
    to ``spark.sql.shuffle.partitions`` outside local mode.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
