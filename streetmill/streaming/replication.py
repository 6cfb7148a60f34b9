"""Replication job that ingests every edit from a directory of change files exactly once, in sequence order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from streetmill.errors import FeedError
from streetmill.sources.change_files import FILES_PER_BATCH, read_change_files
from streetmill.sources.store import Change, TableStore
from streetmill.streaming.runner import start_foreach_batch

POLL_SECONDS = 10


def replicate(
    spark: SparkSession,
    input_dir: str,
    output: str,
    *,
    after: int = 0,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> StreamingQuery:
    """Append the edits from change files with a sequence number greater than ``after`` to the ``edits`` table.

    Each commit records the last ingested sequence number, so replays after a restart are idempotent. A missing or
    malformed file fails the stream with an error that names it, and only the files before it are committed. Restart
    the job once a valid file is in place. Unless ``follow`` is set, this returns when the stream has caught up.
    """
    store = TableStore(spark, output)
    edits = read_change_files(
        spark, input_dir, store.notes.get("sequence_no", after), files_per_batch
    )
    if not store.version:
        store.commit(
            {"edits": spark.createDataFrame([], edits.drop("problem").schema).limit(0)},
            sequence_no=after,
        )

    def append_batch(batch_df: DataFrame, store: TableStore, _: int) -> None:
        seq_col = col("sequence_no")
        committed_seq = store.notes["sequence_no"]
        first_error_expr = F.min(
            when(col("problem").isNotNull(), struct(seq_col, "problem"))
        )
        max_seq, first_error = (
            batch_df.filter(seq_col > committed_seq)
            .agg(F.max(seq_col), first_error_expr)
            .first()
        )
        last_valid_seq = (
            first_error.sequence_no - 1 if first_error else max_seq or committed_seq
        )
        if last_valid_seq > committed_seq:
            valid_edits = batch_df.filter(
                seq_col.between(committed_seq + 1, last_valid_seq)
            ).dropna(subset="edit_op")
            store.commit(
                {"edits": Change(valid_edits.drop("problem"))},
                sequence_no=last_valid_seq,
            )
        if first_error:
            raise FeedError(
                f"change file {first_error.sequence_no:09d} of {input_dir} {first_error.problem}"
            )

    # A Python data source cannot split an availableNow run into batches, so poll until there is no new data.
    query = start_foreach_batch(
        edits,
        output,
        append_batch,
        follow=True,
        poll_seconds=POLL_SECONDS if follow else 0,
    )
    if not follow:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query
