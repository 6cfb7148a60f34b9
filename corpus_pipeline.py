"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. All stages except
the last preserve their input columns, whatever their names. Texts are never truncated, and an empty input produces
an empty output at every stage. The first two stages handle each row individually; the others require ids and
identify documents as described in ``streetmill.llm.corpus.deduplicate_by_key``.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from streetmill.llm.corpus import freeing_shuffles, materialize_and_clean_shuffles
from streetmill.llm.decontamination import remove_contaminated
from streetmill.llm.language_id import filter_identified_documents, train_language_model
from streetmill.llm.line_dedup import remove_boilerplate
from streetmill.llm.packing import pack_documents, to_sequences
from streetmill.llm.queries import read_table
from streetmill.llm.simhash import remove_near_duplicates
from streetmill.llm.tokens import read_vocabulary
from streetmill.sources.files import list_files
from streetmill.sources.scratch import scratch_scope
from streetmill.sources.stages import fingerprint, run_stage
from streetmill.sources.store import TableStore
from streetmill.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents in unrecognised languages.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are kept if their language is
    recognised. With no labels to train on, a warning is logged and every text containing a letter is kept.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def cut_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many sources, drop boilerplate-only documents, and recompute ``n_chars``.

    Identical texts count as one source, so a widely copied document is left intact for the next stage to deduplicate.
    """
    cleaned_df = remove_boilerplate(docs, drop_emptied=True)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, dropping duplicate rows and rows without an id."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark table by 5% or more. Documents with no words are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]

# Maps a stage to the source table that enters the pipeline at that stage.
_STAGE_INPUTS = {"language_id": "documents", "benchmark_decontamination": "benchmark"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Publish stage results to ``output/stages`` and the padded ``sequences`` to ``output``, and return them by name.

    Up-to-date results are reused: an interrupted run resumes at the unfinished stage, a new benchmark reruns only
    decontamination and its downstream stages, and a new vocabulary reruns only packing. A stage's intermediate tables
    are deleted as soon as it finishes.
    """
    df = read_table(spark, source, "documents")
    origin = ""
    results = {}
    for name, stage in STAGES:
        if name in _STAGE_INPUTS:
            origin += " " + fingerprint(
                list_files(spark, table_path(source, _STAGE_INPUTS[name]))
            )
        if name == "packing":
            origin += " " + hashlib.sha256(read_vocabulary(spark).encode()).hexdigest()
        df, origin = _get_or_compute_table(
            spark,
            f"{output}/stages/{name}",
            name,
            partial(stage, spark, df, source),
            origin,
        )
        results[name] = df
    results["sequences"], _ = _get_or_compute_table(
        spark, output, "sequences", partial(to_sequences, df), origin
    )
    return results


def _get_or_compute_table(
    spark: SparkSession,
    folder: str,
    name: str,
    compute: Callable[[], DataFrame],
    origin: str,
) -> tuple[DataFrame, str]:
    """Return the published table built from ``origin`` and its identifier, computing the table if it is missing."""

    def write(origin: str) -> None:
        with scratch_scope(spark):
            df = compute()
            with freeing_shuffles(spark):
                TableStore(spark, folder).commit({name: df}, origin=origin)

    output_id = run_stage(spark, folder, write, origin)
    return TableStore(spark, folder).read(name), output_id


def main(argv: list[str] | None = None) -> None:
    """Update the output folder, then print each stage's row count and the path to the sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder to publish to; name it again to resume a run"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, df in publish(spark, options.source, options.output).items():
        print(f"{name}: {df.count()} rows")
    print(TableStore(spark, options.output).version.folder)


if __name__ == "__main__":
    main()
