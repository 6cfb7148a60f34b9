"""Named queries for the corpus operators. Each takes a SparkSession and a data directory and returns per-row results.

Texts and token ids are reduced to digests so that runs are easy to compare. The operator modules return the full
texts, spans and ids, and document how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from streetmill.llm.clustering import cluster_vectors
from streetmill.llm.decontamination import find_contamination
from streetmill.llm.embedding_dedup import group_similar_vectors
from streetmill.llm.infilling import fill_in_middle, restore_texts
from streetmill.llm.language_id import identify_languages, train_language_model
from streetmill.llm.line_dedup import remove_boilerplate
from streetmill.llm.neighbours import nearest_neighbours
from streetmill.llm.packing import chunk_documents, pack_chunks
from streetmill.llm.simhash import find_near_duplicate_groups
from streetmill.llm.substring_dedup import remove_repeated_words
from streetmill.llm.suffix_dedup import remove_repeated_bytes
from streetmill.llm.url_filter import apply_url_rules
from streetmill.operators.sizing import broadcast_if_small
from streetmill.sources.tables import table_path

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and flag an overlap of 5% or more."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_start",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and count the characters removed from each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text", length("text").alias("before")
    )
    removed_chars = coalesce(col("before") - length("text"), lit(0)).cast("bigint")
    return remove_boilerplate(docs).select(
        "doc_id", "source", "text", removed_chars.alias("removed_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 20% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest other embeddings by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all but the first occurrence of every repeated 100-byte substring."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, docs.count())


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of every repeated 35-word sequence."""
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's line-level fill-in-the-middle example and the text restored from it."""
    examples = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return restore_texts(examples.drop("text")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("text", 256).alias("restored_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking same-label pairs with cosine >= 0.98."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of k-means with k=8 and return each embedding's cluster assignment with inertia metrics."""
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return clustering.members.join(
        broadcast_if_small(clustering.clusters), "cluster"
    ).select(
        "vec_id",
        "cluster",
        "distance",
        col("inertia").alias("cluster_inertia"),
        lit(clustering.inertia()).cast("bigint").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
