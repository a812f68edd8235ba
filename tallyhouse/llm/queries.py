"""Predefined corpus queries over the `documents` and `embeddings` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.recipes import (
    CONTEXT_TOKENS,
    build_packing_layout,
    standard_encoding,
    standard_mix,
)
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.token_counts import LengthHistogram
from tallyhouse.llm.token_files import TokenFiles
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.storage.scratch import get_job_folder


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences with little padding and return one row per piece."""
    return build_packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def shuffled_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), num_shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and return the number of words sampled from each document."""
    usage_df = standard_mix(_read_documents(spark, data_dir)).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), width=3, percent=90
    ).components()


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed matrices of token ids and return one row per stored segment."""
    files = TokenFiles(get_job_folder(spark, "token_matrices", location))
    files.write(
        _read_documents(spark, data_dir),
        standard_encoding(tokenizer_dir),
        CONTEXT_TOKENS,
    )
    return files.segments().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each token length, return its document count, its quantile and the tokens retained at that context limit."""
    return LengthHistogram.of(
        _read_documents(spark, data_dir), standard_encoding(tokenizer_dir, end_id=None)
    ).profile()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that also occurs in an earlier document, and hash the remaining words."""
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document; `base_failed` flags those that are too short or repetitive."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_phrases"])
    ).alias("base_failed")
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_names, base_failed, "kept", violations
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), k=10
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
