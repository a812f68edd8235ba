"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes a SparkSession, the output of the previous stage and the data directory. All stages except
the last preserve their input columns, whatever their names. Text is never truncated, and empty input produces
empty output. The three middle stages drop rows with a null `doc_id` and deduplicate on `doc_id`, keeping the
row with the maximum text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.recipes import build_packing_layout, standard_mix
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null or empty text is too short; duplicates get the same result."""
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text"))
        .where("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with null text or no words match nothing and are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a lower id, and update `n_chars`.

    Documents that lose all their words are dropped. Those that had no words to begin with are kept.
    """
    without_text = F.col("document").withField("text", F.lit(""))
    deduped = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text").withColumn(
            "document", without_text
        )
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return (
        deduped.where("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target. Upsampling duplicates rows.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return (
        standard_mix(_select_with_row_struct(docs, "doc_id", "text", "source"))
        .whole_documents()
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences and return one row per segment.

    Null or empty text produces a segment with only the end token. A null `doc_id` is preserved.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a struct, so columns added by an operator can't overwrite the originals."""
    return docs.select(*input_cols, F.struct("*").alias("document"))
