"""Exact substring deduplication across documents. Windows are compared by their words, not by hash."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches
from tallyhouse.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
)
from tallyhouse.llm.frequent import find_frequent_shingles
from tallyhouse.llm.super_kmers import SUPER_KMERS_SCHEMA, WindowCounter
from tallyhouse.llm.words import Words
from tallyhouse.operators.frames import (
    repartition_evenly,
    map_in_arrow,
    ensure_min_partitions,
)
from tallyhouse.storage.scratch import materialize_with_metric

_MINIMISER_WORDS = 6
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SNIPPETS = 8_000
_SNIPPET_CHARACTERS = 500


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 50, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a lower `doc_id`.

    Windows are matched against the original input, ignoring whitespace differences. Repeats confined to one
    document are kept. Adds the input's `n_words`, `n_removed`, and the `removed` spans of word positions.
    Text with nothing to remove, such as null, empty or short text, is unchanged. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input produces empty output. Other columns
    pass through. `bucket_bytes` limits task memory and affects only performance.
    """
    docs_df = deduplicate_by_doc_id(docs_df).drop("n_words", "n_removed", "removed")
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    doc_spans_df = (
        find_repeated_spans(docs_df, window, bucket_bytes).groupBy("doc_id").agg(spans)
    )
    removals_df, num_spans = materialize_with_metric(
        doc_spans_df, F.zeroifnull(F.sum(F.size("removed")))
    )
    rows_df = docs_df.select(
        "doc_id",
        F.struct("*").dropFields("text").alias("row"),
        F.col("text").alias("text"),
    )
    joined_df = rows_df.join(
        broadcast_if_small(removals_df, num_spans), "doc_id", "left"
    ).select("row", "removed", "text")
    deduped_df = joined_df.mapInArrow(
        _remove_spans,
        joined_df.withColumn("n_words", F.lit(None).cast("bigint")).schema.toNullable(),
    )
    n_removed = F.expr(
        "zeroifnull(aggregate(removed, 0L, (total, span) -> total + span.end - span.start))"
    )
    return deduped_df.select("row.*", "text", "n_words", "removed").select(
        *(f"`{name.replace('`', '``')}`" for name in docs_df.columns),
        "n_words",
        n_removed.alias("n_removed"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def find_repeated_spans(
    docs_df: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the maximal word spans [`start`, `end`) to remove. Document ids must be unique.

    In the rare case that a bucket has too many distinct super-k-mers, it is repartitioned by individual window.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts_df = select_id_and_text(docs_df)
    minimiser_width = min(_MINIMISER_WORDS, window)
    frequent = find_frequent_shingles(texts_df, minimiser_width)
    counter = WindowCounter(
        window,
        minimiser_width,
        frequent,
        _train_compression_dictionary(texts_df),
        bucket_bytes,
    )
    super_kmers_df = map_in_arrow(
        ensure_min_partitions(texts_df), counter.cut, SUPER_KMERS_SCHEMA
    )
    spans_df, num_unresolved = materialize_with_metric(
        _find_repeats_by_bucket(super_kmers_df, counter), F.count("packed")
    )
    if num_unresolved:
        counter = counter.by_whole_windows()
        windows_df = map_in_arrow(
            repartition_evenly(spans_df.where("packed IS NOT NULL")),
            counter.recut,
            SUPER_KMERS_SCHEMA,
        )
        spans_df = spans_df.where("packed IS NULL").union(
            _find_repeats_by_bucket(windows_df, counter)
        )

    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
    passages = gaps_df.withColumn(
        "passage", F.count_if("after_gap").over(window_spec)
    ).groupBy("doc_id", "passage")
    return passages.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "passage"
    )


def _find_repeats_by_bucket(
    super_kmers_df: DataFrame, counter: WindowCounter
) -> DataFrame:
    partitioned_df = super_kmers_df.repartition("minimiser").sortWithinPartitions(
        "minimiser"
    )
    return map_in_arrow(partitioned_df, counter.repeats, SUPER_KMERS_SCHEMA).drop(
        "minimiser"
    )


def _train_compression_dictionary(texts_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary on a bounded sample of snippets. It affects only the compression ratio."""
    snippets_df = texts_df.where("text <> ''").select(
        F.substring("text", 1, _SNIPPET_CHARACTERS).cast("binary")
    )
    sample = [bytes(snippet) for (snippet,) in snippets_df.head(_DICTIONARY_SNIPPETS)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=200, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train a dictionary, in which case the compression ratio doesn't matter.
        return b""


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        rows, removed, texts = batch.columns
        words, has_removals = Words.of(texts), removed.is_valid()
        removals = zip(
            np.flatnonzero(has_removals.to_numpy(zero_copy_only=False)),
            removed.drop_null().to_pylist(),
        )
        deduped_texts = pa.array(
            [
                _text_without_spans(words, doc_index, spans)
                for doc_index, spans in removals
            ],
            pa.binary(),
        ).view(pa.string())
        texts = pc.replace_with_mask(
            texts, has_removals, deduped_texts.cast(texts.type)
        )
        yield pa.record_batch(
            {"row": rows, "removed": removed, "text": texts, "n_words": words.counts}
        )


def _text_without_spans(words: Words, doc_index: int, spans: list[dict]) -> bytes:
    """Concatenate the word ranges outside `spans`, preserving the trailing whitespace of all but the last."""
    offset = words.bounds[doc_index]
    bounds = [
        offset,
        *(offset + span[field] for span in spans for field in ("start", "end")),
        words.bounds[doc_index + 1],
    ]
    kept_ranges = [
        (low, high) for low, high in zip(bounds[::2], bounds[1::2]) if low < high
    ]
    byte_ends = [words.starts[high] for _, high in kept_ranges[:-1]] + [
        words.ends[high - 1] for _, high in kept_ranges[-1:]
    ]
    return b"".join(
        words.data[words.starts[low] : end]
        for (low, _), end in zip(kept_ranges, byte_ends)
    )
