"""Mix sources to target weights, interleaving them so the proportions stay nearly constant throughout training.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed word
count. Slot i of the training order maps to the golden-ratio point i / phi modulo 1, which falls into one
source's interval of the cumulative weights. A source's k-th slot is assigned its k-th block. The points
are rounded to a lattice with one point per slot, so each source gets exactly one slot per block.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    pack_row_struct,
    range_join,
    deduplicate_by_doc_id,
    random_sort_columns,
    with_exclusive_prefix_sum,
)
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize, materialize_with_metric

_GOLDEN_FRACTION = (5**0.5 - 1) / 2
_STRIDE_CANDIDATES = 200


@dataclass(frozen=True)
class Mix:
    """A planned data mix.

    `documents` has doc_id, source, size, source_size and target. `spans` has one row per contiguous span of
    sampled words: its `slot` and `offset` within that block, its source, doc_id, size and `epoch` (the
    zero-based pass over its source), and its `start` and `length` within the document, in words.
    """

    corpus: Corpus
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each, including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "doc_id", "left").withColumn(
            "taken", F.zeroifnull("taken")
        )

    def whole_documents(self) -> DataFrame:
        """Return each corpus row once per `epoch` in which it is sampled, with the `slot` of its middle word.

        Only a source's last document can be truncated. It is included if its middle word is sampled.
        """
        midpoint_spans = self.spans.where(
            "size DIV 2 BETWEEN start AND start + length - 1"
        ).select("doc_id", "epoch", "slot")
        rows = pack_row_struct(self.corpus.docs, "epoch", "slot")
        return rows.join(midpoint_spans, F.col("row.doc_id") == F.col("doc_id")).select(
            "row.*", "epoch", "slot"
        )


@dataclass(frozen=True)
class Corpus:
    """Documents with a `source` column and their materialized word counts (`sizes`), used to plan mixes."""

    docs: DataFrame
    sizes: DataFrame

    @classmethod
    def measure(cls, docs: DataFrame) -> Corpus:
        """Count the words in each document. Null text has zero words, and a null source is treated as its own source.

        Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        docs = deduplicate_by_doc_id(docs)
        word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
            "bigint"
        )
        return cls(
            docs, materialize(docs.select("doc_id", "source", word_count.alias("size")))
        )

    def sources(self) -> DataFrame:
        """Return each `source` with its total word count, `source_size`."""
        return self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))

    def mix(
        self,
        weights: DataFrame,
        volume: float,
        max_epochs: float,
        block: int = 2048,
        seed: int = 0,
    ) -> Mix:
        """Allocate `volume` times the corpus word count across sources by `weight`, rounded to the nearest word.

        Each source is capped at `max_epochs` times its size, and the excess is redistributed to the others.
        Sources without a positive weight and documents without words contribute nothing. An empty corpus
        produces an empty mix. The result is deterministic for the given rows and seed.
        """
        spark = self.docs.sparkSession
        targets = _with_capped_targets(
            join_null_safe(self.sources(), weights, ["source"], "left"),
            volume,
            max_epochs,
        )
        sources, (n_sources, n_slots) = materialize_with_metric(
            _with_blocks(targets, max_epochs, block),
            F.struct(F.count("*"), F.zeroifnull(F.sum("count"))),
        )
        documents = join_null_safe(self.sizes, sources, ["source"], "inner")

        point = F.expr(
            f"CAST(CAST(slot AS decimal(19)) * {golden_stride(n_slots)} % {max(n_slots, 1)} AS bigint)"
        )
        points = spark.range(n_slots).toDF("slot").withColumn("point", point)
        source_intervals = sources.select("source_no", "first", "count")
        assigned_slots = range_join(
            points,
            "point",
            source_intervals,
            [],
            n_slots // max(n_sources, 1) + 1,
            3 * n_sources,
        )
        range_bucket = F.expr(
            f"slot DIV {n_slots // get_shuffle_partitions(spark) + 1}"
        ).alias("stretch")
        schedule = with_exclusive_prefix_sum(
            assigned_slots.select("source_no", "slot", range_bucket),
            "block",
            ["source_no"],
            ["slot"],
        )

        spans = _build_block_spans(documents, block, seed).join(
            schedule, ["source_no", "block"]
        )
        return Mix(
            self,
            documents.select("doc_id", "source", "size", "source_size", "target"),
            spans.select(
                "slot", "offset", "source", "doc_id", "size", "epoch", "start", "length"
            ),
        )


def golden_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near `n_slots` / phi that visits every residue modulo `n_slots`.

    The discrepancy of its multiples is bounded by the sum of the continued fraction terms of
    stride / n_slots, which is smallest for the golden ratio itself.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(ideal_stride - _STRIDE_CANDIDATES, n_slots // 2, 1),
        min(ideal_stride + _STRIDE_CANDIDATES, n_slots),
    )
    coprime_strides = (stride for stride in candidates if gcd(stride, n_slots) == 1)
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
        default=1,
    )


def _with_capped_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` word count by water-filling. The unpartitioned windows see only one row per source.

    Sources reach their caps in order of cap / weight. Assuming the first k are capped gives a words-per-weight
    level for the remaining sources, and the true level is the maximum over all k.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    cap = F.col("source_size") * float(max_epochs)
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(preceding_window))

    remaining_words = F.sum("source_size").over(full_window) * float(
        volume
    ) - sum_preceding(cap)
    level = F.when(
        weight.isNotNull(),
        F.try_divide(
            remaining_words, F.sum(weight).over(full_window) - sum_preceding(weight)
        ),
    )
    target = F.least(cap, F.zeroifnull(weight * F.max("level").over(full_window)))
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _with_blocks(targets: DataFrame, max_epochs: float, block: int) -> DataFrame:
    """Number the sources and assign each a word `quota` and `count` lattice points starting at `first`."""
    source_window = Window.orderBy(F.asc_nulls_last("source"))
    quota = F.least(
        F.round("target").cast("bigint"),
        F.floor(F.col("source_size") * float(max_epochs)),
    )
    block_counts = targets.withColumn("quota", quota).withColumn(
        "count", F.expr(f"(quota + {block - 1}) DIV {block}")
    )
    return block_counts.withColumns(
        {
            "source_no": F.row_number().over(source_window),
            "first": F.sum("count").over(source_window) - F.col("count"),
        }
    )


def _build_block_spans(documents: DataFrame, block: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into numbered blocks."""
    epoch = F.explode(F.expr("sequence(0L, (quota - 1) DIV source_size)"))
    epoch_docs = documents.where("size > 0 AND quota > 0").withColumn("epoch", epoch)
    shuffled = epoch_docs.withColumns(
        random_sort_columns(documents.sparkSession, "doc_id", "epoch", F.lit(seed))
    )
    doc_offsets = with_exclusive_prefix_sum(
        shuffled, "begin", ["source_no", "epoch"], ["draw", "doc_id"], F.col("size")
    )
    within_quota = doc_offsets.withColumn(
        "begin", F.expr("epoch * source_size + begin")
    ).where("begin < quota")
    doc_ranges = within_quota.withColumn("end", F.expr("least(begin + size, quota)"))
    spans = doc_ranges.withColumn(
        "block",
        F.explode(F.expr(f"sequence(begin DIV {block}, (end - 1) DIV {block})")),
    )
    span_start = F.greatest("begin", F.col("block") * block)
    span_end = F.least("end", (F.col("block") + 1) * block)
    return spans.withColumns(
        {
            "offset": span_start % block,
            "start": span_start - F.col("begin"),
            "length": span_end - span_start,
        }
    )
