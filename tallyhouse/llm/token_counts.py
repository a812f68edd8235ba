"""Compute token totals, quantiles and truncation losses from an exact histogram of encoded lengths.

The corpus is encoded once and pre-aggregated to one row per distinct length before any shuffle. A corpus of
T tokens has at most about sqrt(2 T) distinct lengths, a few million for 100 TB. Cumulative sums over the
upper tail of that histogram give every statistic in this module for any context limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches
from tallyhouse.llm.tokens import Encoding
from tallyhouse.operators.frames import (
    literal_rows,
    map_in_arrow,
    ensure_min_partitions,
)
from tallyhouse.storage.scratch import materialize

_COUNTS_SCHEMA = pa.schema({"n_tokens": pa.int64(), "documents": pa.int64()})


@dataclass(frozen=True)
class LengthHistogram:
    """A histogram of document lengths. `counts` holds the number of `documents` for each length `n_tokens`."""

    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, encoding: Encoding) -> LengthHistogram:
        """Build the histogram from the full `text` of every row, including duplicates.

        Null text is treated as empty, and no other column is read. Empty input produces an empty histogram
        whose totals are zero.
        """
        encoder = encoding.encoder(docs.sparkSession)

        def count_lengths(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                _, lengths = encoder.encode(batch["text"])
                yield pa.record_batch(
                    list(np.unique(lengths, return_counts=True)), schema=_COUNTS_SCHEMA
                )

        partial_counts = map_in_arrow(
            ensure_min_partitions(
                docs.select(F.col("text").cast("string").alias("text"))
            ),
            count_lengths,
            _COUNTS_SCHEMA,
        )
        return cls(
            materialize(
                partial_counts.groupBy("n_tokens").agg(
                    F.sum("documents").alias("documents")
                )
            )
        )

    def profile(self) -> DataFrame:
        """Return one row per length, with truncation statistics for a context limit of that length.

        `quantile` is the fraction of documents within the limit and `longer_documents` is the number over it.
        `truncated_tokens` is how many of `total_tokens` remain after truncating each document to the limit.
        Up to the next length, it grows by `longer_documents` for each additional token of context.
        """
        length_desc_window = Window.orderBy(F.desc("n_tokens"))
        longer_window = length_desc_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = length_desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        tokens = F.col("n_tokens") * F.col("documents")
        sums = self.counts.select(
            "n_tokens",
            "documents",
            F.zeroifnull(F.sum("documents").over(longer_window)).alias(
                "longer_documents"
            ),
            F.zeroifnull(F.sum(tokens).over(longer_window)).alias("longer_tokens"),
            F.sum("documents").over(full_window).alias("total_documents"),
            F.sum(tokens).over(full_window).alias("total_tokens"),
        )
        return sums.selectExpr(
            "n_tokens",
            "documents",
            "try_divide(total_documents - longer_documents, total_documents) AS quantile",
            "longer_documents",
            "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
            "total_documents",
            "total_tokens",
        )

    def totals(self) -> DataFrame:
        """Return a single row with `total_documents` and `total_tokens`."""
        return self.counts.selectExpr(
            "zeroifnull(sum(documents)) AS total_documents",
            "zeroifnull(sum(n_tokens * documents)) AS total_tokens",
        )

    def at_limits(self, limits: Sequence[int]) -> DataFrame:
        """Return the `profile` row for each context limit, even if no document has that length."""
        columns = {"n_tokens": "bigint", "documents": "bigint"}
        limit_rows = literal_rows(
            self.counts.sparkSession, columns, [(limit, 0) for limit in limits]
        )
        merged = (
            self.counts.unionByName(limit_rows)
            .groupBy("n_tokens")
            .agg(F.sum("documents").alias("documents"))
        )
        return (
            LengthHistogram(merged)
            .profile()
            .where(F.col("n_tokens").isin(list(limits)))
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each probability `share`, return the smallest `n_tokens` covering at least that fraction of documents."""
        probability_col = F.explode(
            F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
        )
        cumulative_docs = F.col("total_documents") - F.col("longer_documents")
        candidates = (
            self.profile()
            .withColumn("share", probability_col)
            .where(cumulative_docs >= F.col("share") * F.col("total_documents"))
        )
        return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
            F.min("n_tokens").alias("n_tokens")
        )
