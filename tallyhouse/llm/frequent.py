"""Detect shingles whose document frequency is high enough to cause partition skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches
from tallyhouse.llm.words import Words
from tallyhouse.operators.frames import map_in_arrow

FREQUENT_DOCUMENTS_CONF = "spark.tallyhouse.frequentShingleDocuments"
"""Session config key for the minimum document frequency at which a shingle is routed as a hot key."""

_DEFAULT_FREQUENT_DOCUMENTS = 2_000
_SAMPLED_AT_THRESHOLD = 10
_MAX_SHINGLES = 500_000
_SLOT_BITS = 24
_COUNTS_SCHEMA = pa.schema({"shingle": pa.int64(), "documents": pa.int64()})


class FrequentShingles:
    """Fixed-size lookup table of approximate frequencies for the most frequent shingles.

    The estimates come from a document sample and may be too high or too low. This never affects results:
    they only determine how a shingle is routed, and all occurrences of a shingle are routed the same way.
    """

    def __init__(self, broadcast_counts: Broadcast, threshold: int):
        self._found = broadcast_counts
        self.threshold = threshold

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Return each shingle's frequency level: 0 if infrequent, otherwise a log2-scaled count below 64."""
        return self._table[_slot_indices(hashes)]

    @cached_property
    def _table(self) -> np.ndarray:
        shingles, counts = self._found.value
        table = np.zeros(1 << _SLOT_BITS, np.uint8)
        np.maximum.at(
            table,
            _slot_indices(shingles.view(np.uint64)),
            np.log2(counts).astype(np.uint8) + 1,
        )
        return table


def find_frequent_shingles(
    docs: DataFrame, width: int, fold_case: bool = False
) -> FrequentShingles:
    """Count shingles in a document sample and broadcast up to `_MAX_SHINGLES` of the most frequent."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hashes, _ = Words.of(batch["text"], fold_case).shingle_sets(width)
            yield pa.record_batch(
                list(np.unique(hashes.view(np.int64), return_counts=True)),
                schema=_COUNTS_SCHEMA,
            )

    spark = docs.sparkSession
    threshold = int(
        spark.conf.get(FREQUENT_DOCUMENTS_CONF, str(_DEFAULT_FREQUENT_DOCUMENTS))
    )
    sample_fraction = min(1.0, _SAMPLED_AT_THRESHOLD / threshold)
    partial_counts = map_in_arrow(
        docs.select("text").sample(sample_fraction, seed=0),
        count_shingles,
        _COUNTS_SCHEMA,
    )
    counts = partial_counts.groupBy("shingle").agg(
        F.sum("documents").alias("documents")
    )
    frequent = counts.where(F.col("documents") >= threshold * sample_fraction)
    top_shingles = (
        frequent.orderBy(F.desc("documents"), "shingle").limit(_MAX_SHINGLES).toArrow()
    )
    return FrequentShingles(
        spark.sparkContext.broadcast(
            [column.to_numpy() for column in top_shingles.columns]
        ),
        threshold,
    )


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _SLOT_BITS) - 1)).view(np.int64)
