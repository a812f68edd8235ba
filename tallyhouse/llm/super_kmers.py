"""Find duplicate word windows using minimiser partitioning, as in genomic k-mer counting.

A window's minimiser is the minimum hash of its short shingles. Equal windows have equal minimisers, and
adjacent windows usually share one, so each run is shuffled as a single string, a super-k-mer. See Li et
al., "Memory efficient minimum substring partitioning", 2013, and Deorowicz et al., "KMC 2", 2015.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    min_by_group,
    concat_ranges,
    find_runs,
    split_batches,
)
from tallyhouse.llm.frequent import FrequentShingles
from tallyhouse.llm.words import Words

SUPER_KMERS_SCHEMA = pa.schema(
    {
        "minimiser": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "packed": pa.binary(),
    }
)
"""The word span [`start`, `end`) of a document. `packed` is null once the span is a confirmed duplicate."""

_SORTED_BYTES = 1 << 20


@dataclass(frozen=True)
class WindowCounter:
    """Executor-side duplicate detection. Text is compressed losslessly using Zstandard with a shared `dictionary`."""

    window: int
    minimiser_width: int
    frequent: FrequentShingles
    dictionary: bytes
    bucket_bytes: float

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split (doc_id, text) rows into super-k-mers, so that each window belongs to exactly one."""
        for batch in split_batches(batches, "text"):
            yield self._super_kmers(
                batch["doc_id"], batch["text"], np.zeros(len(batch), np.int32)
            )

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Given super-k-mers sorted by minimiser, yield the spans of windows that also occur under a lower `doc_id`.

        Only one minimiser's distinct super-k-mers are buffered across batches. If they exceed `bucket_bytes`,
        all super-k-mers for that minimiser are emitted unresolved and still compressed.
        """
        buffer = pa.RecordBatch.from_pylist([], SUPER_KMERS_SCHEMA)
        skewed_keys = pa.array([], pa.int64())
        for batch in split_batches(batches, "packed", _SORTED_BYTES):
            super_kmers = _mark_batch_duplicates(
                pa.concat_batches([buffer, batch.cast(SUPER_KMERS_SCHEMA)])
            )
            is_passthrough = pc.or_(
                super_kmers["packed"].is_null(),
                pc.is_in(super_kmers["minimiser"], skewed_keys),
            )
            yield super_kmers.filter(is_passthrough)
            super_kmers = super_kmers.filter(pc.invert(is_passthrough))
            in_last_bucket = pc.equal(super_kmers["minimiser"], batch["minimiser"][-1])
            yield self._repeated_windows(super_kmers.filter(pc.invert(in_last_bucket)))
            buffer = super_kmers.filter(in_last_bucket)
            if buffer.nbytes > self.bucket_bytes:
                yield buffer
                buffer = buffer[:0]
                skewed_keys = batch["minimiser"][-1:]
        yield self._repeated_windows(buffer)

    def by_whole_windows(self) -> WindowCounter:
        """Return a counter that uses each window as its own minimiser, so a bucket holds only identical windows."""
        return replace(self, minimiser_width=self.window, bucket_bytes=inf)

    def recut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Re-split another counter's unresolved super-k-mers using this counter's minimisers."""
        for batch in split_batches(batches, "packed", _SORTED_BYTES // self.window + 1):
            yield self._super_kmers(
                batch["doc_id"], self._unpacked(batch), batch["start"].to_numpy()
            )

    def _super_kmers(
        self, doc_ids: pa.Array, texts: pa.Array, word_offsets: np.ndarray
    ) -> pa.RecordBatch:
        words = Words.of(texts).single_spaced()
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        minimisers = self._minimisers(words, window_counts)
        window_rows = np.repeat(np.arange(len(texts)), window_counts)
        run_starts, run_lengths = find_runs(minimisers, window_rows)
        run_rows = window_rows[run_starts]
        starts = run_starts - lengths_to_offsets(window_counts)[run_rows]
        ends = starts + run_lengths + self.window - 1

        params = zstandard.ZstdCompressionParameters(
            compression_level=1, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        compress = zstandard.ZstdCompressor(
            dict_data=self._dictionary(), compression_params=params
        ).compress
        data = words.data.tobytes()
        base = words.bounds[run_rows]
        byte_ranges = zip(
            words.starts[base + starts].tolist(), words.ends[base + ends - 1].tolist()
        )
        packed = pa.array(
            [compress(data[low:high]) for low, high in byte_ranges], pa.binary()
        )
        span_columns = [
            doc_ids.take(run_rows),
            word_offsets[run_rows] + starts,
            word_offsets[run_rows] + ends,
        ]
        return _mark_batch_duplicates(
            pa.record_batch(
                [minimisers[run_starts], *span_columns, packed],
                schema=SUPER_KMERS_SCHEMA,
            )
        )

    def _minimisers(self, words: Words, window_counts: np.ndarray) -> np.ndarray:
        """Compute the minimiser of each window.

        Frequent shingles sort last, so their buckets receive only windows with no rarer shingle, mostly duplicates.
        """
        hashes, shingle_counts = words.shingle_hashes(self.minimiser_width)
        rolling_min = self.frequent.levels(hashes).astype(np.int64) << 57 | (
            hashes >> np.uint64(7)
        ).view(np.int64)
        current_width = 1
        target_width = self.window - self.minimiser_width + 1
        while current_width < target_width:
            step = min(current_width, target_width - current_width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            current_width += step
        return rolling_min[
            concat_ranges(lengths_to_offsets(shingle_counts)[:-1], window_counts)
        ]

    def _repeated_windows(self, super_kmers: pa.RecordBatch) -> pa.RecordBatch:
        _, bucket_sizes = find_runs(super_kmers["minimiser"].to_numpy())
        super_kmers = super_kmers.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        ranks, window_counts = Words.of(self._unpacked(super_kmers)).shingle_ranks(
            self.window
        )
        doc_ids = np.repeat(super_kmers["doc_id"].to_numpy(), window_counts)
        is_duplicate = doc_ids > min_by_group(ranks, doc_ids)
        doc_ids = doc_ids[is_duplicate]
        starts = concat_ranges(super_kmers["start"].to_numpy(), window_counts)[
            is_duplicate
        ]
        run_starts, run_lengths = find_runs(doc_ids, starts - np.arange(len(starts)))
        ends = starts[run_starts] + run_lengths + self.window - 1
        columns = [
            doc_ids[run_starts],
            doc_ids[run_starts],
            starts[run_starts],
            ends,
            pa.nulls(len(run_starts), pa.binary()),
        ]
        return pa.record_batch(columns, schema=SUPER_KMERS_SCHEMA)

    def _unpacked(self, super_kmers: pa.RecordBatch) -> pa.Array:
        decompress = zstandard.ZstdDecompressor(
            self._dictionary(), format=zstandard.FORMAT_ZSTD1_MAGICLESS
        ).decompress
        return pa.array(
            map(decompress, super_kmers["packed"].to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.dictionary)


def _mark_batch_duplicates(super_kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Mark super-k-mers that also occur under a lower `doc_id` in the batch: null `packed` and rekey by `doc_id`."""
    doc_ids = super_kmers["doc_id"].to_numpy()
    codes = (
        super_kmers["packed"]
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    is_duplicate = doc_ids > min_by_group(codes, doc_ids)
    minimisers = np.where(is_duplicate, doc_ids, super_kmers["minimiser"].to_numpy())
    packed = pc.if_else(is_duplicate, None, super_kmers["packed"])
    return pa.record_batch(
        [minimisers, doc_ids, super_kmers["start"], super_kmers["end"], packed],
        schema=SUPER_KMERS_SCHEMA,
    )
