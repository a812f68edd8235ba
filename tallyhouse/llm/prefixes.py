"""Prefix filtering: select each document's rarest shingles by corpus-wide frequency.

Under a global ordering, the first two shingles shared by two similar sets fall within a short prefix of both
(Chaudhuri, Ganti and Kaushik, 2006). When ordered by ascending frequency, most documents' prefixes contain
only shingles unique to that document, so those documents can be pruned before the join.

Shingles are counted by 32-bit key within hash buckets and shuffled in packed blocks at about five bytes
per shingle. A key collision only overestimates frequency, so it cannot cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    mix,
    concat_ranges,
    find_runs,
    split_batches,
)
from tallyhouse.llm.frequent import FrequentShingles, find_frequent_shingles
from tallyhouse.llm.words import Words
from tallyhouse.operators.frames import map_in_arrow, ensure_min_partitions
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_with_metric

_BUCKET_SHINGLES = 1_500_000
_LEVELS_PER_DOUBLING = 4
_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_bytes": pa.int64(),
        "fingerprint": pa.binary(),
        "doc_hash": pa.int64(),
        "n_ordinary": pa.int64(),
        "frequent_prefix": pa.list_(pa.int64()),
    }
)
_SHUFFLE_BLOCKS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "origin": pa.int64(),
        "docs": pa.binary(),
        "keys": pa.binary(),
        "levels": pa.binary(),
    }
)
_PREFIXES_SCHEMA = pa.schema(
    [
        *(
            _PROFILES_SCHEMA.field(name)
            for name in ("doc_id", "n_shingles", "n_bytes", "frequent_prefix")
        ),
        ("n_unique", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
        ("list_entries", pa.float64()),
    ]
)


class PrefixFilter:
    """Prefix filter over the `width`-word shingle sets of (doc_id, text) rows, with similarity threshold `percent`.

    `profiles` contains each document's `n_shingles` and a 128-bit `fingerprint` of its shingle set.
    """

    def __init__(self, texts: DataFrame, width: int, percent: int):
        self._steps = _PrefixWorker(
            width, percent, find_frequent_shingles(texts, width, fold_case=True)
        )
        self._texts = ensure_min_partitions(texts)
        self.profiles, num_shingles = materialize_with_metric(
            map_in_arrow(self._texts, self._steps.profile, _PROFILES_SCHEMA),
            F.zeroifnull(F.sum("n_ordinary")),
        )
        self._buckets = max(
            get_shuffle_partitions(texts.sparkSession), num_shingles // _BUCKET_SHINGLES
        )

    def prefixes(self, doc_ids_df: DataFrame) -> DataFrame:
        """Return the prefixes of the documents in `doc_ids_df` that remain join candidates after pruning.

        `prefix` holds the shingle keys after the document's `n_unique` unshared shingles, and `list_entries`
        estimates their total posting list length. Frequent shingles sort last and are not counted.
        """
        worker, num_buckets = self._steps, self._buckets
        blocks_df = map_in_arrow(
            self._texts,
            lambda batches: worker.post(batches, num_buckets),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
        shared_keys_df = blocks_df.groupBy("bucket").applyInArrow(
            lambda blocks: _emit_shared_keys(blocks, num_buckets),
            from_arrow_schema(_SHUFFLE_BLOCKS_SCHEMA),
        )
        profiles_df = self.profiles.drop("fingerprint").join(
            doc_ids_df, "doc_id", "semi"
        )
        profiles_by_bucket = profiles_df.withColumn(
            "bucket", F.col("doc_hash") % num_buckets
        ).groupBy("bucket")
        candidates_df = profiles_by_bucket.cogroup(
            shared_keys_df.groupBy("bucket")
        ).applyInArrow(
            lambda profiles, blocks: worker.gather(profiles, blocks),
            from_arrow_schema(_PREFIXES_SCHEMA),
        )
        postings = F.col("list_entries") + F.size("frequent_prefix") * float(
            worker.frequent.threshold
        )
        prefixes_df = candidates_df.withColumns(
            {"prefix": F.concat("prefix", "frequent_prefix"), "list_entries": postings}
        )
        return prefixes_df.drop("frequent_prefix")


@dataclass(frozen=True)
class _PrefixWorker:
    width: int
    percent: int
    frequent: FrequentShingles

    def _prefix_lengths(self, set_sizes: np.ndarray) -> np.ndarray:
        return np.minimum(set_sizes * (100 - self.percent) // 100 + 2, set_sizes)

    def profile(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hashes, doc_indices = Words.of(batch["text"], fold_case=True).shingle_sets(
                self.width
            )
            set_sizes, levels = np.bincount(
                doc_indices, minlength=len(batch)
            ), self.frequent.levels(hashes)
            ordinary_counts = np.bincount(
                doc_indices[levels == 0], minlength=len(batch)
            )
            remaining_slots = np.maximum(
                self._prefix_lengths(set_sizes) - ordinary_counts, 0
            )

            selected = np.flatnonzero((levels > 0) & (remaining_slots > 0)[doc_indices])
            keys = levels[selected].astype(np.int64) << 56 | (
                hashes[selected] >> np.uint64(8)
            ).view(np.int64)
            doc_offsets = np.searchsorted(doc_indices[selected], np.arange(len(batch)))
            prefix_keys = keys[np.lexsort((keys, doc_indices[selected]))][
                concat_ranges(doc_offsets, remaining_slots)
            ]
            columns = [
                batch["doc_id"],
                set_sizes,
                np.diff(to_byte_buffer(batch["text"])[1]),
                [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(
                        hashes, lengths_to_offsets(set_sizes)[1:-1]
                    )
                ],
                _doc_hashes(batch["doc_id"].to_numpy()),
                ordinary_counts,
                to_list_array(prefix_keys, remaining_slots),
            ]
            yield pa.record_batch(columns, schema=_PROFILES_SCHEMA)

    def post(
        self, batches: Iterable[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        def flush_buffer() -> pa.RecordBatch:
            doc_ids, hashes = map(np.concatenate, zip(*buffer))
            buffer.clear()
            return _pack_shuffle_blocks(
                (hashes >> np.uint64(32)).astype(np.uint32) % num_buckets,
                doc_ids,
                hashes.astype(np.uint32),
            )

        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in split_batches(batches, "text"):
            hashes, doc_indices = Words.of(batch["text"], fold_case=True).shingle_sets(
                self.width
            )
            is_ordinary = self.frequent.levels(hashes) == 0
            buffer.append(
                (
                    batch["doc_id"].to_numpy()[doc_indices[is_ordinary]],
                    hashes[is_ordinary],
                )
            )
            if sum(len(doc_ids) for doc_ids, _ in buffer) >= _BUCKET_SHINGLES:
                yield flush_buffer()
        if buffer:
            yield flush_buffer()

    def gather(self, profiles: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(profiles):
            return _PREFIXES_SCHEMA.empty_table()
        profiles = profiles.sort_by("doc_id")
        doc_ids, (key_doc_ids, keys, levels) = profiles[
            "doc_id"
        ].to_numpy(), _unpack_shuffle_blocks(blocks)
        doc_indices = np.minimum(
            np.searchsorted(doc_ids, key_doc_ids), len(doc_ids) - 1
        )
        has_profile = doc_ids[doc_indices] == key_doc_ids
        shared_counts = np.bincount(doc_indices[has_profile], minlength=len(doc_ids))
        unique_counts = profiles["n_ordinary"].to_numpy() - shared_counts
        remaining_slots = (
            self._prefix_lengths(profiles["n_shingles"].to_numpy()) - unique_counts
        )
        is_candidate = remaining_slots >= 2

        selected = np.flatnonzero(has_profile & is_candidate[doc_indices])
        selected = selected[
            np.lexsort((keys[selected], levels[selected], doc_indices[selected]))
        ]
        lengths = np.minimum(remaining_slots, shared_counts) * is_candidate
        prefix_indices = selected[
            concat_ranges(
                lengths_to_offsets(shared_counts * is_candidate)[:-1], lengths
            )
        ]
        postings = np.bincount(
            doc_indices[prefix_indices],
            np.exp2(levels[prefix_indices] / _LEVELS_PER_DOUBLING),
            len(doc_ids),
        )
        profile_columns = profiles.select(_PREFIXES_SCHEMA.names[:4]).columns
        return pa.table(
            [
                *profile_columns,
                unique_counts,
                to_list_array(keys[prefix_indices], lengths),
                postings,
            ],
            schema=_PREFIXES_SCHEMA,
        ).filter(is_candidate)


def _emit_shared_keys(blocks: pa.Table, num_buckets: int) -> pa.Table:
    """Count a bucket's keys and route those that occur more than once to their documents' buckets."""
    doc_ids, keys, _ = _unpack_shuffle_blocks(blocks)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    levels = np.ceil(np.log2(counts) * _LEVELS_PER_DOUBLING).astype(np.uint8)[inverse]
    shared = np.flatnonzero(levels)
    target_buckets = _doc_hashes(doc_ids[shared]) % num_buckets
    source_bucket = blocks["bucket"][0].as_py()
    return pa.table(
        _pack_shuffle_blocks(
            target_buckets,
            doc_ids[shared],
            keys[shared].astype(np.uint32),
            levels[shared],
            source_bucket,
        )
    )


def _pack_shuffle_blocks(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    keys: np.ndarray,
    levels: np.ndarray | None = None,
    source_bucket: int = 0,
) -> pa.RecordBatch:
    """Pack entries into one block per bucket. Adjacent ids are usually close, so their deltas compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(buckets[order])
    doc_ids = doc_ids[order]
    offsets = lengths_to_offsets(lengths)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    compress = zstandard.ZstdCompressor(level=1).compress
    columns = [
        buckets[order[starts]].astype(np.int64),
        np.full(len(starts), source_bucket),
        [
            compress(deltas[start : start + length])
            for start, length in zip(starts, lengths)
        ],
        to_binary_array(keys[order], offsets).cast(pa.binary()),
        (
            pa.nulls(len(starts), pa.binary())
            if levels is None
            else to_binary_array(levels[order], offsets).cast(pa.binary())
        ),
    ]
    return pa.record_batch(columns, schema=_SHUFFLE_BLOCKS_SCHEMA)


def _unpack_shuffle_blocks(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode blocks into document ids, keys and frequency levels. A key's high 32 bits hold its source bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    doc_ids = [
        np.frombuffer(decompress(packed), np.int64).cumsum()
        for packed in blocks["docs"].to_pylist()
    ]
    keys, offsets = to_byte_buffer(blocks["keys"].combine_chunks())
    bucket_bits = np.repeat(blocks["origin"].to_numpy() << 32, np.diff(offsets) // 4)
    levels, _ = to_byte_buffer(blocks["levels"].combine_chunks())
    return (
        np.concatenate([np.zeros(0, np.int64), *doc_ids]),
        bucket_bits | keys.view(np.uint32),
        levels,
    )


def _doc_hashes(doc_ids: np.ndarray) -> np.ndarray:
    return (mix(doc_ids.view(np.uint64)) >> np.uint64(32)).view(np.int64)
