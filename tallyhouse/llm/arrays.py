"""NumPy and Arrow utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 2 << 20
_BATCH_CHARACTERS = 1 << 20
_BATCH_ROWS = 10_000


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    group_mins = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as an Arrow binary array split at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive slices of `values` with the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about `target_bytes` of `column` each. Larger values stay intact."""
    for batch in batches:
        _release_unused_memory()
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(
            *find_runs(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, count)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows from batches with a `text` column, converting one small batch to Python objects at a time."""
    for batch in split_batches(batches, "text"):
        yield from batch.to_pylist()


def batch_text_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group consecutive rows into batches bounded by row count and total `text` length."""
    batch, num_chars = [], 0
    for row in rows:
        batch.append(row)
        num_chars += len(row["text"])
        if num_chars >= _BATCH_CHARACTERS or len(batch) == _BATCH_ROWS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _release_unused_memory() -> None:
    """Release unused Arrow and system pool memory, so reused workers don't retain each pool's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
