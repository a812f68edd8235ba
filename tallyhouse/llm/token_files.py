"""Write a corpus as packed matrices of token ids that a trainer can memory-map.

Each task buffers its document pieces into pools of bounded size, packs each pool with best-fit decreasing
and writes it as two NumPy files. There is no shuffle; shard the documents first to mix them.

    <name>.ids.npy     the matrix: one right-padded sequence per row
    <name>.index.npz   cu_seqlens: start offset of each segment, including padding, in the flattened matrix
                       resets: one bit per token, set where position ids reset to 0
                       doc_ids, has_id, starts: the source of each segment; padding has a start of -1

File names include a content digest and files become visible only once fully written, so task retries are
idempotent. The manifest is published last and is the source of truth for which files are valid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffer
from tallyhouse.llm.best_fit import best_fit_decreasing
from tallyhouse.llm.frames import select_id_and_text
from tallyhouse.llm.tokens import ID_TYPE, Encoding
from tallyhouse.operators.frames import (
    repartition_evenly,
    map_in_arrow,
    ensure_min_partitions,
)
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.task_files import resolve_filesystem

_PADDING = -1
_MANIFEST_SCHEMA = pa.schema(
    {
        "matrix": pa.string(),
        "sequences": pa.int64(),
        "segments": pa.int64(),
        "tokens": pa.int64(),
    }
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "matrix": pa.string(),
        "matrix_row": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackedMatrix:
    """The contents of one matrix file and its index file."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray
    doc_ids: np.ndarray
    has_id: np.ndarray
    starts: np.ndarray

    @classmethod
    def pack(
        cls, pieces: pa.RecordBatch, capacity: int, pad_value: np.unsignedinteger
    ) -> PackedMatrix:
        """Pack a pool of pieces into a matrix with the same dtype as `pad_value`."""
        lengths = pieces["length"].to_numpy()
        rows, offsets = best_fit_decreasing(lengths, capacity)
        flat_starts = rows * capacity + offsets
        ids = np.full((rows.max() + 1, capacity), pad_value)
        flat_ids, (data, byte_offsets) = ids.reshape(-1), to_byte_buffer(pieces["ids"])
        for start, piece in zip(
            flat_starts,
            np.split(data.view(ID_TYPE), byte_offsets[1:-1] // ID_TYPE.itemsize),
        ):
            flat_ids[start : start + len(piece)] = piece

        cu_seqlens = np.unique(
            np.concatenate([flat_starts, flat_starts + lengths, [ids.size]])
        ).astype(np.int32)
        resets = np.zeros(ids.shape, bool)
        resets.flat[cu_seqlens[:-1]] = True

        def scatter_to_segments(values: pa.Array, fill_value: int | bool) -> np.ndarray:
            segment_values = np.full(len(cu_seqlens) - 1, fill_value)
            segment_values[np.searchsorted(cu_seqlens, flat_starts)] = values.to_numpy(
                zero_copy_only=False
            )
            return segment_values

        doc_ids = scatter_to_segments(pieces["doc_id"].fill_null(0), 0)
        has_id = scatter_to_segments(pieces["doc_id"].is_valid(), False)
        return cls(
            ids,
            cu_seqlens,
            np.packbits(resets, axis=1),
            doc_ids,
            has_id,
            scatter_to_segments(pieces["start"], _PADDING),
        )

    @classmethod
    def load(cls, location: str, name: str) -> PackedMatrix:
        fs, base_path = resolve_filesystem(location)

        def read(suffix: str):
            with fs.open_input_stream(f"{base_path}/{name}.{suffix}") as file:
                return np.load(BytesIO(file.read()))

        return cls(read("ids.npy"), **read("index.npz"))

    def save(self, location: str, prefix: str) -> str:
        """Write the matrix and index files to `location` and return their shared base name."""
        arrays = dict(vars(self))
        digest = xxhash.xxh3_64()
        for array in arrays.values():
            digest.update(array)
        name = f"{prefix}-{digest.hexdigest()}"
        ids_buffer = BytesIO()
        index_buffer = BytesIO()
        np.save(ids_buffer, arrays.pop("ids"))
        np.savez_compressed(index_buffer, **arrays)
        fs, base_path = resolve_filesystem(location)
        _write_atomically(fs, base_path, f"{name}.ids.npy", ids_buffer)
        _write_atomically(fs, base_path, f"{name}.index.npz", index_buffer)
        return name

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, with the same shape as `ids`."""
        columns = np.arange(self.ids.shape[1])
        is_reset = np.unpackbits(self.resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(is_reset * columns, axis=1)

    def segments(self, name: str) -> pa.RecordBatch:
        offsets = self.cu_seqlens.astype(np.int64)
        columns = [
            pa.array(self.doc_ids, mask=~self.has_id),
            self.starts,
            np.diff(offsets),
            pa.repeat(name, len(self.starts)),
            *np.divmod(offsets[:-1], self.ids.shape[1]),
            to_binary_array(self.ids.reshape(-1).astype(ID_TYPE), offsets).cast(
                pa.binary()
            ),
        ]
        return pa.record_batch(columns, schema=_SEGMENTS_SCHEMA).filter(
            self.starts != _PADDING
        )


class TokenFiles:
    """A directory of packed matrices and their manifest, on a filesystem shared by all executors."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(
        self,
        docs: DataFrame,
        encoding: Encoding,
        capacity: int,
        pad_id: int = 0,
        pool_tokens: int = 4 << 20,
    ) -> None:
        """Encode, pack and write every row. Documents longer than `capacity` are split, not truncated.

        Duplicate rows are preserved, null text is treated as empty, a null `doc_id` reads back as null, and
        other columns are not read. Empty input produces an empty manifest. The directory is write-once.
        """
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder} already holds token files")
        encoder = encoding.encoder(docs.sparkSession)
        location = str(self.folder / "matrices")
        pad_value = (
            np.uint16 if max(encoding.highest_id(), pad_id) < 2**16 else np.uint32
        )(pad_id)

        def write_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pool_index, pool in enumerate(
                _iter_pools(encoder.pieces(batches, capacity), pool_tokens)
            ):
                matrix = PackedMatrix.pack(pool, capacity, pad_value)
                name = matrix.save(
                    location, f"{TaskContext.get().partitionId():06d}-{pool_index:04d}"
                )
                entry = name, len(matrix.ids), len(pool), pool["length"].sum().as_py()
                yield pa.record_batch(
                    [[value] for value in entry], schema=_MANIFEST_SCHEMA
                )

        (self.folder / "matrices").create()
        with self.folder.publish("manifest") as staging_dir:
            manifest = map_in_arrow(
                ensure_min_partitions(select_id_and_text(docs)),
                write_pools,
                _MANIFEST_SCHEMA,
            )
            manifest.write.mode("append").parquet(str(staging_dir))

    def manifest(self) -> DataFrame:
        """Return one row per `matrix` with its counts of `sequences`, `segments` and `tokens`, excluding padding."""
        return self.folder.spark.read.parquet(str(self.folder / "manifest"))

    def load(self, matrix_name: str) -> PackedMatrix:
        return PackedMatrix.load(str(self.folder / "matrices"), matrix_name)

    def segments(self) -> DataFrame:
        """Read the files back as one row per document piece, with its `ids` and its position in a matrix."""
        location = str(self.folder / "matrices")

        def read_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in batch["matrix"].to_pylist():
                    yield PackedMatrix.load(location, name).segments(name)

        return map_in_arrow(
            repartition_evenly(self.manifest().select("matrix")),
            read_segments,
            _SEGMENTS_SCHEMA,
        )


def _iter_pools(
    pieces: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    pool, token_count = [], 0
    for batch in pieces:
        pool.append(batch)
        token_count += batch["length"].to_numpy().sum()
        if token_count >= pool_tokens:
            yield pa.concat_batches(pool)
            pool, token_count = [], 0
    if token_count:
        yield pa.concat_batches(pool)


def _write_atomically(
    fs: FileSystem, base_path: str, name: str, content: BytesIO
) -> None:
    temp_path = f"{base_path}/.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(content.getbuffer())
    fs.move(temp_path, f"{base_path}/{name}")
