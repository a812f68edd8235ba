"""Read landed Parquet files inside Spark tasks and return their values to Spark.

Column types vary between landed files, and some files are truncated. Spark's reader uses one schema per
scan and either fails on such files or silently drops data, so each file is read with Arrow instead.
Conversion and validation stay in Spark. This module is pickled by value for the executors, so it imports
nothing from the package except `task_files`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from tallyhouse.storage.task_files import resolve_filesystem

TEXT_SUFFIX = "_text"
"""Suffix of the string columns that hold values for Spark to convert."""

_ROWS_PER_BATCH = 20_000
_PARQUET_MAGIC = b"PAR1"
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_OBJECT_FIELDS = {
    "object_path": pa.string(),
    "landed_micros": pa.int64(),
    "size_bytes": pa.int64(),
}
_FILE_COLUMNS_TYPE = pa.list_(pa.struct({"name": pa.string(), "kind": pa.string()}))
_NAME_LIST_TYPE = pa.list_(pa.string())
_TYPE_KINDS = (
    (pa.types.is_integer, "integer"),
    (pa.types.is_floating, "float"),
    (pa.types.is_string, "text"),
    (pa.types.is_large_string, "text"),
    (pa.types.is_string_view, "text"),
    (pa.types.is_timestamp, "timestamp"),
    (pa.types.is_null, "null"),
)


class CellReader:
    """A `mapInArrow` function over (object_path, landed_micros, size_bytes, table_name, content).

    If `location` is set, `content` holds a path relative to it instead of bytes, and the task reads the file.

    Each object yields a header record, whose `file_row` is null and whose `file_columns` is null unless
    the content is readable. A readable file also yields one record per row, with the columns listed in
    `table_columns`: unchanged if their type matches `target_types`, otherwise as strings. `opaque_columns`
    lists the columns of unsupported types, such as lists, whose strings only describe the values.
    """

    def __init__(
        self,
        table_columns: Mapping[str, Sequence[str]],
        target_types: Mapping[str, pa.DataType],
        location: str | None,
    ):
        self.wanted = table_columns
        self.ready_types = target_types
        self.location = location
        value_fields = {
            **target_types,
            **{
                name + TEXT_SUFFIX: pa.string()
                for names in table_columns.values()
                for name in names
            },
        }
        row_metadata = {"file_row": pa.int32(), "opaque_columns": _NAME_LIST_TYPE}
        self.schema = pa.schema(
            {
                **_OBJECT_FIELDS,
                "file_columns": _FILE_COLUMNS_TYPE,
                **row_metadata,
                **value_fields,
            }
        )

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            objects = batch.drop_columns("content")
            for indices, files in _group_by_schema(
                batch["table_name"].to_pylist(), self._contents(batch["content"])
            ):
                for columns in self._records(objects.take(indices), files):
                    nulls = {
                        field.name: pa.nulls(len(columns["object_path"]), field.type)
                        for field in self.schema
                    }
                    yield from pa.table(nulls | columns, self.schema).to_batches(
                        _ROWS_PER_BATCH
                    )

    def _contents(self, column: pa.Array) -> Iterator[pa.Buffer | None]:
        if self.location is None:
            return (
                content.as_buffer() if content.is_valid else None for content in column
            )
        filesystem, base_path = resolve_filesystem(self.location)
        return (
            path and _read_parquet_bytes(filesystem, f"{base_path}/{path}")
            for path in column.to_pylist()
        )

    def _records(
        self, objects: pa.RecordBatch, files: Sequence[pa.Table | None]
    ) -> Iterator[dict]:
        """Yield the columns of the header records, then those of the row records, for files sharing a schema."""
        headers = {name: objects[name] for name in _OBJECT_FIELDS}
        if files[0] is None:
            yield headers
            return
        file_columns = [
            {"name": field.name, "kind": _classify_type(field.type)}
            for field in files[0].schema
        ]
        yield headers | {
            "file_columns": pa.repeat(
                pa.scalar(file_columns, _FILE_COLUMNS_TYPE), len(files)
            )
        }

        row_counts = [file.num_rows for file in files]
        if not any(row_counts):
            return
        file_indices = np.repeat(np.arange(len(files)), row_counts)
        rows = {name: column.take(file_indices) for name, column in headers.items()}
        rows["file_row"] = np.concatenate(
            [np.arange(row_count, dtype=np.int32) for row_count in row_counts]
        )
        combined = pa.concat_tables(files).combine_chunks()
        opaque_columns = []
        column_names = [name.lower() for name in combined.column_names]
        for name in set(column_names).intersection(
            self.wanted[objects["table_name"][0].as_py()]
        ):
            column = combined.column(column_names.index(name))
            try:
                rows |= self._cells(name, column)
            except pa.ArrowNotImplementedError:
                rows[name + TEXT_SUFFIX] = _describe_values(column)
                opaque_columns.append(name)
        yield rows | {
            "opaque_columns": pa.repeat(
                pa.scalar(opaque_columns, _NAME_LIST_TYPE), len(file_indices)
            )
        }

    def _cells(self, name: str, column: pa.ChunkedArray) -> dict[str, pa.ChunkedArray]:
        target_type = self.ready_types.get(name)
        if (
            target_type == _TIMESTAMP_TYPE
            and pa.types.is_timestamp(column.type)
            and column.type.unit in ("us", "ns")
        ):
            column = column.cast(_TIMESTAMP_TYPE, safe=False)
        return (
            {name: column}
            if column.type == target_type
            else {name + TEXT_SUFFIX: _cast_to_string(column)}
        )


def _group_by_schema(
    table_names: Sequence[str], contents: Iterable[pa.Buffer | None]
) -> Iterator[tuple[list[int], list[pa.Table | None]]]:
    """Open the files and group them by table and schema, so that small files are converted together."""
    groups = defaultdict(lambda: ([], []))
    buffered_rows = 0
    for index, (table_name, content) in enumerate(zip(table_names, contents)):
        file = _open(content)
        indices, files = groups[
            None if file is None else (table_name, file.schema.remove_metadata())
        ]
        indices.append(index)
        files.append(file)
        buffered_rows += 0 if file is None else file.num_rows
        if buffered_rows >= _ROWS_PER_BATCH:
            yield from groups.values()
            groups.clear()
            buffered_rows = 0
    yield from groups.values()


def _read_parquet_bytes(files: FileSystem, path: str) -> pa.Buffer | None:
    """Return a file's bytes, or None if it is missing or lacks the Parquet footer magic. Other errors fail the task."""
    try:
        with files.open_input_file(path) as file:
            has_footer_magic = (
                file.size() > len(_PARQUET_MAGIC)
                and file.read_at(len(_PARQUET_MAGIC), file.size() - len(_PARQUET_MAGIC))
                == _PARQUET_MAGIC
            )
            file.seek(0)
            return file.read_buffer() if has_footer_magic else None
    except FileNotFoundError:
        return None


def _open(content: pa.Buffer | None) -> pa.Table | None:
    if content is None:
        return None
    try:
        source = pa.BufferReader(content)
        table = pq.ParquetFile(source, coerce_int96_timestamp_unit="us").read(
            use_threads=False
        )
    except MemoryError:
        # Arrow's out-of-memory error is also an ArrowException, but doesn't mean the file is corrupt.
        raise
    except (pa.ArrowException, OSError, ValueError):
        return None
    # Decode dictionary columns per file, since merging many files' dictionaries could overflow the index type.
    for index, arrow_type in enumerate(table.schema.types):
        if pa.types.is_dictionary(arrow_type):
            table = table.set_column(
                index,
                table.schema.names[index],
                table.column(index).cast(arrow_type.value_type),
            )
    return table


def _classify_type(arrow_type: pa.DataType) -> str:
    return next((kind for is_kind, kind in _TYPE_KINDS if is_kind(arrow_type)), "other")


def _describe_values(column: pa.ChunkedArray) -> pa.Array:
    values = column.combine_chunks()
    texts = (
        values[row : row + 1].to_string(skip_new_lines=True, window=1000)[1:-1]
        for row in range(len(values))
    )
    return pc.if_else(values.is_valid(), pa.array(texts, pa.string()), None)


def _cast_to_string(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast values to strings. Failure depends only on the column type, so one file's values can't fail its group."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp(column.type.unit))
    text = column.cast(pa.string(), safe=False)
    if pa.types.is_decimal(column.type):
        return pc.replace_substring_regex(text, r"\.0+$", "")
    if pa.types.is_floating(column.type):
        # ID columns containing nulls are written as floats, which use scientific notation for large values.
        number = column.cast(pa.float64())
        is_integral = pc.and_(
            pc.equal(number, pc.floor(number)), pc.less(pc.abs(number), 2.0**63)
        )
        return pc.if_else(
            is_integral, number.cast(pa.int64(), safe=False).cast(pa.string()), text
        )
    return text
