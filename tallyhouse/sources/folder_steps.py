"""List and write the files of a landing folder inside Spark tasks.

This module is pickled by value for the executors, so it imports nothing from the package except `task_files`.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

from tallyhouse.storage.task_files import resolve_filesystem

INDEX_NAME = "_restored"
ENTRY_SCHEMA = pa.schema(
    {
        "stored_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

_ENTRIES_PER_TASK = 100_000
# Matches everything this library writes to a landing folder besides landed files: unpublished drafts, the
# index of restored objects, and Hadoop's success markers and checksums in a published batch.
_INTERNAL_ENTRY_PATTERN = re.compile(
    rf"{INDEX_NAME}|(.*/)?(_draft-[0-9a-f]{{32}}|v\d{{10}}-delta/(_SUCCESS|\.[^/]+\.crc))",
    re.DOTALL,
)
_LONGEST_NAME, _LONGEST_PATH = 255, 1024


def list_folders(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files under the folders given in `stored_path`.

    After `_ENTRIES_PER_TASK` entries, a task returns its unvisited folders for redistribution to other tasks.
    """
    filesystem, base_path = resolve_filesystem(location)
    base_path = base_path.rstrip("/")
    pending_folders = [
        path for batch in batches for path in batch["stored_path"].to_pylist()
    ]
    entry_count = 0
    while pending_folders and entry_count < _ENTRIES_PER_TASK:
        file_entries = []
        for entry in filesystem.get_file_info(
            FileSelector(posixpath.join(base_path, pending_folders.pop()))
        ):
            path, entry_count = entry.path[len(base_path) + 1 :], entry_count + 1
            if _INTERNAL_ENTRY_PATTERN.fullmatch(path):
                continue
            if entry.type == FileType.Directory:
                pending_folders.append(path)
            elif entry.is_file:
                file_entries.append(
                    dict(
                        zip(
                            ENTRY_SCHEMA.names,
                            (path, entry.size, entry.mtime_ns // 10**6 * 1000, False),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(file_entries, ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"stored_path": path, "is_folder": True} for path in pending_folders],
        ENTRY_SCHEMA,
    )


def write_files(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each `content` to its `stored_path`, falling back to a hash of the path if it is unusable."""
    filesystem, base_path = resolve_filesystem(location)
    for batch in batches:
        paths = [
            _prepare_write_path(filesystem, base_path, path)
            for path in batch["stored_path"].to_pylist()
        ]
        for path, content in zip(paths, batch["content"]):
            with filesystem.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.drop_columns(["stored_path", "content"]).append_column(
            "stored_path", pa.array(paths, pa.string())
        )


def _prepare_write_path(files: FileSystem, base_path: str, path: str) -> str:
    """Create the parent folder and return `path`, or return a hashed name if it is invalid, reserved or conflicting."""
    segments = path.split("/")
    is_valid = all(
        segment not in ("", ".", "..") and len(segment.encode()) <= _LONGEST_NAME
        for segment in segments
    )
    prefixes = ["/".join(segments[:depth]) for depth in range(1, len(segments) + 1)]
    if (
        is_valid
        and "\0" not in path
        and len(path) <= _LONGEST_PATH
        and not any(map(_INTERNAL_ENTRY_PATTERN.fullmatch, prefixes))
    ):
        *parents, target = files.get_file_info(
            [f"{base_path}/{prefix}" for prefix in prefixes]
        )
        if target.type != FileType.Directory and not any(
            parent.is_file for parent in parents
        ):
            files.create_dir(posixpath.dirname(target.path))
            return path
    return f"renamed-{sha256(path.encode()).hexdigest()}"
