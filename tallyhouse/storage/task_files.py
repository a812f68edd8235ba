"""Shared storage access from Python code in executor tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
