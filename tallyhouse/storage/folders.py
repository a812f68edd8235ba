"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A fully qualified folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str | Folder):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.create()
        return child

    def session_child(self, prefix: str) -> Folder:
        """Create a subfolder that is removed when the Spark application ends."""
        child = self.new_child(prefix)
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a subfolder that is removed when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    @contextmanager
    def publish(self, name: str) -> Iterator[Folder]:
        """Yield a hidden temporary folder to write to, then atomically rename it to `name` on success.

        Readers never see a partial write, and an existing entry is never overwritten. Like Spark's own
        streaming checkpoints, this relies on a file system with atomic renames.
        """
        with self.temporary_child("_draft") as temp_folder:
            yield temp_folder
            temp_folder.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(f"{target} was published by another writer")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
