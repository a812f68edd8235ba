"""The landing folder: one subfolder per table, to which files are added as they arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import to_ddl
from tallyhouse.operators.frames import (
    repartition_evenly,
    literal_rows,
    map_in_arrow,
    union_all,
)
from tallyhouse.sources import folder_steps
from tallyhouse.sources.landed_files import OpenedFiles, is_load_candidate, open_files
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metric,
    get_shared_folder,
)
from tallyhouse.storage.tables import StoredTable
from tallyhouse.storage.task_files import resolve_filesystem

cloudpickle.register_pickle_by_value(folder_steps)

_INDEX_COLUMNS = {
    "object_path": "string",
    "landed_at": "timestamp",
    "stored_path": "string",
}
_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 8 * 2**20


class LandingFolder:
    """Lists and reads a landing folder's objects on the executors, and restores archived objects into it.

    An object's `landed_at` is its modification time. Restored objects keep their original path and time
    through an index in a hidden subfolder.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._restored = StoredTable(folder / folder_steps.INDEX_NAME, _INDEX_COLUMNS)

    def listing(self) -> DataFrame:
        """Recursively list the object_path, landed_at and size_bytes of every file, without opening any.

        Unlike Spark's own listing, this includes empty files and names that start with a dot or underscore.
        """
        if not self.folder.exists():
            raise FileNotFoundError(
                f"[PATH_NOT_FOUND] there is no landing folder at {self.folder}"
            )
        list_folders = partial(folder_steps.list_folders, str(self.folder))
        folders = literal_rows(self.folder.spark, {"stored_path": "string"}, [[""]])
        pending_count = 1
        listings = []
        while pending_count:
            entries, pending_count = materialize_with_metric(
                map_in_arrow(folders, list_folders, folder_steps.ENTRY_SCHEMA),
                F.count_if("is_folder"),
            )
            listings.append(entries.where("NOT is_folder"))
            folders = (
                entries.where("is_folder")
                .select("stored_path")
                .repartition(self._cores)
            )
        restored = (
            self._restored.read()
            .groupBy("stored_path", "object_path")
            .agg(F.max("landed_at").alias("at"))
        )
        return (
            union_all(listings)
            .join(restored, "stored_path", "left")
            .select(
                "stored_path",
                F.coalesce("object_path", "stored_path").alias("object_path"),
                F.coalesce("at", F.timestamp_micros("modified_micros")).alias(
                    "landed_at"
                ),
                "size_bytes",
            )
        )

    def open(self, listing: DataFrame) -> OpenedFiles:
        """Read the files in `listing`. Paths are shuffled rather than contents, and only load candidates are opened."""
        file_count, total_bytes = listing.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.when(is_load_candidate(), F.col("size_bytes")))),
        ).first()
        num_partitions = max(
            min(self._cores, file_count),
            file_count // _FILES_PER_TASK,
            min(total_bytes // _BYTES_PER_TASK, file_count),
            1,
        )
        return open_files(listing.repartition(num_partitions), str(self.folder))

    def restore(self, objects: DataFrame) -> None:
        """Write archived (object_path, landed_at, content) rows as files, from the executors."""
        self.folder.create()
        objects_to_write = repartition_evenly(self._with_stored_paths(objects)).select(
            *_INDEX_COLUMNS, "content"
        )
        write_files = partial(folder_steps.write_files, str(self.folder))
        self._restored.append(
            objects_to_write.mapInArrow(write_files, to_ddl(_INDEX_COLUMNS))
        )

    def _with_stored_paths(self, objects: DataFrame) -> DataFrame:
        """Add `stored_path`, appending "/" to paths that are also another object's folder, as object stores allow."""
        parents_expr = "transform(split(object_path, '/'), (name, depth) -> substring_index(object_path, '/', depth))"
        folders = objects.selectExpr(
            f"explode({parents_expr}) AS object_path"
        ).distinct()
        conflicts = materialize(
            folders.join(objects, "object_path", "semi").withColumn(
                "suffix", F.lit("/")
            )
        )
        with_suffix = objects.join(conflicts, "object_path", "left")
        return with_suffix.withColumn(
            "stored_path", F.concat_ws("", "object_path", "suffix")
        )

    @property
    def _cores(self) -> int:
        return self.folder.spark.sparkContext.defaultParallelism


class WorkingCopy(LandingFolder):
    """A new landing folder that stores copies of archived objects under generated file names.

    This is the only kind of landing folder that the library ever deletes files from.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(get_shared_folder(spark).session_child("landing"))

    def discard(self, listing: DataFrame) -> None:
        """Delete the copies of the objects with the given `object_path` values. This is idempotent."""
        location = str(self.folder)

        def delete_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = resolve_filesystem(location)
            for batch in batches:
                for path in batch["stored_path"].to_pylist():
                    with suppress(FileNotFoundError):
                        filesystem.delete_file(f"{base_path}/{path}")
                yield batch

        stored_paths = (
            self._restored.read()
            .join(listing.select("object_path"), "object_path", "semi")
            .select("stored_path")
        )
        stored_paths.mapInArrow(delete_files, stored_paths.schema).write.format(
            "noop"
        ).mode("append").save()

    def _with_stored_paths(self, objects: DataFrame) -> DataFrame:
        path_hash = F.sha2(F.concat(F.lit(str(self.folder)), "object_path"), 256)
        return objects.withColumn(
            "stored_path", F.concat_ws("/", F.left(path_hash, F.lit(1)), path_hash)
        )
