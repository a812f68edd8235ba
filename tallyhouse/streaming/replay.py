"""Replay historical data through a streaming job to bootstrap its state or reprocess an archive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import Columns, to_ddl
from tallyhouse.operators.frames import cast_to
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources.dataset import Archive, get_batch_bytes
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.folders import Folder
from tallyhouse.streaming.job import StreamJob

# Read even a small archive in several batches, so that an interruption doesn't lose all progress.
_MAX_BATCH_FRACTION = 0.4


class Inbox:
    """A folder of Parquet files used as a streaming source. Each delivery is published atomically."""

    def __init__(self, folder: Folder, columns: Columns):
        folder.create()
        self.folder = folder
        self.columns = columns

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Write `df` as a new delivery, unless one with that name already exists."""
        name = f"delivery-{name or uuid4().hex}"
        if not (self.folder / name).exists():
            typed_df = cast_to(df, self.columns)
            with self.folder.publish(name) as staging_dir:
                typed_df.write.mode("append").options(
                    **get_write_options(typed_df)
                ).parquet(str(staging_dir))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        spark = self.folder.spark
        reader = spark.readStream.schema(to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                str(self.folder)
            )
        return reader.option("maxBytesPerTrigger", get_batch_bytes(spark)).parquet(
            str(self.folder)
        )


def replay(job: StreamJob, archives: Sequence[Archive]) -> None:
    """Run the job over unprocessed files in size-limited batches, with one archive per input stream."""
    inboxes = [
        Inbox(job.folder / f"_pieces/{index}", archive.columns)
        for index, archive in enumerate(archives)
    ]
    job.drain(
        *run_concurrently(
            job.spark,
            [partial(_bounded_stream, *pair) for pair in zip(archives, inboxes)],
        )
    )


def _bounded_stream(archive: Archive, pieces: Inbox) -> DataFrame:
    """Stream the archive's files in place, replacing any that exceed the batch size with smaller chunks.

    The file source can't split a file across batches. Chunks are written to `pieces` under a name derived
    from their source file, so each file is split once and never ingested twice.
    """
    spark = pieces.folder.spark
    max_bytes = max(
        min(
            get_batch_bytes(spark),
            int(Folder(spark, archive.path).size_bytes() * _MAX_BATCH_FRACTION),
        ),
        1,
    )
    # Safe to collect: there are fewer oversized files than batches.
    oversized_files = (
        archive.files(spark).where(F.col("size_bytes") > max_bytes).collect()
    )
    for file in oversized_files:
        df = archive.read(spark, [file.path]).repartitionByRange(
            -(-file.size_bytes // max_bytes), archive.clock
        )
        pieces.deliver(df, sha256(repr(tuple(file)).encode()).hexdigest())

    split_file_keys = [
        f"{file.path.rpartition('/')[2]}/{file.size_bytes}" for file in oversized_files
    ]
    is_split = F.concat_ws("/", "_metadata.file_name", "_metadata.file_size").isin(
        split_file_keys
    )
    return (
        archive.stream(spark, max_bytes)
        .where(~is_split)
        .union(pieces.stream(files_per_batch=1))
    )
