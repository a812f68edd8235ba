"""Queries over a data directory's archived CDC messages and landed files.

Queries that accept a `landing` folder read the files from that folder instead when it is provided.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import CUSTOMERS, TABLES, SourceTable
from tallyhouse.operators.frames import (
    repartition_evenly,
    ensure_min_partitions,
    union_all,
)
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources import feed_audits, file_audits, messages
from tallyhouse.sources.dataset import read_landed_objects, read_messages
from tallyhouse.sources.landed_files import OpenedFiles, open_files
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import get_job_folder, scratch_scope
from tallyhouse.storage.tables import store


def change_message_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their full payload and error reason, so they can be fixed and replayed."""
    invalid_df = messages.quarantined(
        _read_decoded_messages(spark, data_dir)
    ).distinct()
    return store(invalid_df, "message_quarantine", location).drop("message_key")


def change_deletes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the source's delete events, which the raw logs omit because they only contain row images."""
    candidates_df = read_messages(spark, data_dir).where(
        messages.may_be_delete(F.col("message_value"))
    )
    return store(
        messages.deletes(messages.decode(candidates_df)).distinct(), "deletes", location
    )


def row_state_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every row in the feed as live, deleted or cascaded, since staging retains deleted rows."""
    return feed_audits.classify_row_states(_read_decoded_messages(spark, data_dir))


def change_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition's broker offsets for completeness, measuring gaps and redeliveries."""
    return feed_audits.audit_offsets(read_messages(spark, data_dir))


def change_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row images for field drift, since landing silently ignores unknown and missing fields."""
    return feed_audits.detect_field_drift(_read_decoded_messages(spark, data_dir))


def landing_batch_manifest(
    spark: SparkSession, data_dir: str, batch_rows: int = 20
) -> DataFrame:
    """List the files that would result from flushing each table after every `batch_rows` changes.

    This dry run shows the file count and buffering latency for a batch size without writing any files.
    """
    return feed_audits.build_batch_manifest(
        _read_decoded_messages(spark, data_dir), batch_rows
    )


def landed_file_ledger(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Store a ledger of all landed objects with their size and load status."""
    return store(
        _open_landed_files(spark, data_dir, landing).ledger(), "file_ledger", location
    )


def load_counters(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Count the files that a load lists, skips, rejects and loads, per table and in total."""
    return file_audits.summarize_file_counts(
        _open_landed_files(spark, data_dir, landing).ledger()
    )


def landed_file_preview(
    spark: SparkSession,
    data_dir: str,
    pattern: str = r"customers/.*customers_[0-9_]+\.parquet",
    table: SourceTable = CUSTOMERS,
    rows: int = 5,
    landing: str | None = None,
) -> DataFrame:
    """Return the first rows of the loadable files whose full path matches a regular expression."""
    objects_df, file_opener = _get_objects_and_opener(spark, data_dir, landing)
    return file_audits.preview_rows(
        objects_df.where(F.col("object_path").rlike(rf"\A(?:{pattern})\z")),
        file_opener,
        table,
        rows,
    )


def landed_schema_drift(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Count variations in column names and types across landed files to detect upstream schema drift."""
    return file_audits.detect_schema_drift(_open_landed_files(spark, data_dir, landing))


def landed_file_compaction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Compact small landed files by table and day, and return a summary of each output folder."""
    folder = get_job_folder(spark, "compacted", location)
    with scratch_scope():
        files = _open_landed_files(spark, data_dir).materialized()
        compaction_jobs = [
            partial(
                file_audits.compact, files, table, folder / table.name, rows_per_file
            )
            for table in TABLES
        ]
        return union_all(run_concurrently(spark, compaction_jobs))


def load_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source's default values to columns missing from a landed file's schema."""
    df = file_audits.with_column_defaults(
        _open_landed_files(spark, data_dir).materialized()
    )
    lineage_columns = [
        "table_name",
        "object_path",
        "file_row",
        F.col("row_id").cast("string"),
    ]
    return df.select(
        *lineage_columns,
        "balance",
        "currency",
        "status",
        "created_at",
        "defaults_applied",
    )


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(ensure_min_partitions(read_messages(spark, data_dir)))


def _get_objects_and_opener(
    spark: SparkSession, data_dir: str, landing: str | None
) -> tuple[DataFrame, file_audits.FileOpener]:
    """Return the landed objects and a function that opens any subset of them."""
    if landing is None:
        return read_landed_objects(spark, data_dir), lambda objects_df: open_files(
            repartition_evenly(objects_df)
        )
    folder = LandingFolder(Folder(spark, landing))
    return folder.listing(), folder.open


def _open_landed_files(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> OpenedFiles:
    objects_df, file_opener = _get_objects_and_opener(spark, data_dir, landing)
    return file_opener(objects_df)
