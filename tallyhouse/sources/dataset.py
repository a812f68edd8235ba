"""Readers for a data directory, which stores the bank's change data as Parquet tables named `<table>.parquet`.

It contains the three raw logs, an archive of broker messages (`change_messages`), repairs for invalid
messages (`repaired_messages`), an archive of the landing directory (`landed_files`) and labels from fraud
reviews (`fraud_labels`). Schemas are explicit, so opening a table doesn't read any file footers.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import TABLES, Columns, RawLogs, SourceTable, to_ddl

MESSAGE_COLUMNS = {
    "topic": "string",
    "partition_no": "int",
    "log_offset": "bigint",
    "message_key": "string",
    "message_value": "string",
    "broker_time": "timestamp",
}
OBJECT_COLUMNS = {
    "object_path": "string",
    "landed_at": "timestamp",
    "content": "binary",
}
REPAIR_COLUMNS = {
    **{
        name: sql_type
        for name, sql_type in MESSAGE_COLUMNS.items()
        if name != "broker_time"
    },
    "repaired_at": "timestamp",
}
REVIEW_COLUMNS = {
    "transaction_id": "bigint",
    "is_fraud": "boolean",
    "reviewed_at": "timestamp",
}

BATCH_BYTES_CONF = "spark.tallyhouse.batchBytes"
"""Session config key for the maximum bytes a stream reads from each file source per micro-batch."""

_DEFAULT_BATCH_BYTES = 16 * 2**30


@dataclass(frozen=True)
class Archive:
    """A table in a data directory, stored as a file or a directory. `clock` names its arrival time column."""

    path: str
    columns: Columns
    clock: str

    def narrowed(self, names: Collection[str]) -> Archive:
        return replace(
            self,
            columns={
                name: sql_type
                for name, sql_type in self.columns.items()
                if name in names
            },
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List each file's `path`, `size_bytes` and `modified_micros`, which together identify its content."""
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return listing.select(
            "path",
            F.col("length").alias("size_bytes"),
            F.unix_micros("modificationTime").alias("modified_micros"),
        )

    def read(
        self, spark: SparkSession, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the files in `paths` if given."""
        return spark.read.schema(to_ddl(self.columns)).parquet(
            *([self.path] if paths is None else paths)
        )

    def stream(self, spark: SparkSession, bytes_per_batch: int) -> DataFrame:
        # A streaming source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        return (
            spark.readStream.schema(to_ddl(self.columns))
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(pattern)
        )


def get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES)))


def log_archive(data_dir: str, table: SourceTable) -> Archive:
    return Archive(
        f"{data_dir}/{table.raw_name}.parquet", table.raw_columns, clock="landed_at"
    )


def message_archive(data_dir: str) -> Archive:
    return Archive(
        f"{data_dir}/change_messages.parquet", MESSAGE_COLUMNS, clock="broker_time"
    )


def read_log(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return log_archive(data_dir, table).read(spark)


def read_logs(spark: SparkSession, data_dir: str) -> RawLogs:
    return RawLogs(*(read_log(spark, data_dir, table) for table in TABLES))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_archive(data_dir).read(spark)


def read_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(
        f"{data_dir}/landed_files.parquet", OBJECT_COLUMNS, clock="landed_at"
    ).read(spark)


def read_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(
        f"{data_dir}/repaired_messages.parquet", REPAIR_COLUMNS, clock="repaired_at"
    ).read(spark)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(
        f"{data_dir}/fraud_labels.parquet", REVIEW_COLUMNS, clock="reviewed_at"
    ).read(spark)
