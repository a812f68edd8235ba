"""Load summaries, previews, schema drift detection, column defaults and compaction for landed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import CURRENCY, STATUS, TABLES, SourceTable
from tallyhouse.functions.instants import event_time, utc_day
from tallyhouse.operators.frames import literal_rows, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.landed_files import (
    FAILED_STATUSES,
    LOADED,
    LOADED_ROW_COLUMNS,
    OpenedFiles,
)
from tallyhouse.sources.messages import per_table
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize, materialize_with_metric
from tallyhouse.storage.tables import StoredTable

FileOpener = Callable[[DataFrame], OpenedFiles]

_PREVIEW_FILE_LIMITS = (4, 100_000)
"""Initial and maximum number of files that a preview opens per batch."""


def summarize_file_counts(ledger: DataFrame) -> DataFrame:
    """Return a load's file, byte and row counts per table, including tables without files, plus a `total` row."""
    outcome = F.col("outcome")
    is_staged = outcome.isin(LOADED, *FAILED_STATUSES)
    all_tables = literal_rows(
        ledger.sparkSession,
        {"table_name": "string"},
        [[table.name] for table in TABLES],
    )
    return (
        union_all([ledger.where("table_name IS NOT NULL"), all_tables])
        .rollup("table_name")
        .agg(
            F.count(outcome).alias("files_listed"),
            F.count_if(~is_staged).alias("files_skipped"),
            F.count_if(is_staged).alias("files_staged"),
            F.zeroifnull(F.sum(F.when(is_staged, F.col("size_bytes")))).alias(
                "bytes_staged"
            ),
            F.count_if(outcome.isin(*FAILED_STATUSES)).alias("files_failed"),
            F.count_if(outcome == LOADED).alias("files_loaded"),
            F.zeroifnull(F.sum("rows_loaded")).alias("rows_loaded"),
        )
        .fillna("total", ["table_name"])
    )


def preview_rows(
    objects: DataFrame, file_opener: FileOpener, table: SourceTable, row_limit: int
) -> DataFrame:
    """Return the first `row_limit` loadable rows by path and position, opening files in batches as needed."""
    order_by, (batch_size, max_batch_size) = [
        "object_path",
        "file_row",
    ], _PREVIEW_FILE_LIMITS
    previews, remaining_rows = [], row_limit
    while True:
        next_paths = (
            objects.select("object_path").orderBy("object_path").limit(batch_size)
        )
        last_path, file_count = next_paths.agg(
            F.max("object_path"), F.count("*")
        ).first()
        opened_files = file_opener(
            objects.where(F.col("object_path") <= F.lit(last_path))
        ).materialized()
        loaded_rows, row_count = materialize_with_metric(
            opened_files.rows_of(table), F.count("*")
        )
        previews.append(loaded_rows.select(*order_by, *table.columns, "op", "ts_ms"))
        remaining_rows -= row_count
        if remaining_rows <= 0 or file_count < batch_size:
            return union_all(previews).orderBy(*order_by).limit(row_limit)
        objects = objects.where(F.col("object_path") > last_path)
        batch_size = min(8 * batch_size, max_batch_size)


def detect_schema_drift(files: OpenedFiles) -> DataFrame:
    """Count readable files per table, column and type kind; kind `absent` counts files missing the column."""
    # There are only a few distinct schemas, so the data is small after this aggregation.
    schemas = materialize(
        files.schemas()
        .groupBy("table_name", F.sort_array("file_columns").alias("file_columns"))
        .agg(F.count("*").alias("files"), F.min("landed_at").alias("first_landed"))
    )
    table_window = Window.partitionBy("table_name")
    schemas = schemas.withColumns(
        {
            "layout_no": F.row_number().over(
                table_window.orderBy("first_landed", "file_columns")
            ),
            "table_files": F.sum("files").over(table_window),
        }
    )
    schema_columns = schemas.select("*", F.inline("file_columns")).withColumn(
        "column_name", F.lower("name")
    )
    present_counts = (
        schema_columns.groupBy(
            "table_name", "column_name", "kind", "layout_no", "files", "first_landed"
        )
        .agg(F.bool_or(F.col("name") != F.col("column_name")).alias("other_case"))
        .groupBy("table_name", "column_name", "kind")
        .agg(
            F.sum("files").alias("files"),
            F.sum(F.when(F.col("other_case"), F.col("files")).otherwise(0)).alias(
                "files_other_case"
            ),
            F.min("first_landed").alias("first_landed"),
        )
    )
    return present_counts.unionByName(
        _count_files_missing_columns(schemas, schema_columns)
    )


def _count_files_missing_columns(
    schemas: DataFrame, schema_columns: DataFrame
) -> DataFrame:
    """Count the files missing each column without cross joining schemas and columns.

    The first schema missing a column is the first gap in the `layout_no` values of the schemas that have it.
    """
    column_keys = ["table_name", "column_name"]
    in_first_run = F.col("layout_no") == F.row_number().over(
        Window.partitionBy(*column_keys).orderBy("layout_no")
    )
    first_gaps = (
        schema_columns.select(*column_keys, "layout_no", "files")
        .distinct()
        .withColumn("in_first_run", in_first_run)
        .groupBy(*column_keys)
        .agg(
            F.sum("files").alias("having"),
            (F.count_if("in_first_run") + 1).alias("layout_no"),
        )
    )
    return first_gaps.join(schemas, ["table_name", "layout_no"]).select(
        *column_keys,
        F.lit("absent").alias("kind"),
        (F.col("table_files") - F.col("having")).alias("files"),
        F.lit(0).alias("files_other_case"),
        "first_landed",
    )


def with_column_defaults(files: OpenedFiles) -> DataFrame:
    """Return the loaded rows, filling columns missing from their file with the source defaults.

    Nulls in columns that the file does contain are preserved. `defaults_applied` counts the defaults
    used in each row.
    """
    # Column defaults of the source tables. The landing time approximates the source's current timestamp.
    defaults = {
        "balance": F.lit(0),
        "currency": F.lit(CURRENCY),
        "status": F.lit(STATUS),
        "created_at": F.col("landed_at"),
    }
    expected_names = per_table(
        lambda table: F.lit([name for name in defaults if name in table.columns])
    )
    actual_names = F.transform("file_columns", lambda column: F.lower(column["name"]))
    missing_columns = files.schemas().select(
        "object_path", F.array_except(expected_names, actual_names).alias("lacks")
    )
    filled_columns = {
        name: F.when(
            F.array_contains("lacks", name), value.cast(LOADED_ROW_COLUMNS[name])
        ).otherwise(F.col(name))
        for name, value in defaults.items()
    }
    return (
        lookup_join(
            files.rows(), missing_columns.where("size(lacks) > 0"), "object_path"
        )
        .withColumns(
            {**filled_columns, "defaults_applied": F.zeroifnull(F.array_size("lacks"))}
        )
        .drop("lacks")
    )


def compact(
    files: OpenedFiles, table: SourceTable, target: Folder, rows_per_file: int
) -> DataFrame:
    """Overwrite `target` with a table's loaded rows, compacted by event date, and return per-partition statistics."""
    rows = files.rows_of(table).withColumn("event_date", utc_day(event_time()))
    compacted = StoredTable(target, dict(rows.dtypes), rows_per_file=rows_per_file)
    compacted.replace(rows, partition_by=["event_date"])
    return (
        compacted.read()
        .withColumn("data_file", F.col("_metadata.file_name"))
        .groupBy(F.lit(table.name).alias("table_name"), "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_ids"),
            F.count_distinct("object_path").alias("source_files"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            F.count_distinct("data_file").alias("files_written"),
        )
    )
