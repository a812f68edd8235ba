"""Parse landed objects into typed raw rows and a load outcome for each object.

Columns are matched by name, case-insensitively; extra columns are ignored and missing ones are null. Each file
is loaded entirely or not at all, and a bad file never affects another. Timezone-naive timestamps are read as UTC.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.bank import (
    CHANGE_COLUMNS,
    OFFSET_COLUMNS,
    SOURCE_COLUMNS,
    TABLES,
    SourceTable,
)
from tallyhouse.functions.text_values import from_text
from tallyhouse.operators.frames import cast_to, with_pushdown_barrier, map_in_arrow
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources import parquet_cells
from tallyhouse.sources.messages import per_table
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.scratch import materialize

cloudpickle.register_pickle_by_value(parquet_cells)

SUFFIX = ".parquet"
LOADED, SALVAGED = "loaded", "salvaged"
FAILED_STATUSES = ("unreadable", "bad_values")

LEDGER_COLUMNS = {
    "object_path": "string",
    "file_name": "string",
    "table_name": "string",
    "size_bytes": "bigint",
    "landed_at": "timestamp",
    "outcome": "string",
    "rows_loaded": "bigint",
}
LOADED_ROW_COLUMNS = {
    "table_name": "string",
    "object_path": "string",
    "file_row": "int",
    "landed_at": "timestamp",
    **SOURCE_COLUMNS,
    "customer_id": "string",
    **CHANGE_COLUMNS,
}
"""Combined schema for the loaded rows of all three tables."""

_CHECKED_COLUMNS = {**SOURCE_COLUMNS, **CHANGE_COLUMNS}
_CELL_COLUMNS = {**_CHECKED_COLUMNS, **OFFSET_COLUMNS}
# Values that already have these types need no validation. Strings always do, since they may not be valid Unicode.
_NON_STRING_COLUMNS = {
    name: sql_type for name, sql_type in _CELL_COLUMNS.items() if sql_type != "string"
}


def loaded_columns(table: SourceTable) -> dict[str, str]:
    """Return a table's raw columns plus the source file path and broker offset columns (null if unknown)."""
    return {**table.raw_columns, "object_path": "string", **OFFSET_COLUMNS}


def table_name_from_path() -> Column:
    """Derive the table name from the top-level folder of `object_path`; null for unknown folders."""
    path = F.col("object_path")
    return F.coalesce(
        *(F.when(path.startswith(f"{table.name}/"), table.name) for table in TABLES)
    )


def is_load_candidate() -> Column:
    """Check whether `object_path` is under a table's folder and has the Parquet suffix."""
    return table_name_from_path().isNotNull() & F.col("object_path").endswith(SUFFIX)


@dataclass(frozen=True)
class OpenedFiles:
    """The result of reading landed objects.

    `records` holds one header per object and one record per row; `rejected` holds the paths of files with
    an invalid row. An invalid row's record lists its `bad_columns` and keeps its `original_values` as JSON.
    """

    records: DataFrame
    rejected: DataFrame

    def materialized(self) -> OpenedFiles:
        """Materialize the records so that each file is read only once, for callers that need the rows.

        Materializing the rejected paths gives Spark their actual size, which avoids shuffling the rows.
        """
        records = materialize(self.records, **get_write_options(self.records))
        return OpenedFiles(records, materialize(_get_rejected_paths(records)))

    def without_bad_rows(self) -> OpenedFiles:
        """Drop invalid rows instead of rejecting their files. The remaining rows keep their positions."""
        return OpenedFiles(self.records.where("NOT is_bad"), self.rejected.limit(0))

    def ledger(self) -> DataFrame:
        """Return one row per object with its outcome: other_folder, other_suffix, unreadable, bad_values or loaded."""
        outcome = (
            F.when(F.col("table_name").isNull(), "other_folder")
            .when(~F.col("object_path").endswith(SUFFIX), "other_suffix")
            .when(F.count("file_columns") == 0, "unreadable")
            .when(F.bool_or("is_bad"), "bad_values")
            .otherwise(LOADED)
        )
        file_outcomes = self.records.groupBy(
            "object_path", "table_name", "size_bytes", "landed_at"
        ).agg(
            F.substring_index("object_path", "/", -1).alias("file_name"),
            outcome.alias("outcome"),
            F.when(outcome == LOADED, F.count("file_row"))
            .otherwise(0)
            .alias("rows_loaded"),
        )
        return cast_to(file_outcomes, LEDGER_COLUMNS)

    def schemas(self) -> DataFrame:
        """Return the column names and type kinds (`file_columns`) of each readable file."""
        headers = self.records.where("file_columns IS NOT NULL")
        return headers.select("object_path", "table_name", "landed_at", "file_columns")

    def rows(self) -> DataFrame:
        """Return the rows of valid files across all tables, with each row's primary key as `row_id`."""
        valid_rows = lookup_join(
            self.records.where("file_row IS NOT NULL"),
            self.rejected,
            "object_path",
            "anti",
        )
        return cast_to(
            valid_rows, {**LOADED_ROW_COLUMNS, **OFFSET_COLUMNS, "row_id": "bigint"}
        )

    def rows_of(self, table: SourceTable) -> DataFrame:
        return cast_to(
            self.rows().where(F.col("table_name") == table.name), loaded_columns(table)
        )


def open_files(objects: DataFrame, location: str | None = None) -> OpenedFiles:
    """Read and validate objects on the executors without repartitioning them.

    `objects` must have object_path, landed_at and either `content` or, when the folder's `location` is
    given, size_bytes and a `stored_path` relative to it.
    """
    size_expr, content_column = (
        ("size_bytes", "stored_path")
        if location
        else ("octet_length(content)", "content")
    )
    inputs = objects.select(
        "object_path",
        F.unix_micros("landed_at").alias("landed_micros"),
        F.expr(size_expr).cast("bigint").alias("size_bytes"),
        table_name_from_path().alias("table_name"),
        F.when(is_load_candidate(), F.col(content_column)).alias("content"),
    )
    target_types = {
        name: to_arrow_type(DataType.fromDDL(sql_type))
        for name, sql_type in _NON_STRING_COLUMNS.items()
    }
    table_columns = {table.name: list(table.landed_columns) for table in TABLES}
    reader = parquet_cells.CellReader(table_columns, target_types, location)
    records = _cast_and_validate(map_in_arrow(inputs, reader, reader.schema))
    return OpenedFiles(records, _get_rejected_paths(records))


def _get_rejected_paths(records: DataFrame) -> DataFrame:
    return records.where("is_bad").select("object_path").distinct()


def _cast_and_validate(records: DataFrame) -> DataFrame:
    """Cast values to the raw column types and flag invalid rows as `is_bad`, which rejects their file."""
    typed = records.withColumns(_typed_columns()).withColumn(
        "row_id", per_table(lambda table: F.col(table.key))
    )
    validated = with_pushdown_barrier(
        typed.withColumn("bad_columns", F.expr(_bad_columns_sql())), "bad_columns"
    )
    originals_sql = ", ".join(
        f"'{name}', coalesce({name}{parquet_cells.TEXT_SUFFIX}, string({name}))"
        for name in _CELL_COLUMNS
    )
    is_bad = F.expr("file_row IS NOT NULL AND bad_columns <> ''")
    flagged = validated.withColumns(
        {
            "is_bad": is_bad,
            "original_values": F.when(
                is_bad, F.expr(f"to_json(named_struct({originals_sql}))")
            ),
        }
    )
    return flagged.drop(
        "landed_micros",
        "opaque_columns",
        *(name + parquet_cells.TEXT_SUFFIX for name in _CELL_COLUMNS),
    )


def _bad_columns_sql() -> str:
    """Build SQL that lists, sorted by name, the columns that fail conversion or are required but null."""
    required = {
        "op": "true",
        "ts_ms": "true",
        **{table.key: f"table_name = '{table.name}'" for table in TABLES},
    }

    def build_column_check(name: str) -> str:
        is_null_or_opaque = (
            f"({name} IS NULL OR array_contains(opaque_columns, '{name}'))"
        )
        cast_failed = (
            f"{name}{parquet_cells.TEXT_SUFFIX} IS NOT NULL AND {is_null_or_opaque}"
        )
        return f"IF({cast_failed} OR {name} IS NULL AND {required.get(name, 'false')}, '{name}', NULL)"

    return f"concat_ws(',', {', '.join(map(build_column_check, sorted(_CHECKED_COLUMNS)))})"


@cache
def _typed_columns() -> dict[str, Column]:
    cast_columns = {
        name: _cast_cell(name, sql_type) for name, sql_type in _CELL_COLUMNS.items()
    }
    return {
        "table_name": table_name_from_path(),
        "landed_at": F.timestamp_micros("landed_micros"),
        **cast_columns,
    }


def _cast_cell(name: str, sql_type: str) -> Column:
    text = F.col(name + parquet_cells.TEXT_SUFFIX)
    if name not in _NON_STRING_COLUMNS:
        return from_text(text, sql_type)
    # Inlining these conversions makes the generated method too large for the JVM to JIT-compile, which
    # slows even rows that need no conversion. A lambda keeps them out of that method.
    converted = F.transform(F.array(text), lambda value: from_text(value, sql_type))[0]
    return F.coalesce(name, F.when(text.isNotNull(), converted))
