"""Row counts and control totals of the warehouse's tables, used to validate a run."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import TABLES, TRANSACTIONS, VERSIONED_TABLES, RawLogs
from tallyhouse.functions.instants import event_time
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.frames import literal_rows, union_all
from tallyhouse.plans.marts import FACT_TABLE_NAME, dimension_name
from tallyhouse.plans.raw import RawLayer
from tallyhouse.plans.staging import staging_name
from tallyhouse.plans.warehouse import Warehouse, snapshot_name
from tallyhouse.sources.landed_files import LOADED

# Match only canonical integers (no leading zeros), so that the ids '7' and '007' remain distinct.
_NUMERIC_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"


class Model(NamedTuple):
    """A point-in-time view of a table, unaffected by later runs, with the name of its key column."""

    name: str
    key: str
    rows: DataFrame


def get_raw_models(logs: RawLogs) -> list[Model]:
    return [
        Model(table.raw_name, table.key, df.withColumn("event_time", event_time()))
        for table, df in logs.by_table()
    ]


def get_staging_models(logs: RawLogs) -> list[Model]:
    """Return only each staged row's id and event time, using an aggregation to avoid ranking the log."""
    latest_time = event_time(F.max("ts_ms")).alias("event_time")
    return [
        Model(staging_name(table), table.key, df.groupBy(table.key).agg(latest_time))
        for table, df in logs.by_table()
    ]


def get_snapshot_models(warehouse: Warehouse) -> list[Model]:
    return [
        Model(snapshot_name(table), table.key, snapshot.read())
        for table, snapshot in warehouse.snapshots.items()
    ]


def get_mart_models(warehouse: Warehouse) -> list[Model]:
    dimensions = [
        Model(dimension_name(table), table.key, warehouse.dimension(table))
        for table in VERSIONED_TABLES
    ]
    return [
        *dimensions,
        Model(FACT_TABLE_NAME, TRANSACTIONS.key, warehouse.fact_table.read()),
    ]


def get_stored_models(warehouse: Warehouse) -> list[Model]:
    return [
        *get_raw_models(warehouse.raw.logs()),
        *get_snapshot_models(warehouse),
        *get_mart_models(warehouse),
    ]


def measure(models: Iterable[Model]) -> DataFrame:
    """Compute row_count, distinct_ids, newest_event and money_total per `model`, including empty models.

    Distinct counts are exact. Ids are packed into 64-bit bitmaps, so adjacent ids share one shuffled row.
    """
    models = list(models)
    names = literal_rows(
        models[0].rows.sparkSession,
        {"model": "string"},
        [[model.name] for model in models],
    )
    return (
        union_all([*map(_prepare_for_metrics, models), names])
        .groupBy("model", "block", "text_id")
        .agg(
            F.count("is_row").alias("row_count"),
            F.bit_or("bit").alias("bits"),
            F.max("event_time").alias("event_time"),
            F.sum("money").alias("money"),
        )
        .groupBy("model")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(F.sum(F.bit_count("bits"))).alias("distinct_ids"),
            F.max("event_time").alias("newest_event"),
            money_sum("money").alias("money_total"),
        )
    )


def summarize_load_growth(raw: RawLayer, load_no: int | None) -> DataFrame:
    """Return per-table file and row counts for the last load, alongside the raw layer's totals.

    `load_no` is the value that load returned, which is None if it found no new files.
    """

    def build_counters(since: int, file_col: str, row_col: str) -> list[DataFrame]:
        loaded = (
            raw.ledger(since)
            .where(F.col("outcome") == LOADED)
            .selectExpr("table_name", f"1 AS {file_col}")
        )
        logs = raw.logs(since).by_table()
        return [
            loaded,
            *(
                log.selectExpr(f"'{table.name}' AS table_name", f"1 AS {row_col}")
                for table, log in logs
            ),
        ]

    count_cols = ("files_loaded", "rows_loaded", "files_total", "rows_total")
    schema = {"table_name": "string", **dict.fromkeys(count_cols, "int")}
    zeros = literal_rows(
        raw.spark, schema, [[table.name, 0, 0, 0, 0] for table in TABLES]
    )
    added = (
        []
        if load_no is None
        else build_counters(load_no, "files_loaded", "rows_loaded")
    )
    return (
        union_all([zeros, *added, *build_counters(0, "files_total", "rows_total")])
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "files_already_loaded", F.col("files_total") - F.col("files_loaded")
        )
        .select(
            "table_name",
            "files_loaded",
            "rows_loaded",
            "files_already_loaded",
            "rows_total",
        )
    )


def _prepare_for_metrics(model: Model) -> DataFrame:
    money_col = next(
        (name for name in ("balance", "amount") if name in model.rows.columns), "NULL"
    )
    key = F.col(model.key)
    is_numeric = dict(model.rows.dtypes)[model.key] == "bigint"
    numeric_id = (
        key
        if is_numeric
        else F.when(key.cast("string").rlike(_NUMERIC_ID_PATTERN), key.cast("bigint"))
    )
    return model.rows.withColumn("_number", numeric_id).selectExpr(
        f"'{model.name}' AS model",
        "true AS is_row",
        "shiftright(_number, 6) AS block",
        f"IF(_number IS NULL, CAST({model.key} AS string), NULL) AS text_id",
        f"IF({model.key} IS NULL, 0L, shiftleft(1L, int(coalesce(_number, 0) & 63))) AS bit",
        "event_time",
        f"CAST({money_col} AS decimal(18,2)) AS money",
    )
