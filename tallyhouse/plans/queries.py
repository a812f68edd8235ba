"""Queries that build warehouse layers from a data directory and return the stored results.

Each takes the warehouse `location`, which defaults to a new folder on shared storage. History is
backfilled by replaying a run at each of `run_times` over the rows that had landed by that time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, CUSTOMERS, TRANSACTIONS, SourceTable
from tallyhouse.functions.instants import timestamp_literal, utc_midnight
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans import inventory
from tallyhouse.plans.backfill import backfill, backfill_snapshot, iter_run_filters
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.incremental import IncrementalFactJob
from tallyhouse.plans.marts import current_versions, build_fact_rows
from tallyhouse.plans.recovery import (
    classify_files_for_retirement,
    build_salvage_report,
    salvage_skipped_files,
)
from tallyhouse.plans.staging import (
    get_current_rows,
    publish_staging_view,
    build_staging_model,
)
from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.dataset import (
    log_archive,
    read_landed_objects,
    read_log,
    read_logs,
)
from tallyhouse.sources.landed_files import LOADED_ROW_COLUMNS
from tallyhouse.sources.landing_folder import LandingFolder, WorkingCopy
from tallyhouse.storage.scratch import get_job_folder, materialize

RUN_TIMES = (
    utc_midnight("2025-03-01"),
    utc_midnight("2025-05-01"),
    utc_midnight("2025-07-01"),
)
FIRST_LOAD_AT = utc_midnight("2025-07-08")
INCREMENT_START = utc_midnight("2025-06-01")
DAILY_RUN_AT = utc_midnight("2025-07-16")


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    return Warehouse(spark, get_job_folder(spark, "warehouse", location))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's latest state as a view over the change log."""
    return publish_staging_view(read_log(spark, data_dir, CUSTOMERS), CUSTOMERS)


def stg_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each account's latest state and balance as a view over the change log."""
    return publish_staging_view(read_log(spark, data_dir, ACCOUNT), ACCOUNT)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each transaction's latest state as a view over the change log."""
    return publish_staging_view(read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def customer_lookup(
    spark: SparkSession, data_dir: str, customer_id: str | int = "18"
) -> DataFrame:
    """Look up one customer's current state. The id is matched as a string, with the filter pushed down to the scan."""
    change_log = read_log(spark, data_dir, CUSTOMERS).where(
        F.col("customer_id") == str(customer_id)
    )
    return build_staging_model(change_log, CUSTOMERS)


def customers_snapshot(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Build the SCD Type 2 snapshot of each customer's name and contact details as of every run.

    A version is valid from the run that first captured it. Changes reverted between two runs are not recorded.
    """
    return (
        _build_warehouse_with_snapshot(spark, data_dir, CUSTOMERS, location, run_times)
        .snapshots[CUSTOMERS]
        .read()
    )


def account_snapshot(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Build the SCD Type 2 snapshot of each account's owner, type and currency as of every run.

    Balances change too often to track, so each version keeps the balance it was created with.
    """
    return (
        _build_warehouse_with_snapshot(spark, data_dir, ACCOUNT, location, run_times)
        .snapshots[ACCOUNT]
        .read()
    )


def customer_history_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[str | int] = ("18", "62", "26"),
    location: str | None = None,
) -> DataFrame:
    """Return all snapshot versions of the given customers, numbered from oldest to newest.

    If `location` is given, its snapshot is read but not modified. Otherwise, one is built for these ids only.
    """
    is_requested = F.col("customer_id").isin(*map(str, customer_ids))
    warehouse = open_warehouse(spark, location)
    if location is None:
        backfill_snapshot(
            warehouse,
            CUSTOMERS,
            read_log(spark, data_dir, CUSTOMERS).where(is_requested),
            RUN_TIMES,
        )
    elif not warehouse.snapshots[CUSTOMERS].exists():
        raise FileNotFoundError(f"{location} holds no customer snapshot")
    versions = warehouse.snapshots[CUSTOMERS].read(
        narrow=lambda df: df.where(is_requested)
    )
    version_no = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return versions.select(
        "customer_id",
        version_no.alias("version_no"),
        *CUSTOMERS.tracked,
        "event_time",
        "valid_from",
        "valid_to",
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Build the customer dimension from all snapshot versions; `is_current` flags the current one."""
    return _build_dimension(spark, data_dir, CUSTOMERS, location, run_times)


def dim_account(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Build the account dimension from all snapshot versions; `is_current` flags the current one."""
    return _build_dimension(spark, data_dir, ACCOUNT, location, run_times)


def dim_customers_current(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the current customer dimension for star schema joins, with one row per customer."""
    return current_versions(dim_customers(spark, data_dir, location))


def dim_account_current(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the current account dimension for star schema joins, with one row per account."""
    return current_versions(dim_account(spark, data_dir, location))


def fct_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the fact table with one row per transaction, attributed to the account's current owner."""
    warehouse = open_warehouse(spark, location)
    transactions, accounts = (
        read_log(spark, data_dir, table) for table in (TRANSACTIONS, ACCOUNT)
    )
    fact_rows = build_fact_rows(transactions, get_current_rows(accounts, ACCOUNT))
    warehouse.upsert_fact(fact_rows, datetime.now(UTC), staged_from=transactions)
    return warehouse.fact()


def fct_incremental_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: datetime = INCREMENT_START,
) -> DataFrame:
    """Update the fact table incrementally from unprocessed rows, and return the inserted or updated rows.

    A new fact table is initialized with the rows that landed before `since`.
    """
    job = IncrementalFactJob(get_job_folder(spark, "incremental_fact", location))
    accounts, transactions = (
        log_archive(data_dir, table) for table in (ACCOUNT, TRANSACTIONS)
    )
    if not job.reached.exists():
        job.update(accounts, transactions, until=since)
    return job.update(accounts, transactions)


def transform_layers_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Run staging, snapshots and marts at each run time, and report metrics for all eight models after each run."""
    warehouse = open_warehouse(spark, location)
    logs = read_logs(spark, data_dir)
    reports = []
    for run_at, landed_filter in iter_run_filters(run_times):
        landed_logs = logs.where(landed_filter)
        run_transform(warehouse, run_at, logs=landed_logs)
        stored_models = [
            *inventory.get_snapshot_models(warehouse),
            *inventory.get_mart_models(warehouse),
        ]
        metrics = inventory.measure(
            [*inventory.get_staging_models(landed_logs), *stored_models]
        )
        reports.append(metrics.withColumn("run_at", timestamp_literal(run_at)))
    return union_all(reports).select(
        "run_at", "model", "row_count", "distinct_ids", "newest_event"
    )


def load_landed_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Restore the landing folder, load its valid files into the raw tables, and return those tables' rows."""
    landing, warehouse = _open_landing_and_warehouse(spark, location)
    landing.restore(read_landed_objects(spark, data_dir))
    warehouse.raw.load_new_files(landing)
    raw_dfs = (
        df.withColumn("table_name", F.lit(table.name))
        for table, df in warehouse.raw.logs().by_table()
    )
    return union_all(pad_to(df, LOADED_ROW_COLUMNS) for df in raw_dfs)


def load_new_files_only(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Run three loads and report their counts: files landed before `first_load_at`, the rest, then no new files."""
    landing, warehouse = _open_landing_and_warehouse(spark, location)
    objects = read_landed_objects(spark, data_dir)
    in_first_load = F.col("landed_at") < timestamp_literal(first_load_at)
    reports = []
    for load_no, batch in enumerate(
        [objects.where(in_first_load), objects.where(~in_first_load), None], start=1
    ):
        if batch is not None:
            landing.restore(batch)
        load_summary = inventory.summarize_load_growth(
            warehouse.raw, warehouse.raw.load_new_files(landing)
        )
        reports.append(load_summary.select(F.lit(load_no).alias("load_no"), "*"))
    return union_all(reports)


def skipped_file_salvage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landing folder, recover valid rows from skipped files, and report each skipped row's outcome."""
    landing, warehouse = _open_landing_and_warehouse(spark, location)
    landing.restore(read_landed_objects(spark, data_dir))
    warehouse.raw.load_new_files(landing)
    salvage_skipped_files(landing, warehouse.raw)
    return build_salvage_report(warehouse.raw)


def landed_file_retirement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Simulate deleting loaded files between two loads on a working copy, to show that no rows are lost."""
    landing = WorkingCopy(spark)
    raw = open_warehouse(spark, location).raw
    objects = read_landed_objects(spark, data_dir)
    in_first_load = F.col("landed_at") < timestamp_literal(first_load_at)
    landing.restore(objects.where(in_first_load))
    raw.load_new_files(landing)
    landing.restore(objects.where(~in_first_load))
    decisions = materialize(classify_files_for_retirement(landing, raw))
    landing.discard(decisions.where("decision = 'retired'"))
    raw.load_new_files(landing)

    remaining_files = landing.listing().select(
        "object_path", F.lit(True).alias("in_folder")
    )
    source_paths = union_all(df.select("object_path") for df in raw.logs())
    row_counts = source_paths.groupBy("object_path").agg(F.count("*").alias("raw_rows"))
    report = decisions.join(remaining_files, "object_path", "left").join(
        row_counts, "object_path", "left"
    )
    return report.fillna({"in_folder": False, "raw_rows": 0})


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_at: datetime = DAILY_RUN_AT,
) -> DataFrame:
    """Run the daily batch on an initialized warehouse, and compare its tables before and after."""
    landing, warehouse = established_warehouse(spark, data_dir, location)
    baseline = inventory.measure(inventory.get_stored_models(warehouse)).selectExpr(
        "model", "row_count AS rows_before"
    )
    run_daily(landing, warehouse, run_at)
    return baseline.join(
        inventory.measure(inventory.get_stored_models(warehouse)), "model"
    ).selectExpr(
        "model AS table_name",
        "rows_before",
        "row_count AS rows_after",
        "distinct_ids",
        "money_total",
    )


def backfilled_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> Warehouse:
    """Return a warehouse with its snapshots and marts backfilled for each of `run_times`."""
    warehouse = open_warehouse(spark, location)
    backfill(warehouse, read_logs(spark, data_dir), run_times)
    return warehouse


def established_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    built_at: datetime = RUN_TIMES[-1],
) -> tuple[LandingFolder, Warehouse]:
    """Return a landing folder that is not yet loaded, and a warehouse built once from copies of the raw logs."""
    landing, warehouse = _open_landing_and_warehouse(spark, location)
    objects = read_landed_objects(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(warehouse.raw.import_logs, data_dir),
            partial(landing.restore, objects),
        ],
    )
    if not warehouse.fact_table.exists():
        run_transform(warehouse, built_at)
    return landing, warehouse


def _open_landing_and_warehouse(
    spark: SparkSession, location: str | None
) -> tuple[LandingFolder, Warehouse]:
    warehouse = open_warehouse(spark, location)
    return LandingFolder(warehouse.folder / "landing"), warehouse


def _build_warehouse_with_snapshot(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    location: str | None,
    run_times: Sequence[datetime],
) -> Warehouse:
    warehouse = open_warehouse(spark, location)
    backfill_snapshot(warehouse, table, read_log(spark, data_dir, table), run_times)
    return warehouse


def _build_dimension(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    location: str | None,
    run_times: Sequence[datetime],
) -> DataFrame:
    warehouse = _build_warehouse_with_snapshot(
        spark, data_dir, table, location, run_times
    )
    warehouse.rebuild_dimension(table)
    return warehouse.dimension(table)
