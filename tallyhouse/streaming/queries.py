"""Queries that replay a data folder through a streaming job in micro-batches and return its result.

When rerun with the same `location`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import ORDER_COLUMNS
from tallyhouse.functions.instants import timestamp_literal, utc_midnight
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import inventory
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.erasure import erase_deleted_rows
from tallyhouse.plans.marts import FACT_COLUMNS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.dataset import (
    MESSAGE_COLUMNS,
    log_archive,
    message_archive,
    read_messages,
    read_repairs,
)
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import get_job_folder
from tallyhouse.streaming.alerts import ActivitySessions, OutflowAlerts
from tallyhouse.streaming.current_state import (
    CustomerHistory,
    FactUpserts,
    LatestAccounts,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.landing import ROWS_PER_FILE, ChangeLanding
from tallyhouse.streaming.matching import UnmatchedBookings
from tallyhouse.streaming.repairs import QuarantineReplay
from tallyhouse.streaming.replay import Inbox, replay
from tallyhouse.streaming.totals import MoneyFlow, NetMovement

FIRST_RUN_AT = utc_midnight("2025-05-01")


def land_change_stream(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Land the change messages as typed Parquet files, one folder per table, and read them back."""
    return _run_landing_job(
        data_dir, get_job_folder(spark, "landing", location), rows_per_file
    ).result()


def change_stream_to_marts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the change feed through every layer and return the fact table joined with dimension attributes."""
    folder = get_job_folder(spark, "feed_to_marts", location)
    warehouse = Warehouse(spark, folder / "warehouse")
    run_daily(
        _run_landing_job(data_dir, folder / "stream", ROWS_PER_FILE).landing,
        warehouse,
        datetime.now(UTC),
    )
    fact, customers, accounts = warehouse.marts()
    attributes = ["account_type", "first_name", "last_name"]
    account_holders = lookup_join(
        accounts, customers.drop("event_time"), "customer_id"
    ).select("account_id", *attributes)
    return lookup_join(fact, account_holders, "account_id").select(
        *FACT_COLUMNS, *attributes
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_replay_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Land the feed, apply repairs made before `first_replay_at`, then all repairs, and return message outcomes."""
    repairs = read_repairs(spark, data_dir)
    job = QuarantineReplay(
        _run_landing_job(
            data_dir, get_job_folder(spark, "landing", location), ROWS_PER_FILE
        )
    )
    job.apply(repairs.where(F.col("repaired_at") < timestamp_literal(first_replay_at)))
    job.apply(repairs)
    return job.outcomes()


def warehouse_apply_deletes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Build a warehouse from the feed, apply source deletes, rerun the load, and return metrics for each stage."""
    folder = get_job_folder(spark, "erasure", location)
    job = ChangeLanding(folder / "stream")
    inbox = Inbox(folder / "inbox", MESSAGE_COLUMNS)
    warehouse = Warehouse(spark, folder / "warehouse")
    before_first_run = F.col("broker_time") < timestamp_literal(first_run_at)
    for run_filter, run_at in (
        (before_first_run, first_run_at),
        (~before_first_run, datetime.now(UTC)),
    ):
        inbox.deliver(read_messages(spark, data_dir).where(run_filter))
        job.drain(inbox.stream())
        run_daily(job.landing, warehouse, run_at)
    stages = {"before": inventory.get_stored_models(warehouse)}
    erase_deleted_rows(warehouse, job.deletes.read())
    stages["erased"] = inventory.get_stored_models(warehouse)
    run_daily(job.landing, warehouse, datetime.now(UTC))
    stages["rerun"] = inventory.get_stored_models(warehouse)
    metrics = ("model AS table_name", "row_count", "distinct_ids", "money_total")
    return union_all(
        inventory.measure(models).selectExpr(f"'{stage}' AS stage", *metrics)
        for stage, models in stages.items()
    )


def stream_latest_account(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the latest state of each account from its change log, to serve balances between daily runs."""
    return _run_replay_job(LatestAccounts, spark, data_dir, location)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert into the transaction fact table, updating owners for late-arriving or reassigned accounts."""
    return _run_replay_job(FactUpserts, spark, data_dir, location)


def stream_customer_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain customer version history from the change log, inserting late-arriving changes in order."""
    return _run_replay_job(CustomerHistory, spark, data_dir, location)


def stream_money_flow(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running totals per day and type, without double-counting corrected transactions."""
    return _run_replay_job(MoneyFlow, spark, data_dir, location)


def stream_net_movement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain each account's running net movement, without double-counting duplicates or corrections."""
    return _run_replay_job(NetMovement, spark, data_dir, location)


def stream_outflow_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    min_payments: int = 4,
) -> DataFrame:
    """Alert on accounts with at least `min_payments` outgoing payments in a one-hour sliding window."""
    return _run_replay_job(
        OutflowAlerts, spark, data_dir, location, min_payments=min_payments
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each account's bookings, allowing gaps of up to 30 minutes within a session."""
    return _run_replay_job(ActivitySessions, spark, data_dir, location)


def stream_unmatched_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find bookings with no matching account balance update."""
    return _run_replay_job(UnmatchedBookings, spark, data_dir, location)


def _run_landing_job(
    data_dir: str, folder: Folder, rows_per_file: int
) -> ChangeLanding:
    job = ChangeLanding(folder, rows_per_file)
    replay(job, [message_archive(data_dir)])
    return job


def _run_replay_job(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    **job_kwargs: Any,
) -> DataFrame:
    job = job_class(get_job_folder(spark, "stream", location), **job_kwargs)
    required_columns = {
        table: {table.key, *names, "op", *ORDER_COLUMNS}
        for table, names in job.reads.items()
    }
    replay(
        job,
        [
            log_archive(data_dir, table).narrowed(names)
            for table, names in required_columns.items()
        ],
    )
    return job.result()
