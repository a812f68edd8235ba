"""History queries over a data directory."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import ACCOUNT, CUSTOMERS, TRANSACTIONS, VERSIONED_TABLES
from tallyhouse.functions.instants import utc_midnight
from tallyhouse.history import point_in_time
from tallyhouse.history.audit_trail import column_changes
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.versions import build_versions_from_log
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.backfill import backfill_nightly
from tallyhouse.plans.queries import open_warehouse
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log
from tallyhouse.storage.tables import store

AUDIT_DATE = utc_midnight("2025-05-01")


def customers_history_from_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the full customer history, including intermediate versions between snapshot runs."""
    versions = build_versions_from_log(
        read_log(spark, data_dir, CUSTOMERS), CUSTOMERS.key, CUSTOMERS.tracked
    )
    return store(versions, "customer_history", location)


def account_snapshot_daily_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the warehouse's account snapshot as if the job had run nightly."""
    warehouse = open_warehouse(spark, location)
    backfill_nightly(warehouse, ACCOUNT, read_log(spark, data_dir, ACCOUNT))
    versions = warehouse.snapshots[ACCOUNT].read()
    return versions.select(
        "account_id",
        "valid_from",
        "valid_to",
        "customer_id",
        "account_type",
        "balance",
        "currency",
        "ts_ms",
    )


def tracked_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to name, email, owner, account type and currency, with timestamps and old and new values."""
    audit_tasks = [
        partial(column_changes, read_log(spark, data_dir, table), table)
        for table in VERSIONED_TABLES
    ]
    return union_all(run_concurrently(spark, audit_tasks))


def account_state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_DATE
) -> DataFrame:
    """Return each account's point-in-time state and whether late-arriving rows have restated it."""
    return point_in_time.account_states_as_of(
        read_log(spark, data_dir, ACCOUNT), moment
    )


def transaction_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account owner at each transaction's capture time; the fact table has only the current owner."""
    transactions = get_current_rows(
        read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    )
    return point_in_time.with_point_in_time_owners(
        transactions, read_log(spark, data_dir, ACCOUNT)
    )


def money_flow_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the money flow reported at month-end close with the current figures."""
    return point_in_time.restated_flow(read_log(spark, data_dir, TRANSACTIONS))
