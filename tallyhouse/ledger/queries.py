"""Ledger queries over a data directory. Legs are always derived from a transaction's latest row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import ACCOUNT, TRANSACTIONS
from tallyhouse.ledger import balances
from tallyhouse.ledger.legs import aggregate_movements, running_balances, to_legs
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log
from tallyhouse.storage.tables import store


def ledger_legs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the double-entry ledger, with a signed amount for each transaction leg."""
    entries = _read_legs(spark, data_dir).select(
        "transaction_id",
        "side",
        "account_id",
        "counterparty_id",
        "run_type",
        "signed_amount",
        "event_time",
    )
    return store(entries, "ledger", location)


def account_net_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credits and debits per account, counting both legs of each transfer."""
    return aggregate_movements(_read_legs(spark, data_dir))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance after every ledger entry."""
    return running_balances(_read_legs(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile account balances with transactions; a mismatch suggests missing change records."""
    return balances.reconcile(
        read_log(spark, data_dir, ACCOUNT), read_log(spark, data_dir, TRANSACTIONS)
    )


def funds_check_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the debits that would have exceeded each account's known balance."""
    return balances.check_funds(
        read_log(spark, data_dir, ACCOUNT), _read_legs(spark, data_dir)
    )


def account_monthly_statement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write monthly statements for every account, partitioned by month."""
    statements = balances.monthly_statements(
        read_log(spark, data_dir, ACCOUNT), _read_legs(spark, data_dir)
    )
    return store(statements, "statements", location, partition_by=["month"])


def daily_balances_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total end-of-day balances by account type and currency."""
    return balances.daily_holdings(read_log(spark, data_dir, ACCOUNT))


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_legs(
        get_current_rows(read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS)
    )
