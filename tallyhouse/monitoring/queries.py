"""Monitoring queries over a data directory."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import ACCOUNT, TRANSACTIONS
from tallyhouse.monitoring import estimates, fraud
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log
from tallyhouse.storage.tables import store


def unusual_amounts(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: int = 720,
    min_history: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Flag amounts above `factor` times their account's mean over the lookback window as possible fraud.

    An account needs at least `min_history` earlier transactions in the window for its mean to be used.
    """
    return fraud.find_amount_outliers(
        _transactions(spark, data_dir),
        timedelta(hours=lookback_hours),
        min_history,
        factor,
    )


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by any chain of transfers, and report each group's size and volume."""
    return fraud.group_linked_accounts(_transfers(spark, data_dir))


def transfer_account_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each account's centrality in the transfer graph to find where funds accumulate."""
    return fraud.rank_accounts_by_flow(_transfers(spark, data_dir), iterations)


def large_transfer_trace(
    spark: SparkSession, data_dir: str, above: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Trace large transfers downstream, returning the minimum hops and earliest arrival per account reached."""
    return fraud.trace_large_transfers(_transfers(spark, data_dir), above)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store daily account sketches and use them to estimate daily, weekly and monthly active accounts."""
    sketches = store(
        estimates.daily_account_sketches(_transactions(spark, data_dir)),
        "account_sketches",
        location,
    )
    return estimates.estimate_trailing_active(sketches, spans=(1, 7, 30))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per month and type, for setting alert thresholds."""
    return estimates.amount_quantiles(
        _transactions(spark, data_dir), percents=(50, 90, 99)
    )


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find accounts with more than `share` of all account changes, in a single pass with bounded memory."""
    return estimates.heavy_hitters(
        read_log(spark, data_dir, ACCOUNT), "account_id", share
    )


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_rows(read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.build_transfer_edges(_transactions(spark, data_dir))
