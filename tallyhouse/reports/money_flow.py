"""Money flow by period and transaction type. Uses capture time in UTC and includes all statuses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import OUTFLOW_TYPES, TRANSACTION_TYPES, RawLogs
from tallyhouse.functions.instants import (
    ceil_epoch_millis,
    timestamp_literal,
    utc_year_month,
    utc_day,
    utc_month,
)
from tallyhouse.functions.numbers import money_sum, money_sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.marts import FACT_MONTH_COLUMN, Marts
from tallyhouse.reports.star import activity_by_account


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters on the time range [`since`, `until`), account type and transaction type.

    A slicer set to None is not applied.
    """

    since: datetime | None = None
    until: datetime | None = None
    account_types: Sequence[str] | None = None
    transaction_types: Sequence[str] | None = None

    def apply(self, marts: Marts) -> Marts:
        """Filter the fact table so that the slicers apply to all downstream reports."""
        fact, accounts = marts.fact, marts.accounts
        # The stored fact table is partitioned by month, and partition pruning requires a filter on that column.
        month = F.col(FACT_MONTH_COLUMN) if FACT_MONTH_COLUMN in fact.columns else None
        if self.since is not None:
            fact = fact.where(F.col("event_time") >= timestamp_literal(self.since))
            fact = (
                fact
                if month is None
                else fact.where(month >= utc_year_month(timestamp_literal(self.since)))
            )
        if self.until is not None:
            inclusive_end = timestamp_literal(self.until - timedelta(microseconds=1))
            fact = fact.where(F.col("event_time") <= inclusive_end)
            fact = (
                fact
                if month is None
                else fact.where(month <= utc_year_month(inclusive_end))
            )
        if self.transaction_types is not None:
            fact = fact.where(
                F.col("transaction_type").isin(list(self.transaction_types))
            )
        if self.account_types is not None:
            accounts = accounts.where(
                F.col("account_type").isin(list(self.account_types))
            )
            fact = lookup_join(
                fact, accounts.select("account_id"), "account_id", "semi"
            )
        return marts._replace(fact=fact, accounts=accounts)

    def apply_to_logs(self, logs: RawLogs) -> Marts:
        """Apply the slicers to the logs' current rows, pushing `since` down to the transaction log scan.

        Only this filter is safe to push down: it drops older changes, which never supersede newer ones.
        The others could drop a row's latest change and expose an outdated version.
        """
        if self.since is not None:
            logs = logs._replace(
                transactions=logs.transactions.where(
                    F.col("ts_ms") >= ceil_epoch_millis(self.since)
                )
            )
        return self.apply(Marts.from_logs(logs))


def aggregate_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(_month(), "transaction_type").agg(*_volume_and_count())


def aggregate_by_day(fact: DataFrame) -> DataFrame:
    """Aggregate volume, transaction count and distinct account count by day and transaction type."""
    account_count = F.count_distinct("account_id").alias("accounts")
    return fact.groupBy(_day(), "transaction_type").agg(
        *_volume_and_count(), account_count
    )


def pivot_daily_volume(fact: DataFrame) -> DataFrame:
    """Pivot daily volume into one column per known transaction type, plus one for all other types."""
    category = F.when(
        F.col("transaction_type").isin(*TRANSACTION_TYPES), F.col("transaction_type")
    ).otherwise("other")
    volume_columns = [
        money_sum(F.when(category == name, F.col("amount"))).alias(f"{name}_volume")
        for name in (*TRANSACTION_TYPES, "other")
    ]
    return fact.groupBy(_day()).agg(*volume_columns)


def compute_monthly_net_flow(fact: DataFrame) -> DataFrame:
    """Compute monthly inflow (deposits), outflow (withdrawals and transfers), net flow and cumulative net flow."""

    def sum_volume(*transaction_types: str) -> Column:
        return money_sum_or_zero(
            F.when(F.col("transaction_type").isin(*transaction_types), F.col("amount"))
        )

    monthly = fact.groupBy(_month()).agg(
        sum_volume("deposit").alias("inflow"),
        sum_volume(*OUTFLOW_TYPES).alias("outflow"),
    )
    net_flow = F.col("inflow") - F.col("outflow")
    # An unpartitioned window is safe here because there is only one row per calendar month.
    running_net = F.sum(net_flow).over(Window.orderBy("month"))
    return monthly.withColumns(
        {
            "net_flow": net_flow,
            "cumulative_net": running_net,
            "outflow_exceeds": net_flow < 0,
        }
    )


def compute_type_shares(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("transaction_type").agg(F.count("*").alias("transactions"))
    return counts.withColumn(
        "share", F.col("transactions") / counts.agg(F.sum("transactions")).scalar()
    )


def build_slicer_cube(marts: Marts) -> DataFrame:
    """Build a cube over month, account type and transaction type, with flags marking rolled-up dimensions."""
    flags = {
        "month": "all_months",
        "account_type": "all_account_types",
        "transaction_type": "all_transaction_types",
    }
    totals = (
        activity_by_account(marts, _month(), "transaction_type")
        .cube(*flags)
        .agg(
            *(
                (F.grouping(dimension) == 1).alias(flag)
                for dimension, flag in flags.items()
            ),
            money_sum("volume").alias("volume"),
            F.sum("transactions").alias("transactions"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )
    return totals.select(
        *flags.values(), *flags, "volume", "transactions", "active_customers"
    )


def _month() -> Column:
    return utc_month("event_time").alias("month")


def _day() -> Column:
    return utc_day("event_time").alias("day")


def _volume_and_count() -> list[Column]:
    return [money_sum("amount").alias("volume"), F.count("*").alias("transactions")]
