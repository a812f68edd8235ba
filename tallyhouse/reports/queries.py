"""Dashboard queries over a data directory, using the latest state of each row."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.instants import event_time, utc_midnight
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.marts import Marts
from tallyhouse.plans.queries import backfilled_warehouse, open_warehouse
from tallyhouse.reports import customers, dashboard, money_flow, star
from tallyhouse.sources.dataset import read_logs
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import store

SAVINGS_SLICE = money_flow.Slicers(
    since=utc_midnight("2025-02-01"),
    until=utc_midnight("2025-05-01"),
    account_types=("savings",),
    transaction_types=("deposit", "transfer"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bring the warehouse up to date, then rebuild the dashboard table from its marts."""
    return dashboard.refresh_dashboard(
        backfilled_warehouse(spark, data_dir, location, [datetime.now(UTC)])
    )


def dashboard_sliced(
    spark: SparkSession,
    data_dir: str,
    slicers: money_flow.Slicers = SAVINGS_SLICE,
    location: str | None = None,
) -> DataFrame:
    """Return the data points for all dashboard visuals, filtered by `slicers`.

    Reads the stored marts of the warehouse at `location` if given, otherwise the change logs.
    """
    if location:
        return dashboard.build_sliced_visuals(open_warehouse(spark, location), slicers)
    marts = slicers.apply_to_logs(read_logs(spark, data_dir))
    # Materialize the filtered data: cards and charts all read it, and it is much smaller than the logs.
    filtered_fact = marts.fact.select(
        "account_id", "transaction_type", "amount", "event_time"
    )
    fact, accounts = run_concurrently(
        spark, [partial(materialize, df) for df in (filtered_fact, marts.accounts)]
    )
    return dashboard.build_visuals(marts._replace(fact=fact, accounts=accounts))


def transaction_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a denormalized table of transactions joined to their current account and customer."""
    return store(
        star.denormalize_transactions(_marts(spark, data_dir)),
        "transaction_star",
        location,
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume and the customer, transaction and account counts."""
    logs = read_logs(spark, data_dir)
    # A log has the same distinct ids as its current rows, so the dimensions don't need deduplicating.
    return dashboard.build_kpi_cards(
        Marts.from_logs(logs)._replace(customers=logs.customers, accounts=logs.account)
    )


def top_customers_by_volume(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top customers by volume for the bar chart, with one bar segment per account type."""
    return customers.top_by_volume(_marts(spark, data_dir), top)


def most_active_customers(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top customers by transaction count for the bar chart. Incoming transfers are not counted."""
    return customers.top_by_transactions(_marts(spark, data_dir), top)


def money_flow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume and count by month and type."""
    return money_flow.aggregate_by_month(_marts(spark, data_dir).fact)


def money_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction volume, with one column per type."""
    return money_flow.pivot_daily_volume(_marts(spark, data_dir).fact)


def inflow_outflow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly inflow and outflow, with a cumulative net flow to reveal sustained outflows."""
    return money_flow.compute_monthly_net_flow(_marts(spark, data_dir).fact)


def transaction_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's share of the transaction count for the donut chart."""
    return money_flow.compute_type_shares(_marts(spark, data_dir).fact)


def money_flow_sliced(
    spark: SparkSession, data_dir: str, slicers: money_flow.Slicers = SAVINGS_SLICE
) -> DataFrame:
    """Return daily money flow filtered by date range, account type and transaction type."""
    return money_flow.aggregate_by_day(
        slicers.apply_to_logs(read_logs(spark, data_dir)).fact
    )


def slicer_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a cube over month, account type and transaction type, so that slicing avoids a fact table scan.

    Distinct customer counts are non-additive, so every subtotal is stored.
    """
    return store(
        money_flow.build_slicer_cube(_marts(spark, data_dir)), "slicer_totals", location
    )


def customer_overview(
    spark: SparkSession, data_dir: str, dormant_days: int = 60
) -> DataFrame:
    """Summarize each customer's balances and activity, and flag those inactive for over `dormant_days` days.

    Inactivity is measured up to the latest change in the log, so the result is independent of wall-clock time.
    """
    logs = read_logs(spark, data_dir)
    latest_event_time = logs.transactions.agg(event_time(F.max("ts_ms")))
    return customers.build_customer_overview(
        Marts.from_logs(logs), latest_event_time, timedelta(days=dormant_days)
    )


def customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retention table with the share of each monthly signup cohort that is active in each month."""
    marts = _marts(spark, data_dir)
    return customers.cohort_activity(marts, staged_customers=marts.customers)


def _marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts.from_logs(read_logs(spark, data_dir))
