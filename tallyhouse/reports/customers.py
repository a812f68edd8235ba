"""Customer rankings and engagement. A transaction belongs to its account's present owner."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bank import CURRENCY
from tallyhouse.functions.instants import to_micros, utc_month
from tallyhouse.functions.numbers import money_or_zero, money_sum
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.plans.marts import Marts
from tallyhouse.reports.star import (
    account_totals,
    activity_by_account,
    get_customers_with_names,
)


def activity_by_name(marts: Marts) -> DataFrame:
    """Volume and transactions per customer_name and account_type.

    Namesakes merge, as they do on a chart's axis, and unknown customers share the name null.
    """
    names = get_customers_with_names(marts).select("customer_id", "customer_name")
    return (
        lookup_join(activity_by_account(marts), names, "customer_id")
        .groupBy("customer_name", "account_type")
        .agg(
            money_sum("volume").alias("volume"),
            F.sum("transactions").alias("transactions"),
        )
    )


def top_by_volume(marts: Marts, top: int) -> DataFrame:
    """The `top` names by total volume, each split by account type."""
    activity = activity_by_name(marts)
    totals = activity.groupBy("customer_name").agg(
        money_sum("volume").alias("total_volume")
    )
    leaders = F.broadcast(_rank_top_n(totals, "total_volume", top))
    return join_null_safe(activity, leaders, ["customer_name"], "inner").select(
        "name_rank", "account_type", "customer_name", "volume", "total_volume"
    )


def top_by_transactions(marts: Marts, top: int) -> DataFrame:
    totals = (
        activity_by_name(marts)
        .groupBy("customer_name")
        .agg(F.sum("transactions").alias("transactions"))
    )
    return _rank_top_n(totals, "transactions", top)


def _rank_top_n(totals: DataFrame, measure: str, top: int) -> DataFrame:
    order = [F.desc_nulls_last(measure), F.asc_nulls_last("customer_name")]
    # Limiting first keeps a heap per task, and leaves only `top` rows for the window.
    leaders = totals.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).alias("name_rank"), "*"
    )


def build_customer_overview(
    marts: Marts, newest_event: DataFrame, dormant_after: timedelta
) -> DataFrame:
    """One row per customer, who is dormant without activity in the period before `newest_event`.

    `newest_event` is a frame with one timestamp.
    """
    holdings = (
        marts.accounts.join(account_totals(marts.fact), "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts"),
            F.sum(F.when(F.col("currency") == CURRENCY, F.col("balance"))).alias(
                "usd_balance"
            ),
            F.sum("transactions").alias("transactions"),
            F.sum("volume").alias("volume"),
            F.max("last_activity").alias("last_activity"),
        )
    )
    idle = F.unix_micros(newest_event.scalar()) - F.unix_micros("last_activity")
    return marts.customers.join(holdings, "customer_id", "left").select(
        "customer_id",
        "email",
        F.zeroifnull("accounts").alias("accounts"),
        money_or_zero("usd_balance").alias("usd_balance"),
        F.zeroifnull("transactions").alias("transactions"),
        money_or_zero("volume").alias("volume"),
        "last_activity",
        F.coalesce(idle > to_micros(dormant_after), F.lit(True)).alias("is_dormant"),
    )


def cohort_activity(marts: Marts, staged_customers: DataFrame) -> DataFrame:
    """Per joining month and month of activity, how many of the cohort's customers transacted.

    The joining date comes from staging, since the dimension doesn't carry it.
    """
    members = staged_customers.select(
        "customer_id", utc_month("created_at").alias("cohort_month")
    )
    monthly = activity_by_account(
        marts, utc_month("event_time").alias("activity_month")
    )
    active = (
        lookup_join(
            monthly.select("customer_id", "activity_month").distinct(),
            members,
            "customer_id",
            "inner",
        )
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("active_customers"))
    )
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    share = F.col("active_customers") / F.col("cohort_size")
    return join_null_safe(active, sizes, ["cohort_month"], "inner").withColumn(
        "active_share", share
    )
