"""Join the fact table or its aggregates to the current dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.marts import Marts


def get_customers_with_names(marts: Marts) -> DataFrame:
    """Add `customer_name`: first and last name separated by a space, with nulls treated as empty strings."""
    name_parts = (
        F.coalesce(column, F.lit("")) for column in ("first_name", "last_name")
    )
    return marts.customers.withColumn("customer_name", F.concat_ws(" ", *name_parts))


def account_totals(fact: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate volume, transaction count and last activity time by account and the `group_by` columns."""
    return fact.groupBy("account_id", *group_by).agg(
        money_sum("amount").alias("volume"),
        F.count("*").alias("transactions"),
        F.max("event_time").alias("last_activity"),
    )


def activity_by_account(marts: Marts, *group_by: Column | str) -> DataFrame:
    """Return `account_totals` enriched with each account's owner and type.

    Aggregating before the join leaves one row per group, which avoids skew from high-activity accounts.
    """
    accounts = marts.accounts.select("account_id", "customer_id", "account_type")
    return account_totals(marts.fact, *group_by).join(accounts, "account_id", "left")


def denormalize_transactions(marts: Marts) -> DataFrame:
    """Return one row per transaction with its account and customer attributes, which are null if unmatched."""
    accounts = marts.accounts.select(
        "account_id", "customer_id", "account_type", "currency"
    )
    customers = get_customers_with_names(marts).select(
        "customer_id", "customer_name", "email"
    )
    # Join the dimensions first so that the fact table is shuffled at most once.
    enriched_accounts = lookup_join(accounts, customers, "customer_id")
    return lookup_join(
        marts.fact.drop("customer_id"), enriched_accounts, "account_id"
    ).select(
        F.col("transaction_id").cast("string"),
        F.col("account_id").cast("string"),
        *customers.columns,
        "account_type",
        "currency",
        "transaction_type",
        "amount",
        "status",
        "event_time",
    )
