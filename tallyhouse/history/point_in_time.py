"""Bitemporal point-in-time queries over capture time (ts_ms) and ingestion time (landed_at)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.instants import (
    event_time,
    ceil_epoch_millis,
    timestamp_literal,
    utc_month,
)
from tallyhouse.functions.numbers import money_sum_or_zero
from tallyhouse.operators.latest import change_order_columns, latest_by_key
from tallyhouse.operators.temporal import as_of_join


def account_states_as_of(account_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's actual state just before `as_of`, along with the balance that had landed by then."""
    prior_changes = account_log.where(F.col("ts_ms") < ceil_epoch_millis(as_of))
    sort_key = F.struct(*change_order_columns(account_log))
    had_landed = F.col("landed_at") < timestamp_literal(as_of)
    states = prior_changes.groupBy("account_id").agg(
        F.max_by(
            F.struct("customer_id", "account_type", "currency", "balance", "ts_ms"),
            sort_key,
        ).alias("state"),
        F.bool_or(had_landed).alias("was_known"),
        F.max_by("balance", F.when(had_landed, sort_key)).alias("known_balance"),
    )
    is_restated = F.expr("NOT (was_known AND state.balance <=> known_balance)")
    return states.select(
        "account_id",
        "state.*",
        "was_known",
        "known_balance",
        is_restated.alias("is_restated"),
    )


def with_point_in_time_owners(
    transactions: DataFrame, account_log: DataFrame
) -> DataFrame:
    """Enrich current transactions with the account's owner and type at capture time, and its current owner."""
    order_cols = change_order_columns(account_log)
    states = account_log.select(
        "account_id", *order_cols, "customer_id", "account_type"
    )
    events = transactions.select("transaction_id", "account_id", "amount", "ts_ms")
    return as_of_join(
        events, states, "account_id", order_cols, "transaction_id"
    ).select(
        "transaction_id",
        "account_id",
        "amount",
        event_time().alias("event_time"),
        F.col("state_then.customer_id").alias("customer_id_then"),
        F.col("state_then.account_type").alias("account_type_then"),
        F.col("state_now.customer_id").alias("customer_id_now"),
        F.expr(
            "coalesce(state_then.customer_id <> state_now.customer_id, false) AS owner_changed"
        ),
    )


def restated_flow(transaction_log: DataFrame) -> DataFrame:
    """Compare each month's money flow as of month-end close with its current value.

    All months are computed in one pass. The log is first deduplicated to one row per transaction and landing
    month. The latest version so far then applies to every month-end close until the next landing month.
    """
    monthly_latest = latest_by_key(
        transaction_log.withColumn("known_from", utc_month("landed_at")),
        ["transaction_id", "known_from"],
    )
    landing_window = Window.partitionBy("transaction_id").orderBy("known_from")
    versions = monthly_latest.select(
        "known_from",
        F.lead("known_from").over(landing_window).alias("replaced_in"),
        F.max(F.struct(*change_order_columns(transaction_log), "run_type", "amount"))
        .over(landing_window)
        .alias("row"),
    ).select(
        "known_from",
        "replaced_in",
        "row.*",
        utc_month(event_time("row.ts_ms")).alias("month"),
    )
    is_final = F.col("replaced_in").isNull()
    is_valid_at_close = (F.col("known_from") <= F.col("month")) & (
        is_final | (F.col("month") < F.col("replaced_in"))
    )
    return (
        versions.where(is_final | is_valid_at_close)
        .groupBy("month", F.col("run_type").alias("transaction_type"))
        .agg(
            F.count_if(is_valid_at_close).alias("closing_transactions"),
            F.count_if(is_final).alias("final_transactions"),
            money_sum_or_zero(F.when(is_valid_at_close, F.col("amount"))).alias(
                "closing_volume"
            ),
            money_sum_or_zero(F.when(is_final, F.col("amount"))).alias("final_volume"),
        )
        .withColumn("volume_change", F.col("final_volume") - F.col("closing_volume"))
    )
