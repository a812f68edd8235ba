"""Reconcile reported account balances with the ledger and compute balance history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.instants import event_time, utc_day, utc_month
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from tallyhouse.ledger.legs import LEG_ORDER, aggregate_movements, to_legs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import (
    change_order_columns,
    earliest_by_key,
    latest_by_key,
)
from tallyhouse.operators.overdraft import replay_without_overdraft
from tallyhouse.storage.scratch import materialize


def reconcile(account_log: DataFrame, transaction_log: DataFrame) -> DataFrame:
    """Check each account's latest balance against its opening balance plus the legs captured since.

    A transaction first captured at or before the account's first row is part of that opening balance,
    even if it was updated later.
    """
    account_order = F.struct(*change_order_columns(account_log))
    accounts = materialize(
        account_log.groupBy("account_id").agg(
            F.min("ts_ms").alias("opened_ms"),
            F.min_by("balance", account_order).alias("opening_balance"),
            F.max_by("balance", account_order).alias("reported_balance"),
        )
    )
    posting_fields = F.struct("account_id", "related_account_id", "run_type", "amount")
    transactions = transaction_log.groupBy("transaction_id").agg(
        F.min("ts_ms").alias("first_ms"),
        F.max_by(
            posting_fields, F.struct(*change_order_columns(transaction_log))
        ).alias("latest"),
    )
    legs = to_legs(transactions.select("first_ms", "latest.*"))
    net_movements = (
        lookup_join(
            legs, accounts.select("account_id", "opened_ms"), "account_id", "inner"
        )
        .where("first_ms > opened_ms")
        .groupBy("account_id")
        .agg(F.sum("signed_amount").alias("movement"))
    )
    movement = money_or_zero("movement")
    difference = (F.col("reported_balance") - F.col("opening_balance") - movement).cast(
        MONEY_TOTAL_TYPE
    )
    return accounts.join(net_movements, "account_id", "left").select(
        "account_id",
        "opening_balance",
        "reported_balance",
        movement.alias("movement"),
        difference.alias("difference"),
        F.when(difference == 0, "match")
        .when(difference != 0, "mismatch")
        .otherwise("unknown")
        .alias("outcome"),
    )


def check_funds(account_log: DataFrame, legs: DataFrame) -> DataFrame:
    """Replay each account's legs from its first logged balance, rejecting debits with insufficient funds."""
    opening_balances = materialize(
        earliest_by_key(account_log, "account_id").select(
            "account_id",
            F.col("ts_ms").alias("opened_ms"),
            F.zeroifnull("balance").cast("decimal(10,2)").alias("opening_balance"),
        )
    )
    legs_since_opening = lookup_join(
        legs, opening_balances, "account_id", "inner"
    ).where("ts_ms > opened_ms")
    return replay_without_overdraft(
        opening_balances.drop("opened_ms"), legs_since_opening, LEG_ORDER
    )


def monthly_statements(account_log: DataFrame, legs: DataFrame) -> DataFrame:
    """Return one row per account and month, from its first month to the log's last, including inactive months."""
    changes = account_log.withColumn("changed_in", utc_month(event_time()))
    # Deduplication leaves one row per account and month, so the number of months bounds the window size.
    account_window = Window.partitionBy("account_id").orderBy("changed_in")
    balance_intervals = latest_by_key(changes, ["account_id", "changed_in"]).select(
        "account_id",
        "changed_in",
        "balance",
        F.lag("balance").over(account_window).alias("balance_before"),
        F.add_months(F.lead("changed_in").over(account_window), -1).alias(
            "held_through"
        ),
    )
    held_through = F.coalesce("held_through", changes.agg(F.max("changed_in")).scalar())
    monthly_balances = balance_intervals.withColumn(
        "held_through", held_through
    ).withColumn(
        "month",
        F.explode(F.sequence("changed_in", "held_through", F.expr("INTERVAL 1 MONTH"))),
    )
    monthly_movements = aggregate_movements(
        legs, utc_month(event_time()).alias("month")
    )
    return monthly_balances.join(
        monthly_movements, ["account_id", "month"], "left"
    ).select(
        "account_id",
        "month",
        F.expr("IF(month = changed_in, balance_before, balance) AS opening_balance"),
        money_or_zero("credits").alias("credits"),
        money_or_zero("debits").alias("debits"),
        F.zeroifnull("legs").alias("legs"),
        F.col("balance").alias("closing_balance"),
    )


def daily_holdings(account_log: DataFrame) -> DataFrame:
    """Return the end-of-day account count and total balance per account type and currency.

    To avoid exploding accounts to one row per day, each daily change subtracts the account and its old
    balance from its previous group and adds its new state to its current one. These deltas are aggregated
    by day and then accumulated into running totals.
    """
    group_cols = ["account_type", "currency"]
    changes = account_log.withColumn("day", utc_day(event_time()))
    state = F.struct(*group_cols, F.zeroifnull("balance").alias("balance"))
    previous_state = F.lag(state).over(Window.partitionBy("account_id").orderBy("day"))
    daily_deltas = (
        latest_by_key(changes, ["account_id", "day"])
        .select("day", state.alias("new"), previous_state.alias("old"))
        .selectExpr("day", "stack(2, 1, new, -1, old) AS (sign, state)")
        .where("state IS NOT NULL")
        .select("day", "sign", "state.*")
        .groupBy("day", *group_cols)
        .agg(
            F.sum("sign").alias("joined"),
            F.sum(F.col("sign") * F.col("balance")).alias("added"),
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("day")
    running_totals = daily_deltas.select(
        "day",
        *group_cols,
        F.sum("joined").over(group_window).alias("accounts"),
        F.sum("added").over(group_window).cast(MONEY_TOTAL_TYPE).alias("total_balance"),
        F.date_sub(F.lead("day").over(group_window), 1).alias("held_through"),
    )
    return (
        running_totals.where("accounts > 0")
        .withColumn(
            "held_through",
            F.coalesce("held_through", changes.agg(F.max("day")).scalar()),
        )
        .select(
            F.explode(F.sequence("day", "held_through")).alias("day"),
            *group_cols,
            "accounts",
            "total_balance",
        )
    )
