"""Posting rules that determine which accounts a transaction debits and credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import OUTFLOW_TYPES
from tallyhouse.functions.instants import event_time
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tallyhouse.operators.ordered import KeyedWindow, running_count, running_sum
from tallyhouse.storage.scratch import materialize

LEG_ORDER = ("ts_ms", "transaction_id", "side")
"""Sort order of an account's legs. 'source' sorts before 'target', so a transfer's debit leg comes first."""


def to_legs(transactions: DataFrame) -> DataFrame:
    """Explode transactions into one row per leg, setting `account_id` to the leg's account.

    On the 'source' `side`, a deposit adds its amount and a withdrawal or transfer subtracts it. On the
    'target' side, a transfer also adds it to the related account. Other types, and legs with a null account
    or amount, are dropped. Status is ignored. Columns other than the two account IDs pass through.
    """
    run_type = F.col("run_type")
    amount = F.col("amount")
    target_account = F.when(run_type == "transfer", F.col("related_account_id"))
    source_amount = F.when(run_type == "deposit", amount).when(
        run_type.isin(*OUTFLOW_TYPES), -amount
    )

    def build_leg(
        side: str, account: Column, counterparty: Column, signed_amount: Column
    ) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            account.alias("account_id"),
            counterparty.alias("counterparty_id"),
            signed_amount.alias("signed_amount"),
        )

    source_leg = build_leg("source", F.col("account_id"), target_account, source_amount)
    target_leg = build_leg("target", target_account, F.col("account_id"), amount)
    passthrough_cols = [
        name
        for name in transactions.columns
        if name not in ("account_id", "related_account_id")
    ]
    legs = transactions.select(
        *passthrough_cols, F.inline(F.array(source_leg, target_leg))
    )
    return legs.where("account_id IS NOT NULL AND signed_amount IS NOT NULL")


def aggregate_movements(legs: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate credits, debits, net movement and leg count by account and `group_cols`.

    Legs are classified by side and type rather than sign, so a negative deposit reduces the credits.
    """
    is_credit = F.expr("side = 'target' OR run_type = 'deposit'")
    return legs.groupBy("account_id", *group_cols).agg(
        money_sum_or_zero(F.when(is_credit, F.col("amount"))).alias("credits"),
        money_sum_or_zero(F.when(~is_credit, F.col("amount"))).alias("debits"),
        money_sum_or_zero("signed_amount").alias("net_movement"),
        F.count("*").alias("legs"),
    )


def running_balances(legs: DataFrame) -> DataFrame:
    """Number each account's legs and compute the running balance after each, starting from zero."""
    entries = materialize(legs.select("account_id", *LEG_ORDER, "signed_amount"))
    account_window = KeyedWindow.of(entries, ["account_id"], LEG_ORDER)
    running_totals = account_window.scan(
        entry_no=running_count(), total=running_sum("signed_amount")
    )
    return running_totals.rows().select(
        "account_id",
        "entry_no",
        "transaction_id",
        "side",
        event_time().alias("event_time"),
        "signed_amount",
        F.col("total").cast(MONEY_TOTAL_TYPE).alias("running_balance"),
    )
