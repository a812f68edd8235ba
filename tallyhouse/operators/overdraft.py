"""Ledger replay that refuses any debit that would leave an account below zero.

Whether a leg is refused depends on every earlier refusal, so a window function can't express the rule. A
running sum can, however, identify segments with no refusals. Only the remaining legs are sorted and streamed
through a sequential loop.

To avoid processing a hot account in one task, its legs are split into segments that are replayed in parallel
from an estimated entry balance. Each replay also reports the range of entry balances for which its result is
valid. Entry balances are then recomputed from the preceding segments' results, and only segments whose entry
balance falls outside that range are replayed again. Each iteration finalizes at least the first unresolved
segment of every account, so the result is identical to a sequential replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero
from tallyhouse.operators import overdraft_steps
from tallyhouse.operators.frames import map_in_arrow, union_all
from tallyhouse.operators.ordered import SLICE_COLUMN, with_slice_id
from tallyhouse.operators.skew import get_shuffle_partitions, split_hot_keys
from tallyhouse.storage.scratch import materialize, materialize_with_metric

cloudpickle.register_pickle_by_value(overdraft_steps)

_SEGMENT_KEYS = ["account_id", "segment"]
_METRIC_COLUMNS = ("legs_applied", "legs_refused", "refused", "net")
_CENTS_TYPE = "decimal(38,0)"


def replay_without_overdraft(
    opening_balances: DataFrame, legs: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Apply each account's legs sorted by `order_by`, refusing debits that would leave a negative balance.

    `opening_balances` has one `opening_balance` per `account_id`; `legs` has both columns and `signed_amount`.
    Returns `opening_balances` with legs_applied, legs_refused, amount_refused and closing_balance added.
    """
    legs_in_cents = legs.selectExpr(
        "account_id",
        *order_by,
        "bigint(opening_balance * 100) AS opening",
        "bigint(signed_amount * 100) AS cents",
    )
    ordinary_df, hot_df = split_hot_keys(materialize(legs_in_cents), ["account_id"])
    single_segment_legs = ordinary_df.withColumns(
        {"segment": F.lit(0), "entry": F.col("opening")}
    )
    totals = _replay_segments(single_segment_legs, order_by).select(
        "account_id", *_METRIC_COLUMNS
    )
    if hot_df is not None:
        segments = _replay_hot_accounts(
            with_slice_id(hot_df, ["account_id"], order_by).withColumn(
                "segment", F.col(SLICE_COLUMN)
            ),
            order_by,
        )
        totals = totals.unionByName(
            segments.groupBy("account_id").agg(
                *(F.sum(c).alias(c) for c in _METRIC_COLUMNS)
            )
        )

    return opening_balances.join(totals, "account_id", "left").select(
        *opening_balances.columns,
        F.zeroifnull("legs_applied").alias("legs_applied"),
        F.zeroifnull("legs_refused").alias("legs_refused"),
        money_or_zero(F.col("refused") / 100).alias("amount_refused"),
        (F.col("opening_balance") + money_or_zero(F.col("net") / 100))
        .cast(MONEY_TOTAL_TYPE)
        .alias("closing_balance"),
    )


def _replay_hot_accounts(legs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Replay the hot accounts' segments until their entry balances converge, returning one outcome per segment."""

    def replay_from(balances: DataFrame, segment_legs: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most two segments per shuffle partition.
        return _replay_segments(
            segment_legs.join(
                F.broadcast(balances.select(*_SEGMENT_KEYS, "entry")), _SEGMENT_KEYS
            ),
            order_by,
        )

    # The initial estimate assumes that no leg was refused in earlier segments.
    initial_totals = legs.groupBy(*_SEGMENT_KEYS, "opening").agg(
        F.sum(F.col("cents").cast(_CENTS_TYPE)).alias("net")
    )
    outcomes = replay_from(initial_totals.withColumn("entry", _entry_balance()), legs)
    is_stale = F.expr("coalesce(entry < holds_from OR entry >= holds_below, false)")
    stale_rank = F.count_if(is_stale).over(
        Window.partitionBy("account_id").orderBy("segment")
    )
    lookahead = 4 * get_shuffle_partitions(legs.sparkSession)
    while True:
        flagged = outcomes.withColumn("entry", _entry_balance()).withColumn(
            "is_due", is_stale & (stale_rank <= lookahead)
        )
        checkpoint, pending_ids = materialize_with_metric(
            flagged, F.collect_set(F.when(F.col("is_due"), F.col("segment")))
        )
        if not pending_ids:
            return checkpoint
        # Each segment is stored in separate files, so only the pending segments are read.
        replayed = replay_from(
            checkpoint.where("is_due"), legs.where(F.col("segment").isin(pending_ids))
        )
        outcomes = (
            checkpoint.where("NOT is_due").drop("entry", "is_due").unionByName(replayed)
        )
        # Halve the lookahead so that total work stays linear in the number of legs when estimates keep failing.
        lookahead = max(1, lookahead // 2)


def _entry_balance() -> Column:
    preceding = (
        Window.partitionBy("account_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("opening") + F.coalesce(F.sum("net").over(preceding), F.lit(0))


def _replay_segments(legs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one outcome per segment. Segments whose entry balance covers every debit stay in the JVM."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(*order_by)
    running_frame = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cents = F.col("cents").cast(_CENTS_TYPE)
    with_required_balance = legs.withColumn(
        "needed", F.when(cents < 0, -F.sum(cents).over(running_frame))
    )
    with_min_entry = with_required_balance.withColumn(
        "holds_from", F.max("needed").over(unbounded_frame)
    )
    is_covered = F.expr("coalesce(entry >= holds_from, true)")

    covered_segments = with_min_entry.where(is_covered).groupBy(
        *_SEGMENT_KEYS, "opening", "holds_from"
    )
    covered_totals = covered_segments.agg(
        F.count("*").alias("legs_applied"), F.sum(cents).alias("net")
    )
    legs_to_replay = with_min_entry.where(~is_covered).sortWithinPartitions(
        *_SEGMENT_KEYS, *order_by
    )
    replayed = map_in_arrow(
        legs_to_replay.select(*_SEGMENT_KEYS, "opening", "entry", "cents"),
        overdraft_steps.replay_segments,
        overdraft_steps.OUTCOME_SCHEMA,
    )
    return union_all(
        [
            replayed,
            covered_totals.withColumns({"legs_refused": F.lit(0), "refused": F.lit(0)}),
        ]
    )
