"""Streaming fraud monitoring.

These jobs process bookings: each transaction as recorded by its earliest insert, ignoring later changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import OUTFLOW_TYPES, TRANSACTIONS
from tallyhouse.functions.instants import (
    DAY,
    HOUR,
    to_micros,
    period_index,
    period_start,
)
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.temporal import sessions
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize, materialize_with_metric
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.job import RetractingStreamJob

_HAS_ACCOUNT_AND_TIME = "account_id IS NOT NULL AND created_at IS NOT NULL"


class OutflowAlerts(RetractingStreamJob):
    """Alert on each account and one-hour sliding window with at least `min_payments` withdrawals and transfers.

    Each batch recomputes an account's windows on the affected days, so a late booking can raise an
    alert for a past window, and a corrected booking can retract it.
    """

    reads = {TRANSACTIONS: ("account_id", "run_type", "amount", "created_at")}
    by_booking = True

    def __init__(self, folder: Folder, min_payments: int = 4):
        if min_payments < 1:
            raise ValueError("an alert takes at least one payment")
        super().__init__(folder)
        self.min_payments = min_payments
        window_columns = {
            "account_id": "bigint",
            "window_start": "timestamp",
            "window_end": "timestamp",
        }
        columns = {**window_columns, "payments": "bigint", "outflow": MONEY_TOTAL_TYPE}
        self.alerts = StoredTable(
            self.tables / "alerts", columns, key=["window_start", "account_id"]
        )

    def revise(self, entries_df: DataFrame, batch_id: int) -> None:
        day = period_start("window_start", DAY).alias("day")
        affected_days_df = materialize(
            _explode_payment_windows(entries_df).select("account_id", day).distinct()
        )
        noon = F.timestamp_micros(F.unix_micros("day") + to_micros(DAY / 2))

        def build_day_filter(table: StoredTable, time_column: str) -> Column:
            # A day's last window extends into the first hour of the next day.
            return table.near(
                affected_days_df.select(noon.alias(time_column)),
                time_column,
                to_micros(DAY / 2 + HOUR),
            )

        def filter_to_affected_days(windows_df: DataFrame) -> DataFrame:
            return lookup_join(
                windows_df.select("*", day),
                affected_days_df,
                ["account_id", "day"],
                "semi",
            ).drop("day")

        journal_df = self.counted.journal.read().where(
            build_day_filter(self.counted.journal, "created_at")
        )
        alerts_df = (
            filter_to_affected_days(_explode_payment_windows(journal_df))
            .groupBy("account_id", "window_start", "window_end")
            .agg(
                F.sum("sign").alias("payments"),
                money_sum_or_zero(F.expr("sign * amount")).alias("outflow"),
            )
            .where(F.col("payments") >= self.min_payments)
        )
        range_filter = build_day_filter(self.alerts, "window_start")
        existing_df = self.alerts.read(
            batch_id, lambda df: filter_to_affected_days(df.where(range_filter))
        )
        self.alerts.reconcile(existing_df, alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _explode_payment_windows(entries_df: DataFrame) -> DataFrame:
    """Explode each payment journal entry into the four sliding windows that contain it."""
    payments_df = entries_df.where(_HAS_ACCOUNT_AND_TIME).where(
        F.col("run_type").isin(*OUTFLOW_TYPES)
    )
    return payments_df.withColumn(
        "hour", F.window("created_at", "60 minutes", "15 minutes")
    ).selectExpr(
        "account_id",
        "hour.start AS window_start",
        "hour.end AS window_end",
        "sign",
        "amount",
    )


class ActivitySessions(RetractingStreamJob):
    """Sessionize each account's bookings, ending a session after inactivity longer than `gap`.

    New bookings extend or merge stored sessions, so long-running sessions need no rescan of their bookings.
    Only a retraction can split a session, and only then are that session's bookings reread.
    """

    reads = {TRANSACTIONS: ("account_id", "amount", "created_at")}
    by_booking = True

    def __init__(self, folder: Folder, gap: timedelta = timedelta(minutes=30)):
        super().__init__(folder)
        self.gap = gap
        key_columns = {
            "account_id": "bigint",
            "session_start": "timestamp",
            "session_end": "timestamp",
        }
        columns = {**key_columns, "transactions": "bigint", "volume": MONEY_TOTAL_TYPE}
        self.sessions = StoredTable(
            self.tables / "sessions",
            columns,
            ["session_end", "session_start", "account_id"],
        )

    def revise(self, entries_df: DataFrame, batch_id: int) -> None:
        valid_df = entries_df.where(_HAS_ACCOUNT_AND_TIME)
        affected_accounts_df, may_split = materialize_with_metric(
            self._touched_accounts(valid_df), F.bool_or("may_split")
        )
        range_filter = self.sessions.near(
            valid_df,
            "created_at",
            to_micros(self.gap),
            spanned_by=("session_start", "session_end"),
        )
        existing_df = self.sessions.read(
            batch_id,
            lambda df: _filter_from_horizon(
                df.where(range_filter), "session_end", affected_accounts_df
            ),
        )
        intervals_df = existing_df.unionByName(_to_session_intervals(valid_df))
        if may_split:
            intervals_df = self._rebooked(
                intervals_df, affected_accounts_df.where("may_split")
            )
        sessions_df = sessions(
            intervals_df, "account_id", self.gap, sums=["transactions", "volume"]
        )
        self.sessions.reconcile(existing_df, sessions_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _touched_accounts(self, entries_df: DataFrame) -> DataFrame:
        """Return each account's `horizon`, before which no session is affected, and its `may_split` flag."""
        signs_df = entries_df.groupBy("account_id", "created_at").agg(
            F.max("sign").alias("sign")
        )
        horizon = F.timestamp_micros(
            F.unix_micros(F.min("created_at")) - to_micros(self.gap)
        )
        return signs_df.groupBy("account_id").agg(
            horizon.alias("horizon"), (F.min("sign") < 0).alias("may_split")
        )

    def _rebooked(self, intervals_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        """Rebuild the given accounts' intervals from the journal, one per timestamp that still has bookings."""
        affected_sessions_df = sessions(
            lookup_join(intervals_df, accounts_df, "account_id", "semi"),
            "account_id",
            self.gap,
            sums=[],
        )
        days = F.sequence(
            period_index("session_start", DAY), period_index("session_end", DAY)
        )
        session_days_df = materialize(
            affected_sessions_df.withColumn("day", F.explode(days))
        )
        day_starts_df = session_days_df.select(
            F.timestamp_micros(F.col("day") * to_micros(DAY)).alias("created_at")
        )
        journal = self.counted.journal
        entries_df = journal.read().where(
            journal.near(day_starts_df, "created_at", to_micros(DAY))
        )
        entries_with_day_df = entries_df.withColumn(
            "day", period_index("created_at", DAY)
        )
        candidates_df = lookup_join(
            entries_with_day_df, session_days_df, ["account_id", "day"], "inner"
        )
        remaining_bookings_df = (
            _to_session_intervals(
                candidates_df.where("created_at BETWEEN session_start AND session_end")
            )
            .groupBy("account_id", "session_start", "session_end")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("volume").alias("volume"),
            )
            .where("transactions > 0")
        )
        return lookup_join(intervals_df, accounts_df, "account_id", "anti").unionByName(
            remaining_bookings_df
        )


def _to_session_intervals(entries_df: DataFrame) -> DataFrame:
    return entries_df.selectExpr(
        "account_id",
        "created_at AS session_start",
        "created_at AS session_end",
        "sign AS transactions",
        "sign * coalesce(amount, 0) AS volume",
    )


def _filter_from_horizon(
    df: DataFrame, time_column: str, horizons_df: DataFrame
) -> DataFrame:
    """Return the rows whose `time_column` is at or after their account's `horizon`."""
    return (
        lookup_join(df, horizons_df, "account_id", "inner")
        .where(F.col(time_column) >= F.col("horizon"))
        .select(*df.columns)
    )
