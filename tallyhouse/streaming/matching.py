"""Reconcile the transaction stream with the account stream to detect lost change events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, INSERT_OP, TRANSACTIONS, UPDATE_OP
from tallyhouse.functions.instants import event_time, to_millis
from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.parallel import run_concurrently
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.job import (
    StreamJob,
    open_transaction_journal,
    multiplex_streams,
    demultiplex_batch,
)

_SLOT_KEY = ["account_id", "slot"]


class UnmatchedBookings(StreamJob):
    """Finds bookings (first inserts of transactions) with no account balance update within `tolerance`.

    To avoid a range join, time is bucketed into slots of twice the tolerance, so each update covers the end
    of one slot and the start of the next. Coverage is aggregated to two bounds per account and slot,
    so each booking needs a single lookup regardless of the number of nearby updates.
    """

    reads = {ACCOUNT: (), TRANSACTIONS: ("account_id", "run_type", "amount")}

    def __init__(self, folder: Folder, tolerance: timedelta = timedelta(seconds=5)):
        if to_millis(tolerance) < 1:
            raise ValueError("the tolerance must be at least a millisecond")
        super().__init__(folder)
        self.tolerance_ms = to_millis(tolerance)
        value_columns = self.reads[TRANSACTIONS]
        self._bookings = open_transaction_journal(
            self.tables / "bookings", value_columns, earliest=True
        )
        self._updates = StoredTable(
            self.tables / "updates", {"ts_ms": "bigint", "account_id": "bigint"}
        )
        self._accounts = StoredTable(self.tables / "accounts", {"account_id": "bigint"})
        columns = {
            name: TRANSACTIONS.raw_columns[name]
            for name in (TRANSACTIONS.key, *value_columns, "ts_ms")
        }
        self.unmatched = StoredTable(
            self.tables / "unmatched",
            {**columns, "account_known": "boolean"},
            key=[ACCOUNT.key, TRANSACTIONS.key],
        )

    def prepare(self, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
        inserts = pad_to(
            transactions.where(F.col("op") == INSERT_OP), self._bookings.columns
        )
        return multiplex_streams(accounts.select("account_id", "op", "ts_ms"), inserts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        journal_entries = self._record(*demultiplex_batch(batch), batch_id)
        # An unmatched booking can only change if the batch has a row for its account or retracts it.
        affected_accounts = batch.select(ACCOUNT.key).union(
            journal_entries.select(ACCOUNT.key)
        )
        existing = materialize(
            self.unmatched.matching(affected_accounts, before=batch_id)
        )
        pending = existing.drop("account_known").join(
            journal_entries.where("sign = -1"), TRANSACTIONS.key, "anti"
        )
        new_bookings = journal_entries.where(
            "sign = 1 AND account_id IS NOT NULL"
        ).select(*pending.columns)

        # Most updates arrive in the same batch as their booking, so only the remainder is checked against state.
        remaining = materialize(
            self._unmatched_in_batch(pending, new_bookings, batch_id)
        )
        known_accounts = self._known_among(remaining, before=batch_id + 1).withColumn(
            "account_known", F.lit(True)
        )
        still_unmatched = lookup_join(
            self._unmatched_before(remaining, batch_id), known_accounts, "account_id"
        )
        self.unmatched.reconcile(
            existing, still_unmatched.fillna(False, ["account_known"]), batch_id
        )

    def result(self) -> DataFrame:
        unmatched = self.unmatched.read().withColumn("ts_ms", event_time())
        return unmatched.withColumnRenamed("ts_ms", "event_time")

    def _record(
        self, accounts: DataFrame, inserts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write this batch to the state tables and return its entries in the bookings journal."""
        account_ids = accounts.select("account_id").distinct()
        new_accounts = account_ids.join(
            self._known_among(accounts, before=batch_id), "account_id", "anti"
        )
        writes = [
            partial(self._bookings.update, inserts, batch_id),
            partial(
                self._updates.append, accounts.where(F.col("op") == UPDATE_OP), batch_id
            ),
            partial(self._accounts.append, new_accounts, batch_id),
        ]
        return run_concurrently(self.spark, writes)[0]

    def _known_among(self, df: DataFrame, before: int) -> DataFrame:
        """Return the accounts in `df` seen in earlier batches, without shuffling all stored accounts."""
        known_accounts = self._accounts.read(before).where(
            self._accounts.near(df, "account_id")
        )
        return known_accounts.join(
            df.select("account_id").distinct(), "account_id", "semi"
        )

    def _unmatched_in_batch(
        self, pending: DataFrame, new_bookings: DataFrame, batch_id: int
    ) -> DataFrame:
        candidates = union_all(
            [pending, new_bookings.withColumn("is_new", F.lit(True))]
        )
        bucketed = candidates.withColumn(
            "slot", floor_div(F.col("ts_ms"), 2 * self.tolerance_ms)
        )
        return _find_unmatched_bookings(
            bucketed, self._coverage(self._updates.changes(since=batch_id))
        )

    def _unmatched_before(self, bookings: DataFrame, batch_id: int) -> DataFrame:
        """Drop bookings matched by an update from an earlier batch. Only new bookings still need this check."""
        new_bookings = bookings.where("is_new")
        in_time_range = self._updates.near(new_bookings, "ts_ms", self.tolerance_ms)
        coverage = self._coverage(
            self._updates.read(before=batch_id).where(in_time_range)
        )
        return _find_unmatched_bookings(
            bookings,
            lookup_join(
                coverage, new_bookings.select(*_SLOT_KEY).distinct(), _SLOT_KEY, "semi"
            ),
        )

    def _coverage(self, updates: DataFrame) -> DataFrame:
        """Return two rows per update: the slot it covers from `start`, and the next slot, covered until `end`."""
        start = F.col("ts_ms") - self.tolerance_ms
        end = F.col("ts_ms") + self.tolerance_ms
        intervals = updates.withColumns(
            {
                "start": start,
                "end": end,
                "slot": floor_div(start, 2 * self.tolerance_ms),
            }
        )
        return intervals.selectExpr(
            "account_id",
            "stack(2, slot, start, NULL, slot + 1, NULL, end) AS (slot, start, end)",
        )


def _find_unmatched_bookings(bookings: DataFrame, coverage: DataFrame) -> DataFrame:
    bounds = coverage.groupBy(*_SLOT_KEY).agg(
        F.min("start").alias("covered_from"), F.max("end").alias("covered_until")
    )
    joined = lookup_join(bookings, bounds, _SLOT_KEY)
    return joined.where(
        "(ts_ms <= covered_until OR ts_ms >= covered_from) IS NOT TRUE"
    ).select(*bookings.columns)
