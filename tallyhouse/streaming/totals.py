"""Streaming aggregations that retract a transaction's previous contribution when it is updated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import TRANSACTIONS
from tallyhouse.functions.instants import event_time, utc_day
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.ledger.legs import to_legs
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.state import RunningTotals
from tallyhouse.streaming.job import RetractingStreamJob


class MoneyFlow(RetractingStreamJob):
    """Transaction count and volume per capture day and transaction type."""

    reads = {TRANSACTIONS: ("run_type", "amount")}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        key = {"day": "date", "transaction_type": "string"}
        measures = {
            "transactions": "bigint",
            "amounts": "bigint",
            "volume": MONEY_TOTAL_TYPE,
        }
        self.flow = RunningTotals(
            self.tables / "flow", {**key, **measures}, list(key), count="transactions"
        )

    def revise(self, journal_entries: DataFrame, batch_id: int) -> None:
        deltas = journal_entries.select(
            utc_day(event_time()).alias("day"),
            F.col("run_type").alias("transaction_type"),
            F.col("sign").alias("transactions"),
            F.expr("IF(amount IS NULL, 0, sign) AS amounts"),
            F.expr("sign * amount AS volume"),
        )
        self.flow.add(deltas, batch_id)

    def result(self) -> DataFrame:
        # Match SQL SUM: once all non-null amounts are retracted, the volume is null rather than zero.
        return (
            self.flow.table.read()
            .withColumn("volume", F.expr("IF(amounts > 0, volume, NULL)"))
            .drop("amounts")
        )


class NetMovement(RetractingStreamJob):
    """Net movement and ledger leg count per account."""

    reads = {TRANSACTIONS: ("account_id", "related_account_id", "run_type", "amount")}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        columns = {
            "account_id": "bigint",
            "net_movement": MONEY_TOTAL_TYPE,
            "legs": "bigint",
        }
        self.movement = RunningTotals(
            self.tables / "movement", columns, ["account_id"], count="legs"
        )

    def revise(self, journal_entries: DataFrame, batch_id: int) -> None:
        legs = to_legs(journal_entries).selectExpr(
            "account_id", "sign * signed_amount AS net_movement", "sign AS legs"
        )
        self.movement.add(legs, batch_id)

    def result(self) -> DataFrame:
        return self.movement.table.read()
