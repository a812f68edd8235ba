"""Reprocess repaired messages from the quarantine without rereading the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import DELETE_OP
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import earliest_by_key
from tallyhouse.sources import messages
from tallyhouse.sources.dataset import REPAIR_COLUMNS
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.landing import ChangeLanding

_OUTCOME_COLUMNS = {
    **{name: REPAIR_COLUMNS[name] for name in messages.POSITION_COLUMNS},
    "outcome": "string",
    "reason": "string",
    "repaired_at": "timestamp",
    "row_id": "bigint",
    "op": "string",
    "ts_ms": "bigint",
    "money": "decimal(18,2)",
}


class QuarantineReplay:
    """Applies repairs to a landing job's tables between streaming runs.

    Each replay records the selected repairs under a new version, as a write-ahead log, then writes their rows
    under the same version. If interrupted, the next replay completes that version before selecting more.
    """

    def __init__(self, landing: ChangeLanding):
        self.landing = landing
        self.applied = StoredTable(
            landing.tables / "applied_repairs",
            {**REPAIR_COLUMNS, "broker_time": "timestamp"},
        )

    def apply(self, repairs: DataFrame) -> None:
        """Write the earliest valid repair of each quarantined message to its landing table or the deletes table.

        Repairs for offsets that aren't quarantined are ignored, so landed rows are never modified.
        """
        with scratch_scope():
            self._land_chosen()
            pending = self.landing.still_quarantined().select(
                *messages.POSITION_COLUMNS, "broker_time"
            )
            valid_repairs = messages.decode(
                lookup_join(repairs, pending, messages.POSITION_COLUMNS, "inner")
            ).where("reason IS NULL")
            self.applied.append(
                earliest_by_key(
                    valid_repairs, messages.POSITION_COLUMNS, ["repaired_at"]
                )
            )
            self._land_chosen()

    def outcomes(self) -> DataFrame:
        """Return every stored message with its outcome: `landed`, `delete` or `quarantined`."""
        landed = self.landing.result().withColumns(
            {
                "outcome": F.lit("landed"),
                "row_id": messages.per_table(lambda table: F.col(table.key)),
                "money": F.coalesce("balance", "amount"),
            }
        )
        deletes = self.landing.deletes.read().withColumns(
            {"outcome": F.lit("delete"), "op": F.lit(DELETE_OP)}
        )
        topic = F.concat(F.lit(messages.TOPIC_PREFIX), "table_name")
        accepted = union_all([landed, deletes]).withColumn("topic", topic)
        repairs = self.applied.read().select(*messages.POSITION_COLUMNS, "repaired_at")
        quarantined = self.landing.still_quarantined().withColumn(
            "outcome", F.lit("quarantined")
        )
        outcome_dfs = (
            accepted.join(repairs, list(messages.POSITION_COLUMNS), "left"),
            quarantined,
        )
        return union_all(pad_to(df, _OUTCOME_COLUMNS) for df in outcome_dfs)

    def _land_chosen(self) -> None:
        version = self.applied.next_version() - 1
        if version >= self.landing.next_repair_version():
            pending_repairs = self.landing.prepare(self.applied.changes(since=version))
            self.landing.write_repaired(
                materialize(messages.flatten(messages.decode(pending_repairs))), version
            )
