"""Ingest change feed messages from the broker into typed Parquet files in the landing zone."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import (
    CHANGE_COLUMNS,
    OFFSET_COLUMNS,
    SOURCE_COLUMNS,
    TABLES,
    Columns,
)
from tallyhouse.functions.instants import utc_day
from tallyhouse.operators.frames import ensure_min_partitions, pad_to, union_all
from tallyhouse.parallel import run_concurrently
from tallyhouse.sources import messages
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize, materialize_with_metric
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.job import StreamJob

ROWS_PER_FILE = 500_000

_LANDED_COLUMNS = {
    "table_name": "string",
    **OFFSET_COLUMNS,
    **SOURCE_COLUMNS,
    **CHANGE_COLUMNS,
}
# A block is 64 consecutive offsets. Redeliveries keep their broker time, so lookups can be pruned by day.
_BLOCK_COLUMNS = {
    "broker_day": "date",
    "topic": "string",
    "partition_no": "int",
    "block": "bigint",
}
_BLOCK_JOIN_CONDITION = " AND ".join(
    f"arrived.{name} = seen.{name}" for name in _BLOCK_COLUMNS
)


class MessageSink:
    """A message destination with independently versioned tables for streamed and repaired rows."""

    def __init__(self, folder: Folder, columns: Columns, **options: Any):
        self.streamed = StoredTable(folder, columns, **options)
        self.repaired = StoredTable(folder / "repaired", columns, **options)

    def read(self, before_batch: int | None = None) -> DataFrame:
        streamed = self.streamed.read(before_batch)
        return (
            streamed.union(self.repaired.read()) if self.repaired.exists() else streamed
        )


class ChangeLanding(StreamJob):
    """Writes each message once, to its table's landing folder, the deletes table or the quarantine.

    Each batch writes new files with the table's fixed schema, and nothing is buffered between batches.
    A stored offset bitmap deduplicates redeliveries, no matter how late they arrive. Quarantined
    offsets use a separate bitmap, so a message that is fixed and redelivered is still ingested.
    """

    def __init__(self, folder: Folder, rows_per_file: int = ROWS_PER_FILE):
        super().__init__(folder)
        self.landing = LandingFolder(folder / "landed")
        self.landing.folder.create()
        # Disable compaction: the downstream load would treat compacted files as new data.
        self.landed = {
            table: MessageSink(
                self.landing.folder / table.name,
                table.landed_columns,
                rows_per_file=rows_per_file,
                compact_after=None,
            )
            for table in TABLES
        }
        self.deletes = MessageSink(self.tables / "deletes", messages.DELETE_COLUMNS)
        self.quarantine = StoredTable(
            self.tables / "quarantine", messages.QUARANTINE_COLUMNS
        )
        self._seen = MessageSink(
            self.tables / "seen_offsets",
            {**_BLOCK_COLUMNS, "accepted": "bigint", "quarantined": "bigint"},
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumns(
            {
                "broker_day": utc_day("broker_time"),
                "block": F.shiftright("log_offset", 6),
                "bit": F.expr("shiftleft(1L, int(log_offset & 63))"),
            }
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduped = self._unseen(batch, batch_id)
        writes = [
            partial(sink.streamed.append, df, batch_id)
            for sink, df in self._outputs(deduped).items()
        ]
        run_concurrently(
            self.spark,
            [
                *writes,
                partial(
                    self.quarantine.append, messages.quarantined(deduped), batch_id
                ),
            ],
        )

    def write_repaired(self, repairs: DataFrame, version: int) -> None:
        """Write valid, flattened repairs. Their offsets are committed last, which releases them from quarantine."""
        outputs = self._outputs(repairs)
        offsets = outputs.pop(self._seen)
        run_concurrently(
            self.spark,
            [
                partial(sink.repaired.append, df, version)
                for sink, df in outputs.items()
            ],
        )
        self._seen.repaired.append(offsets, version)

    def next_repair_version(self) -> int:
        return self._seen.repaired.next_version()

    def still_quarantined(self) -> DataFrame:
        """Return the quarantined messages not yet resolved by a repair or a valid redelivery."""
        is_resolved = F.expr(f"{_BLOCK_JOIN_CONDITION} AND (bit & accepted) <> 0")
        quarantined = self.prepare(self.quarantine.read()).alias("arrived")
        return quarantined.join(
            self._seen.read().alias("seen"), is_resolved, "anti"
        ).select(*self.quarantine.columns)

    def result(self) -> DataFrame:
        """Return the landed rows of all three tables, with nulls in the columns a row's table doesn't have."""
        return union_all(
            pad_to(
                sink.read().withColumn("table_name", F.lit(table.name)), _LANDED_COLUMNS
            )
            for table, sink in self.landed.items()
        )

    def _outputs(self, decoded: DataFrame) -> dict[MessageSink, DataFrame]:
        changes = messages.changes(decoded)
        return {
            **{
                sink: changes.where(F.col("table_name") == table.name)
                for table, sink in self.landed.items()
            },
            self.deletes: messages.deletes(decoded),
            self._seen: decoded.groupBy(*_BLOCK_COLUMNS).agg(
                F.expr("bit_or(IF(reason IS NULL, bit, 0)) AS accepted"),
                F.expr("bit_or(IF(reason IS NULL, 0, bit)) AS quarantined"),
            ),
        }

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Decode and deduplicate the batch, dropping messages an earlier batch wrote to the same destination."""
        # The raw payload is most of a message. Keep it only for quarantined rows to reduce the shuffle size.
        payloads = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in ("message_key", "message_value")
        }
        decoded = messages.flatten(
            messages.decode(ensure_min_partitions(batch))
        ).withColumns(payloads)
        incoming = materialize(decoded.distinct(), **get_write_options(decoded))
        if batch_id == 0:
            return incoming
        seen = self._seen.read(batch_id).where(
            self._seen.streamed.near(incoming, "broker_day")
        )
        duplicates, duplicate_count = materialize_with_metric(
            _find_duplicate_offsets(incoming, seen), F.count("*")
        )
        return (
            incoming.join(duplicates, list(messages.POSITION_COLUMNS), "anti")
            if duplicate_count
            else incoming
        )


def _find_duplicate_offsets(incoming: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the incoming offsets that were already accepted, or were quarantined and are still invalid."""
    is_duplicate = F.expr(
        f"{_BLOCK_JOIN_CONDITION} AND (bit & IF(reason IS NULL, accepted, accepted | quarantined)) <> 0"
    )
    return (
        incoming.alias("arrived")
        .join(seen.alias("seen"), is_duplicate, "semi")
        .select(*messages.POSITION_COLUMNS)
    )
