"""Base classes for streaming jobs: checkpoint and table locations, and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.bank import INSERT_OP, ORDER_COLUMNS, TRANSACTIONS, SourceTable
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.state import EffectiveRowJournal


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to stored tables, using the batch id as the version.

    After a crash, Spark replays the last batch with the same id and rows. Table writes are idempotent
    per version, which gives exactly-once semantics.
    """

    reads: Mapping[SourceTable, Sequence[str]] = {}
    """The raw change logs passed to `prepare`, in order, each mapped to the non-key source columns used."""
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.tables = folder / "tables"
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one. Filters and projections here are pushed down to the source."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering at the interval `every` (e.g. '1 minute') or with `availableNow`."""
        if self.tables.names() and not self.checkpoint.exists():
            # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{self.tables} holds results, but their progress at {self.checkpoint} is gone"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_in_scope)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, batch_id)


class RetractingStreamJob(StreamJob):
    """A job that aggregates one row per transaction: the latest, or the first insert if `by_booking` is set.

    Spark's streaming aggregations don't support retractions, so this job retracts superseded rows itself.
    """

    by_booking = False

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.counted = open_transaction_journal(
            self.tables / "counted", self.reads[TRANSACTIONS], self.by_booking
        )

    @abstractmethod
    def revise(self, journal_entries: DataFrame, batch_id: int) -> None:
        """Add the rows whose `sign` is 1 and retract those whose `sign` is -1."""

    def prepare(self, changes: DataFrame) -> DataFrame:
        return pad_to(
            changes.where(F.col("op") == INSERT_OP) if self.by_booking else changes,
            self.counted.columns,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.revise(self.counted.update(batch, batch_id), batch_id)


def open_transaction_journal(
    folder: Folder, column_names: Sequence[str], earliest: bool
) -> EffectiveRowJournal:
    """Open a journal that stores each transaction's id, its ordering columns and the given columns."""
    columns = {
        name: TRANSACTIONS.columns[name] for name in (TRANSACTIONS.key, *column_names)
    }
    return EffectiveRowJournal(
        folder, {**columns, **ORDER_COLUMNS}, TRANSACTIONS.key, earliest
    )


def multiplex_streams(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union two streams so they share micro-batches and a checkpoint. `demultiplex_batch` splits them again."""
    return union_all([accounts.withColumn("_is_account", F.lit(True)), transactions])


def demultiplex_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a multiplexed batch into account rows and transaction rows."""
    return batch.where("_is_account"), batch.where("_is_account IS NULL")
