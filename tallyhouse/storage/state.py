"""State tables updated incrementally from batches that may contain late or duplicate rows.

Every method reads the state `before` a version and writes that version. Replaying a batch is therefore
idempotent, even if the previous attempt updated only some of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import Columns
from tallyhouse.operators.frames import cast_to, pad_to
from tallyhouse.operators.latest import compare_with_stored
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import StoredTable


class EffectiveRowJournal:
    """Track the effective log row for each key: the latest seen so far, or optionally the earliest.

    The journal is append-only. A row is appended with `sign` 1 when it becomes effective, and retracted
    with `sign` -1 when another supersedes it. Sums over the journal therefore need no lookup by key, and
    can be filtered on any column.
    """

    def __init__(
        self, folder: Folder, columns: Columns, key: str, earliest: bool = False
    ):
        self.columns = columns
        self.key = key
        self.earliest = earliest
        self.journal = StoredTable(folder, {**columns, "sign": "int"})

    def update(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Append the batch's additions and retractions to the journal and return those entries."""
        incoming_df = pad_to(batch_df, self.columns)
        additions_df = (
            self.journal.read(before=version)
            .where("sign = 1")
            .where(self.journal.near(incoming_df, self.key))
        )
        existing_df = additions_df.drop("sign").join(
            incoming_df.select(self.key).distinct(), self.key, "semi"
        )
        changes_df = compare_with_stored(
            existing_df, incoming_df, self.key, self.earliest
        ).where("new IS NOT NULL")
        entries_df = changes_df.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, row)"
        ).where("row IS NOT NULL")
        self.journal.append(entries_df.select("row.*", "sign"), version)
        return self.journal.changes(since=version)


class RunningTotals:
    """Maintain running sums per key, upserting only the keys present in each batch.

    A key is deleted when its `count` column returns to zero, meaning all its rows were retracted.
    """

    def __init__(
        self, folder: Folder, columns: Columns, key: Sequence[str], count: str
    ):
        self.table = StoredTable(folder, columns, key)
        self.count = count

    def add(self, increments_df: DataFrame, version: int) -> None:
        key = self.table.key
        incoming_df = cast_to(increments_df, self.table.columns)
        existing_df = self.table.matching(incoming_df.select(*key), before=version)
        sums = [
            F.sum(name).alias(name) for name in self.table.columns if name not in key
        ]
        totals_df = incoming_df.unionByName(existing_df).groupBy(*key).agg(*sums)
        self.table.merge(totals_df, version, delete_when=F.col(self.count) == 0)
