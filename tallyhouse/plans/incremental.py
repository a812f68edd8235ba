"""Incrementally update the fact table from new log rows, without restaging the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ORDER_COLUMNS
from tallyhouse.functions.instants import EPOCH, event_time, to_micros
from tallyhouse.operators.frames import cast_to, no_rows, pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import compare_with_stored
from tallyhouse.operators.upsert import join_old_and_new
from tallyhouse.plans.marts import FACT_TABLE_NAME, FACT_COLUMNS, STORED_FACT_COLUMNS
from tallyhouse.plans.staging import with_model_names
from tallyhouse.sources.dataset import Archive
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.tables import StoredTable

_OWNER_COLUMNS = {"account_id": "bigint", "customer_id": "bigint", **ORDER_COLUMNS}
_FILE_COLUMNS = {
    "log_no": "int",
    "path": "string",
    "size_bytes": "bigint",
    "modified_micros": "bigint",
}
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def resolve_affected_transactions(
    fact: StoredTable, transactions: DataFrame, reassigned: DataFrame, version: int
) -> DataFrame:
    """Return the latest row for each transaction that is in the batch or whose account is in `reassigned`.

    If `is_revised` is true, the row comes from the batch and its owner is still null. Otherwise it is the
    stored row, `old`.
    """
    renamed = with_model_names(transactions.drop("customer_id"))
    batch = pad_to(renamed.withColumn("event_time", event_time()), fact.columns)
    compared = compare_with_stored(
        _get_affected_fact_rows(fact, batch, reassigned, version),
        batch,
        "transaction_id",
    )
    resolved = compared.withColumns(
        {"row": F.coalesce("new", "old"), "is_revised": F.col("new").isNotNull()}
    )
    return resolved.select("row.*", "is_revised", "old")


def _get_affected_fact_rows(
    fact: StoredTable, batch: DataFrame, reassigned: DataFrame, version: int
) -> DataFrame:
    stored = fact.unresolved(before=version)
    if version == 0:
        return stored
    batch_ids = batch.select("transaction_id").distinct()
    id_matches = stored.where(fact.near(batch, "transaction_id")).join(
        batch_ids, "transaction_id", "semi"
    )
    account_matches = lookup_join(
        stored.where(fact.near(reassigned, "account_id")),
        reassigned,
        "account_id",
        "semi",
    )
    # Most batch rows are inserts. Materializing the few existing ids lets Spark fetch their rows without a shuffle.
    return fact.matching(
        materialize(id_matches.unionByName(account_matches).select("transaction_id")),
        before=version,
    )


class FactStore:
    """The fact table and the state needed to update it incrementally: row ordering columns and account owners."""

    def __init__(self, folder: Folder):
        owner_columns = {**_OWNER_COLUMNS, "is_new_owner": "boolean"}
        self.owners = StoredTable(
            folder / "account_owners", owner_columns, ["account_id"]
        )
        self.transactions = StoredTable(
            folder / FACT_TABLE_NAME, STORED_FACT_COLUMNS, ["transaction_id"]
        )

    def read(self) -> DataFrame:
        return cast_to(self.transactions.read(), FACT_COLUMNS)

    def apply(self, accounts: DataFrame, transactions: DataFrame, version: int) -> None:
        """Upsert the batch's latest transactions, plus those whose account is new or has changed owner."""
        reassigned = self._update_owners(accounts, version)
        owners = self.owners.matching(
            transactions.select("account_id").union(reassigned), before=version + 1
        )
        enriched = lookup_join(
            resolve_affected_transactions(
                self.transactions, transactions, reassigned, version
            ),
            owners.selectExpr("account_id", "customer_id AS owner", "is_new_owner"),
            "account_id",
        )
        changed = enriched.where(
            "is_revised OR (is_new_owner AND NOT owner <=> customer_id)"
        )
        self.transactions.merge(
            changed.withColumn("customer_id", F.col("owner")), version
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in `version` or later, with their previous owner and amount."""
        table = self.transactions
        written = table.changes(version)
        previous = table.matching(written.select("transaction_id"), before=version)
        joined = join_old_and_new(
            cast_to(previous, FACT_COLUMNS), cast_to(written, FACT_COLUMNS), table.key
        )
        return joined.where("NOT old <=> new").select(
            "new.transaction_id",
            F.when(F.col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
            *(f"new.{name}" for name in FACT_COLUMNS if name not in table.key),
            F.col("old.customer_id").alias("old_customer_id"),
            F.col("old.amount").alias("old_amount"),
        )

    def _update_owners(self, accounts: DataFrame, version: int) -> DataFrame:
        """Upsert the batch's latest account rows and return the ids of accounts with a new owner."""
        batch = pad_to(accounts, _OWNER_COLUMNS)
        stored = self.owners.matching(batch.select("account_id"), before=version)
        updates = compare_with_stored(stored, batch, "account_id").where(
            "new IS NOT NULL"
        )
        self.owners.merge(
            updates.selectExpr(
                "new.*", "NOT new.customer_id <=> old.customer_id AS is_new_owner"
            ),
            version,
        )
        return (
            self.owners.changes(since=version)
            .where("is_new_owner")
            .select("account_id")
        )


class IncrementalFactJob:
    """A batch job that applies unprocessed log rows to a `FactStore`, regardless of their timestamps.

    Progress is checkpointed per file as a high-water mark on landing time. A run records the ranges it
    plans to read, merges them, and only then commits the checkpoint. After a crash, the next run first
    completes the pending one, so a given version always contains the same rows.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.fact = FactStore(folder)
        columns = {**_FILE_COLUMNS, "since_micros": "bigint", "until_micros": "bigint"}
        self._noted, self.reached = (
            StoredTable(folder / name, columns)
            for name in ("files_noted", "files_read")
        )

    def update(
        self, accounts: Archive, transactions: Archive, until: datetime | None = None
    ) -> DataFrame:
        """Apply unprocessed rows that landed before `until` (all if None) and return the changed fact rows."""
        logs = (accounts, transactions)
        start_version = self.reached.next_version()
        if self._noted.next_version() > start_version:
            self._complete(logs)
        files = union_all(
            log.files(self.spark).withColumn("log_no", F.lit(log_no))
            for log_no, log in enumerate(logs)
        )
        checkpoints = (
            self.reached.read()
            .groupBy(*_FILE_COLUMNS)
            .agg(F.max("until_micros").alias("since_micros"))
        )
        end = F.lit(to_micros(until - EPOCH) if until else _LATEST)
        pending = files.join(checkpoints, list(_FILE_COLUMNS), "left").withColumns(
            {
                "since_micros": F.coalesce("since_micros", F.lit(_EARLIEST)),
                "until_micros": end,
            }
        )
        self._noted.append(pending.where("since_micros < until_micros"))
        self._complete(logs)
        return self.fact.changes_since(start_version)

    def _complete(self, logs: tuple[Archive, Archive]) -> None:
        run_no = self.reached.next_version()
        pending = self._noted.changes(since=run_no)
        batches = [no_rows(self.spark, log.columns) for log in logs]
        # Spark's reader takes a list of paths, so they have to be collected to the driver.
        ranges = (
            pending.groupBy("log_no", "since_micros", "until_micros")
            .agg(F.collect_list("path"))
            .collect()
        )
        for log_no, since, until, paths in ranges:
            start, end = (F.timestamp_micros(F.lit(bound)) for bound in (since, until))
            df = logs[log_no].read(self.spark, paths)
            df = df if since == _EARLIEST else df.where(F.col("landed_at") >= start)
            batches[log_no] = batches[log_no].union(
                df if until == _LATEST else df.where(F.col("landed_at") < end)
            )
        with scratch_scope():
            self.fact.apply(*batches, run_no)
        self.reached.append(pending, run_no)
