"""Streaming jobs that incrementally update the warehouse models between daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, CUSTOMERS, ORDER_COLUMNS, TRANSACTIONS
from tallyhouse.functions.instants import event_time
from tallyhouse.operators.frames import pad_to
from tallyhouse.operators.latest import change_order_columns
from tallyhouse.operators.versions import VALIDITY_COLUMNS, build_versions_from_log
from tallyhouse.plans.incremental import FactStore
from tallyhouse.plans.staging import staged_columns
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.job import StreamJob, multiplex_streams, demultiplex_batch


class LatestAccounts(StreamJob):
    """Maintain the latest state of each account, matching the staging model.

    Spark's state store holds one row per account and emits only the accounts present in each batch.
    """

    reads = {ACCOUNT: tuple(ACCOUNT.columns)}
    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.accounts = StoredTable(
            self.tables / "accounts", staged_columns(ACCOUNT), [ACCOUNT.key]
        )

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        row_image = F.struct(
            *(name for name in self.accounts.columns if name != "event_time")
        )
        latest_df = changes_df.groupBy(ACCOUNT.key).agg(
            F.max_by(row_image, F.struct(*change_order_columns(changes_df))).alias(
                "image"
            )
        )
        return latest_df.select("image.*").withColumn("event_time", event_time())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.accounts.next_version():
            # This batch is already in the table, but it must be fully consumed for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.accounts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.accounts.read()


class FactUpserts(StreamJob):
    """Upsert the transaction fact table, correcting owners when an account arrives late or changes ownership."""

    reads = {
        ACCOUNT: ("customer_id",),
        TRANSACTIONS: (
            "account_id",
            "run_type",
            "amount",
            "related_account_id",
            "status",
        ),
    }

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.fact = FactStore(self.tables)

    def prepare(self, accounts_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
        owners_df = accounts_df.select(
            "account_id", "customer_id", *change_order_columns(accounts_df)
        )
        return multiplex_streams(
            owners_df, transactions_df.drop("created_at", "op", "event_time")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.apply(*demultiplex_batch(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.fact.read()


class CustomerHistory(StreamJob):
    """Maintain SCD Type 2 customer history in capture order.

    A late change can split a version and turn an earlier no-op into a change, so the job retains the
    tracked columns of all rows and recomputes the versions of the customers in each batch.
    """

    reads = {CUSTOMERS: CUSTOMERS.tracked}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        tracked_columns = dict.fromkeys(CUSTOMERS.tracked, "string")
        self._changes = StoredTable(
            self.tables / "changes",
            {"customer_id": "string", **ORDER_COLUMNS, **tracked_columns},
        )
        self.history = StoredTable(
            self.tables / "history",
            {
                "customer_id": "string",
                "version_no": "bigint",
                **tracked_columns,
                **VALIDITY_COLUMNS,
            },
            key=["customer_id", "version_no"],
        )

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        return pad_to(changes_df, self._changes.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.append(batch_df, batch_id)
        affected_keys_df = batch_df.select(CUSTOMERS.key).distinct()
        change_log_df = self._changes.read().where(
            self._changes.near(affected_keys_df, CUSTOMERS.key)
        )
        versions_df = build_versions_from_log(
            change_log_df, CUSTOMERS.key, CUSTOMERS.tracked, affected_keys_df
        )
        self.history.reconcile(
            self.history.matching(affected_keys_df, before=batch_id),
            versions_df,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.history.read()
