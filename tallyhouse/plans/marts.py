"""The star schema: a transaction fact table with customer and account dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ORDER_COLUMNS, TRANSACTIONS, RawLogs, SourceTable
from tallyhouse.operators.frames import pad_to
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import get_current_rows, staged_columns, with_model_names

FACT_TABLE_NAME = "fct_transactions"
FACT_MONTH_COLUMN = "event_month"
FACT_COLUMNS = {
    "transaction_id": "string",
    "account_id": "string",
    "customer_id": "string",
    "transaction_type": "string",
    "amount": "decimal(18,2)",
    "related_account_id": "string",
    "status": "string",
    "event_time": "timestamp",
}
STORED_FACT_COLUMNS = {
    **{
        name: "bigint" if name.endswith("_id") else sql_type
        for name, sql_type in FACT_COLUMNS.items()
    },
    **ORDER_COLUMNS,
}
"""Storage schema: numeric ids, which compare and shuffle faster, plus the log's ordering columns."""


def dimension_name(table: SourceTable) -> str:
    return f"dim_{table.name}"


def dimension_columns(table: SourceTable) -> dict[str, str]:
    metadata_cols = ("created_at", "op", "ts_ms")
    attributes = {
        name: sql_type
        for name, sql_type in staged_columns(table).items()
        if name not in metadata_cols
    }
    return {**attributes, "is_current": "boolean"}


def build_dimension_rows(snapshot: DataFrame, table: SourceTable) -> DataFrame:
    """Build one row per snapshot version. Untracked columns, such as balance, are as of the version's start."""
    return snapshot.withColumn("is_current", F.col("valid_to").isNull()).select(
        *dimension_columns(table)
    )


def current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current version of each id, for joining to the fact table."""
    return dimension.where("is_current").drop("is_current")


def build_fact_rows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich each transaction with its account's current owner, which is null if the account is unknown.

    `transactions` is the change log, `accounts` comes from `get_current_rows`, and the result has the storage
    schema. Only id columns are joined to the accounts. Full rows are shuffled once, for staging, and an
    upsert can reuse that partitioning.
    """
    key = TRANSACTIONS.key
    owner_cols = ("account_id", "customer_id")
    matched = lookup_join(
        transactions.select(key, "account_id"),
        accounts.select(*owner_cols),
        "account_id",
        "inner",
    )
    # A correction may move a transaction to another account, so look up the owner by the staged row's account.
    owners = matched.groupBy(key).agg(
        F.map_from_entries(F.collect_set(F.struct(*owner_cols))).alias("owners")
    )
    staged = with_model_names(get_current_rows(transactions, TRANSACTIONS)).join(
        owners, key, "left"
    )
    return pad_to(
        staged.withColumn("customer_id", F.try_element_at("owners", "account_id")),
        STORED_FACT_COLUMNS,
    )


class Marts(NamedTuple):
    """The fact table and its two dimensions."""

    fact: DataFrame
    customers: DataFrame
    accounts: DataFrame

    @classmethod
    def from_logs(cls, logs: RawLogs) -> Marts:
        """Build marts directly from the logs' current rows, for reports that need no persisted warehouse.

        Reports look up a transaction's owner through its account, so the fact's denormalized copy is omitted.
        Account and transaction ids stay numeric, so joins can reuse the partitioning from deduplication.
        """
        customers, accounts, transactions = (
            get_current_rows(log, table) for table, log in logs.by_table()
        )
        customer_id = F.col("customer_id").cast("string")
        return cls(
            with_model_names(transactions),
            customers,
            accounts.withColumn("customer_id", customer_id),
        )
