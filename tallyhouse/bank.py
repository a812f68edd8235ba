"""Schemas of the bank's three source tables and their change logs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

Columns = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

# Metadata columns added by the CDC envelope, the load and the broker, respectively.
CHANGE_COLUMNS = {"op": "string", "ts_ms": "bigint", "event_time": "timestamp"}
ARRIVAL_COLUMNS = {"landed_at": "timestamp", "file_row": "int"}
OFFSET_COLUMNS = {"partition_no": "int", "log_offset": "bigint"}

# Sort order of changes per key: capture time, then broker partition and offset if known, then arrival order.
ORDER_COLUMNS = {"ts_ms": "bigint", **OFFSET_COLUMNS, **ARRIVAL_COLUMNS}

# CDC operation codes. Initial snapshot rows use a fourth code, "r", and get no special handling.
INSERT_OP, UPDATE_OP, DELETE_OP = "c", "u", "d"

# Values written by the source application.
ACCOUNT_TYPES = ("current", "savings")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer")
OUTFLOW_TYPES = ("withdrawal", "transfer")
CURRENCY = "USD"
STATUS = "COMPLETED"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source database table. A change to a `tracked` column creates a new SCD Type 2 version.

    Deletes in the source cascade from the parent row referenced by `parent_key`.
    """

    name: str
    key: str
    columns: Columns
    tracked: tuple[str, ...] = ()
    raw_types: Columns = field(default_factory=dict)
    parent_key: str | None = None
    money: str | None = None

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def landed_columns(self) -> Columns:
        """The schema of files written by the landing stream."""
        return {**self.columns, **CHANGE_COLUMNS, **OFFSET_COLUMNS}

    @property
    def raw_columns(self) -> Columns:
        """The schema of the append-only change log."""
        return {**self.columns, **self.raw_types, **CHANGE_COLUMNS, **ARRIVAL_COLUMNS}


CUSTOMERS = SourceTable(
    name="customers",
    key="customer_id",
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "created_at": "timestamp",
    },
    tracked=("first_name", "last_name", "email"),
    raw_types={"customer_id": "string"},
)
ACCOUNT = SourceTable(
    name="account",
    key="account_id",
    columns={
        "account_id": "bigint",
        "customer_id": "bigint",
        "account_type": "string",
        "balance": "decimal(10,2)",
        "currency": "string",
        "created_at": "timestamp",
    },
    tracked=("customer_id", "account_type", "currency"),
    parent_key="customer_id",
    money="balance",
)
TRANSACTIONS = SourceTable(
    name="transactions",
    key="transaction_id",
    columns={
        "transaction_id": "bigint",
        "account_id": "bigint",
        "run_type": "string",
        "amount": "decimal(18,2)",
        "related_account_id": "bigint",
        "status": "string",
        "created_at": "timestamp",
    },
    parent_key="account_id",
    money="amount",
)
TABLES = (CUSTOMERS, ACCOUNT, TRANSACTIONS)
VERSIONED_TABLES = (CUSTOMERS, ACCOUNT)

# Union of all source columns, with created_at last. Used as the schema of results that combine the three tables.
SOURCE_COLUMNS = {
    **{
        name: sql_type
        for table in TABLES
        for name, sql_type in table.columns.items()
        if name != "created_at"
    },
    "created_at": "timestamp",
}


class RawLogs(NamedTuple):
    """The change logs of the three tables, with one full row image per change."""

    customers: DataFrame
    account: DataFrame
    transactions: DataFrame

    def of(self, table: SourceTable) -> DataFrame:
        return getattr(self, table.name)

    def by_table(self) -> Iterator[tuple[SourceTable, DataFrame]]:
        return zip(TABLES, self)

    def where(self, condition: Column) -> RawLogs:
        return RawLogs(*(log.where(condition) for log in self))
