"""Warehouse storage: raw tables, snapshots and marts under one folder."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import (
    ACCOUNT,
    ORDER_COLUMNS,
    TRANSACTIONS,
    VERSIONED_TABLES,
    SourceTable,
)
from tallyhouse.functions.instants import timestamp_literal, utc_year_month
from tallyhouse.operators.frames import cast_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.upsert import upsert
from tallyhouse.operators.versions import VALIDITY_COLUMNS, compute_snapshot_changes
from tallyhouse.plans.catalog import Namespace
from tallyhouse.plans.incremental import resolve_affected_transactions
from tallyhouse.plans.marts import (
    FACT_TABLE_NAME,
    FACT_COLUMNS,
    FACT_MONTH_COLUMN,
    STORED_FACT_COLUMNS,
    Marts,
    current_versions,
    dimension_columns,
    dimension_name,
    build_dimension_rows,
    build_fact_rows,
)
from tallyhouse.plans.progress import LoadProgress, UpstreamVersion
from tallyhouse.plans.raw import RawLayer
from tallyhouse.plans.staging import (
    to_staging_schema,
    get_current_rows,
    publish_staging_view,
    staged_columns,
)
from tallyhouse.sources.landed_files import loaded_columns
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.tables import StoredTable

# Audit columns: timestamps of the first and last runs that wrote a fact row from the change log.
_RUN_COLUMNS = {"first_run_at": "timestamp", "last_run_at": "timestamp"}


def snapshot_name(table: SourceTable) -> str:
    return f"{table.name}_snapshot"


class Warehouse:
    """All tables stored under one location. Runs depend on no other state.

    In the catalog, the raw tables are registered in `<name>_raw` and the marts in `<name>_analytics`. The
    default name is derived from the location to avoid namespace collisions between warehouses.
    """

    def __init__(
        self, spark: SparkSession, location: str | Folder, name: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        name = (
            name or f"bank_{hashlib.sha256(str(self.folder).encode()).hexdigest()[:12]}"
        )
        self.raw = RawLayer(Namespace(f"{name}_raw", self.folder / "raw"))
        self.analytics = Namespace(f"{name}_analytics", self.folder / "analytics")
        self.snapshots = {
            table: StoredTable(
                self.analytics.folder / snapshot_name(table),
                {**staged_columns(table), **VALIDITY_COLUMNS},
                key=[table.key, "valid_from"],
            )
            for table in VERSIONED_TABLES
        }
        self.fact_table = StoredTable(
            self.analytics.folder / FACT_TABLE_NAME,
            {**STORED_FACT_COLUMNS, **_RUN_COLUMNS, FACT_MONTH_COLUMN: "int"},
            key=[TRANSACTIONS.key],
            partition_by=[FACT_MONTH_COLUMN],
        )
        self.mart_tables = {
            dimension_name(table): StoredTable(
                self.analytics.folder / dimension_name(table), dimension_columns(table)
            )
            for table in VERSIONED_TABLES
        } | {FACT_TABLE_NAME: self.fact_table}
        self._current_accounts = StoredTable(
            self.analytics.folder / "current_accounts", loaded_columns(ACCOUNT)
        )

    def current_accounts(self) -> DataFrame:
        """Return the latest row per account, persisting the result so that each run reads only new loads.

        The raw account log is by far the largest, and most of its rows are superseded.
        """
        stored = self._current_accounts
        progress = LoadProgress(self._current_accounts)
        # List the loads before reading, so that a concurrently committed load is read twice rather than missed.
        loads = self.raw.loads()
        checkpoint = progress.reflected(loads)
        if not checkpoint or checkpoint.last_load < max(loads, default=0):
            df = (
                self.raw.log(ACCOUNT, checkpoint.last_load + 1).union(stored.read())
                if checkpoint
                else self.raw.log(ACCOUNT)
            )
            stored.replace(get_current_rows(df, ACCOUNT))
            progress.record(loads)
        return stored.read()

    def dimension(self, table: SourceTable) -> DataFrame:
        return self.mart_tables[dimension_name(table)].read()

    def fact(self, with_runs: bool = False) -> DataFrame:
        return cast_to(
            self.fact_table.read(),
            {**FACT_COLUMNS, **_RUN_COLUMNS} if with_runs else FACT_COLUMNS,
        )

    def marts(self, all_versions: bool = False) -> Marts:
        """Read the star schema, by default with only the current version of each customer and account.

        The fact table includes its month partition column, so that date filters can prune partitions.
        """
        fact = cast_to(
            self.fact_table.read(), {**FACT_COLUMNS, FACT_MONTH_COLUMN: "int"}
        )
        dimensions = [self.dimension(table) for table in VERSIONED_TABLES]
        return Marts(
            fact, *(dimensions if all_versions else map(current_versions, dimensions))
        )

    def take_snapshot(
        self, table: SourceTable, current_rows: DataFrame, run_at: datetime
    ) -> None:
        """Merge a table's current rows into its SCD Type 2 snapshot, writing only new or newly closed versions.

        Keys are matched in the change log's data type to preserve the partitioning from staging.
        """
        snapshot = self.snapshots[table]
        key_type = dict(current_rows.dtypes)[table.key]
        target_df = cast_to(snapshot.read(), snapshot.columns | {table.key: key_type})
        changes = compute_snapshot_changes(
            target_df,
            to_staging_schema(current_rows, table, key_type),
            table.key,
            table.tracked,
            run_at,
        )
        if snapshot.exists():
            snapshot.merge(changes)
        else:
            snapshot.replace(changes)

    def rebuild_dimension(self, table: SourceTable) -> None:
        self.mart_tables[dimension_name(table)].replace(
            build_dimension_rows(self.snapshots[table].read(), table)
        )
        self._register_mart(dimension_name(table))

    def update_fact(self, run_at: datetime, full_refresh: bool = False) -> None:
        """Update the fact table from the raw layer, writing only rows affected by new loads or owner changes.

        The full log is staged only on a `full_refresh`, or if the table isn't known to match the earlier loads
        exactly: on the first run, and after a purge, an erasure or any other write to the fact table.
        """
        loads = self.raw.loads()
        progress = LoadProgress(self.fact_table)
        checkpoint = progress.reflected(loads)
        accounts = self.current_accounts()
        if (
            full_refresh
            or not checkpoint
            or not self._current_accounts.has_version(checkpoint.input_version)
        ):
            transactions = self.raw.log(TRANSACTIONS)
            self.upsert_fact(
                build_fact_rows(transactions, accounts),
                run_at,
                full_refresh,
                staged_from=transactions,
            )
        elif checkpoint.last_load < max(loads, default=0):
            self._merge_loads_after(checkpoint, accounts, run_at)
        else:
            self._register_mart(FACT_TABLE_NAME)
            return
        progress.record(loads, self._current_accounts.next_version() - 1)

    def upsert_fact(
        self,
        fact_rows: DataFrame,
        run_at: datetime,
        full_refresh: bool = False,
        staged_from: DataFrame | None = None,
    ) -> None:
        """Upsert the full set of staged fact rows by transaction id.

        Existing rows that are no longer in staging are left unchanged, unless `full_refresh` is set.
        `staged_from` is the source change log, which has the same ids and is cheaper to read them from.
        """
        source_df = fact_rows.withColumns(
            dict.fromkeys(_RUN_COLUMNS, timestamp_literal(run_at))
        )
        target_df = self.fact_table.read(before=0 if full_refresh else None)
        if not full_refresh and self.fact_table.is_large():
            target_df = self._without_replaced_values(
                target_df, fact_rows if staged_from is None else staged_from
            )
        self.replace_fact(
            upsert(
                target_df,
                source_df,
                [TRANSACTIONS.key],
                ["first_run_at"],
                list(ORDER_COLUMNS),
            )
        )

    def replace_fact(self, fact_rows: DataFrame) -> None:
        """Atomically overwrite the fact table."""
        self.fact_table.replace(
            _with_month(fact_rows).sortWithinPartitions(
                FACT_MONTH_COLUMN, TRANSACTIONS.key
            )
        )
        self._register_mart(FACT_TABLE_NAME)

    def truncate_marts(self) -> None:
        """Truncate the marts, keeping their schemas. History is preserved in the snapshots."""
        for mart_name, table in self.mart_tables.items():
            table.truncate()
            self._register_mart(mart_name)

    def drop_fact(self) -> None:
        """Drop the fact table, so that the next run rebuilds it from staging only."""
        self.mart_tables[FACT_TABLE_NAME].drop()
        self._register_mart(FACT_TABLE_NAME)

    def register(self) -> None:
        """Register every layer for SQL access, with staging and the snapshots as temp views."""
        self.raw.register()
        for table, change_log in self.raw.logs().by_table():
            publish_staging_view(change_log, table)
        for table, snapshot in self.snapshots.items():
            snapshot.read().createOrReplaceTempView(snapshot_name(table))
        for mart_name in self.mart_tables:
            self._register_mart(mart_name)

    def _without_replaced_values(
        self, target_df: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Reduce the upsert's shuffle size by keeping only the key and `first_run_at` of rows it will replace."""
        key = TRANSACTIONS.key
        with scratch_scope():
            unmatched_keys = materialize(
                target_df.select(key).join(
                    source_df.select(key).distinct(), key, "anti"
                )
            )
            maybe_unmatched = self.fact_table.near(unmatched_keys, key)
        return union_all(
            [
                target_df.where(maybe_unmatched),
                target_df.where(~maybe_unmatched).select(key, "first_run_at"),
            ]
        )

    def _merge_loads_after(
        self, checkpoint: UpstreamVersion, accounts: DataFrame, run_at: datetime
    ) -> None:
        owners = accounts.selectExpr("account_id", "customer_id AS owner")
        previous_owners = self._current_accounts.read(
            before=checkpoint.input_version + 1
        ).select("account_id", "customer_id")
        reassigned_accounts = (
            owners.join(previous_owners, "account_id", "left")
            .where("NOT owner <=> customer_id")
            .select("account_id")
        )
        with scratch_scope():
            new_changes = self.raw.log(TRANSACTIONS, since=checkpoint.last_load + 1)
            affected_rows = resolve_affected_transactions(
                self.fact_table,
                new_changes,
                materialize(reassigned_accounts),
                self.fact_table.next_version(),
            )
            # A row with no log position (null ts_ms) is no longer in staging.
            is_changed = (
                "is_revised OR (ts_ms IS NOT NULL AND NOT owner <=> customer_id)"
            )
            updates = lookup_join(affected_rows, owners, "account_id").where(is_changed)
            run_ts = timestamp_literal(run_at)
            run_columns = {
                "first_run_at": F.coalesce("old.first_run_at", run_ts),
                "last_run_at": run_ts,
            }
            self.fact_table.merge(
                _with_month(
                    updates.withColumns({"customer_id": F.col("owner"), **run_columns})
                )
            )
        self._register_mart(FACT_TABLE_NAME)

    def _register_mart(self, mart_name: str) -> None:
        table = self.mart_tables[mart_name]
        if not table.exists():
            self.analytics.drop_table(mart_name)
        elif table is self.fact_table:
            view_schema = {**FACT_COLUMNS, **_RUN_COLUMNS, FACT_MONTH_COLUMN: "int"}
            select_list = ", ".join(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in view_schema.items()
            )
            self.analytics.point_view(
                mart_name, f"SELECT {select_list} FROM ({table.sql()})"
            )
        else:
            (location,) = table.live_folders()
            self.analytics.point_table(mart_name, table.columns, location)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(FACT_MONTH_COLUMN, utc_year_month("event_time"))
