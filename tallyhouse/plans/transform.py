"""Transformation pipeline: build staging, snapshots and marts, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.bank import ACCOUNT, VERSIONED_TABLES, RawLogs, SourceTable
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.marts import build_fact_rows
from tallyhouse.plans.staging import get_current_rows, publish_staging_view
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

LAYERS = ("staging", "snapshots", "marts")


def run_transform(
    warehouse: Warehouse,
    run_at: datetime,
    layers: Collection[str] = LAYERS,
    logs: RawLogs | None = None,
    full_refresh: bool = False,
) -> None:
    """Build the selected layers in dependency order. If a layer fails, downstream layers do not run.

    Unless `logs` is given, the source is the warehouse's raw layer, with accounts and transactions read
    incrementally. A `full_refresh` atomically overwrites the fact table with the contents of staging.
    Runs are idempotent.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    source_logs = warehouse.raw.logs() if logs is None else logs
    if "staging" in layers:
        publish_staging(source_logs)
    if "snapshots" not in layers and "marts" not in layers:
        return
    with scratch_scope():
        current_rows = {
            table: get_current_rows(source_logs.of(table), table)
            for table in VERSIONED_TABLES
        }
        if logs is None:
            current_rows[ACCOUNT] = warehouse.current_accounts()
        elif "snapshots" in layers and "marts" in layers:
            # Materialize once: both layers need the current accounts, which are much smaller than their change log.
            current_rows[ACCOUNT] = materialize(current_rows[ACCOUNT])
        if "snapshots" in layers:
            take_snapshots(warehouse, current_rows, run_at)
        if "marts" in layers:
            fact_rows = build_fact_rows(source_logs.transactions, current_rows[ACCOUNT])
            upsert_fact = partial(
                warehouse.upsert_fact, fact_rows, staged_from=source_logs.transactions
            )
            build_marts(
                warehouse,
                partial(
                    warehouse.update_fact if logs is None else upsert_fact,
                    run_at,
                    full_refresh,
                ),
            )
            log.info("marts built at %s", run_at.isoformat())


def publish_staging(logs: RawLogs) -> None:
    """Register each change log as the temp view `source_<table>`, along with its staging view."""
    for table, change_log in logs.by_table():
        change_log.createOrReplaceTempView(f"source_{table.name}")
        publish_staging_view(change_log, table)
    log.info("staging views published")


def take_snapshots(
    warehouse: Warehouse,
    current_rows: Mapping[SourceTable, DataFrame],
    run_at: datetime,
) -> None:
    """Merge the current customers and accounts into their snapshots."""
    merge_tasks = [
        partial(warehouse.take_snapshot, table, current_rows[table], run_at)
        for table in VERSIONED_TABLES
    ]
    run_concurrently(warehouse.spark, merge_tasks)
    log.info("snapshots taken at %s", run_at.isoformat())


def build_marts(warehouse: Warehouse, write_fact: Callable[[], None]) -> None:
    """Concurrently write the fact table and rebuild both dimensions from their snapshots."""
    rebuild_tasks = [
        partial(warehouse.rebuild_dimension, table) for table in VERSIONED_TABLES
    ]
    run_concurrently(warehouse.spark, [write_fact, *rebuild_tasks])
