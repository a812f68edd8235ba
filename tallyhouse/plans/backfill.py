"""Backfill an empty warehouse with the history that past runs would have recorded.

The logs record each row's landing time, so the input to a run at any past time can be reconstructed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, VERSIONED_TABLES, RawLogs, SourceTable
from tallyhouse.functions.instants import event_time, timestamp_literal
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.versions import build_nightly_versions
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.scratch import materialize, scratch_scope


def iter_run_filters(
    run_times: Sequence[datetime],
) -> Iterator[tuple[datetime, Column]]:
    """Yield each run time with a filter for the rows that landed before it.

    The last run is treated as the current one and includes all rows.
    """
    *earlier_runs, last_run = sorted(run_times)
    for run_at in earlier_runs:
        yield run_at, F.col("landed_at") < timestamp_literal(run_at)
    yield last_run, F.lit(True)


def backfill(
    warehouse: Warehouse, logs: RawLogs, run_times: Sequence[datetime]
) -> None:
    """Build the snapshots and marts as if the pipeline had run at each of `run_times`.

    The logs are append-only, so only the snapshots depend on earlier runs and the marts are built once.
    """
    with scratch_scope():
        logs = logs._replace(
            account=_get_latest_accounts_per_run(logs.account, run_times)
        )
        replays = [
            partial(_replay_runs, warehouse, table, logs.of(table), run_times)
            for table in VERSIONED_TABLES
        ]
        run_concurrently(warehouse.spark, replays)
        run_transform(warehouse, max(run_times), ["marts"], logs)


def backfill_snapshot(
    warehouse: Warehouse,
    table: SourceTable,
    changes: DataFrame,
    run_times: Sequence[datetime],
) -> None:
    """Backfill one snapshot by replaying a run at each of `run_times`."""
    with scratch_scope():
        relevant_changes = (
            _get_latest_accounts_per_run(changes, run_times)
            if table is ACCOUNT
            else changes
        )
        _replay_runs(warehouse, table, relevant_changes, run_times)


def backfill_nightly(
    warehouse: Warehouse, table: SourceTable, changes: DataFrame
) -> None:
    """Overwrite a snapshot with the history a run every midnight would have recorded; later runs extend it."""
    versions = build_nightly_versions(changes, table.key, table.tracked)
    warehouse.snapshots[table].replace(versions.withColumn("event_time", event_time()))


def _replay_runs(
    warehouse: Warehouse,
    table: SourceTable,
    changes: DataFrame,
    run_times: Sequence[datetime],
) -> None:
    for run_at, landed_filter in iter_run_filters(run_times):
        warehouse.take_snapshot(
            table, get_current_rows(changes.where(landed_filter), table), run_at
        )


def _get_latest_accounts_per_run(
    changes: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Keep each account's latest row among those landed between consecutive runs, as no run uses the others.

    Every transaction updates a balance, so the account log is the largest. Deduplicating it once avoids
    rescanning most of it on every run.
    """
    missed_runs = sum(
        (~landed_filter).cast("int") for _, landed_filter in iter_run_filters(run_times)
    )
    candidates = latest_by_key(
        changes.withColumn("_missed_runs", missed_runs), [ACCOUNT.key, "_missed_runs"]
    )
    return materialize(candidates.drop("_missed_runs"))
