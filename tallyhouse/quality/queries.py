"""Data quality queries over a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import ACCOUNT, TRANSACTIONS
from tallyhouse.operators.frames import literal_rows, union_all
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.queries import backfilled_warehouse
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.quality import constraints, raw_logs
from tallyhouse.quality.duplicates import (
    DuplicateKeysError,
    enforce_unique_keys,
    find_duplicate_keys,
)
from tallyhouse.sources.dataset import read_log, read_logs
from tallyhouse.storage.scratch import get_job_folder, materialize, scratch_scope
from tallyhouse.storage.tables import store

_GATE_COLUMNS = {
    "scope": "string",
    "check_no": "int",
    "check_name": "string",
    "duplicate_keys": "bigint",
    "outcome": "string",
}


def mart_duplicate_gate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report uniqueness check results for all dimension versions and for current versions only.

    Any id with multiple versions fails the `all_versions` scope, so the daily run uses `current`.
    """
    warehouse = backfilled_warehouse(spark, data_dir, location)

    def run_checks(scope: str) -> list[tuple]:
        try:
            results = enforce_unique_keys(
                warehouse.marts(all_versions=scope == "all_versions")
            )
        except DuplicateKeysError as exc:
            results = exc.results
        return [(scope, *result) for result in results]

    history, current = run_concurrently(
        spark, [partial(run_checks, scope) for scope in ("all_versions", "current")]
    )
    return literal_rows(spark, _GATE_COLUMNS, history + current)


def dq_duplicate_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List duplicate ids in the stored marts, including expired dimension versions."""
    return find_duplicate_keys(
        backfilled_warehouse(spark, data_dir, location).marts(all_versions=True)
    )


def dq_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source's not-null, range and length rules, in the logs and in current rows."""
    return constraints.build_constraint_report(read_logs(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows. The source enforces foreign keys, so an orphan indicates a lost change event."""
    return constraints.find_orphans(read_logs(spark, data_dir))


def dq_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misspelled or new values in categorical columns, which reports would treat as extra groups."""
    logs = read_logs(spark, data_dir)
    return union_all(
        constraints.find_unknown_values(logs.of(table), table)
        for table in constraints.DOMAINS
    )


def dq_transaction_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write current transactions to `clean` and `quarantined` tables, and return the quarantined rows."""
    job_dir = get_job_folder(spark, "transaction_quarantine", location)
    transactions = get_current_rows(
        read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS
    )
    with scratch_scope():
        checked = materialize(
            constraints.with_quarantine_reasons(
                transactions, read_log(spark, data_dir, ACCOUNT)
            )
        )
        splits = {
            "clean": checked.where("reasons = ''").drop("reasons"),
            "quarantined": checked.where("reasons <> ''"),
        }
        write_tasks = [
            partial(store, df, name, job_dir / name) for name, df in splits.items()
        ]
        _, quarantined = run_concurrently(spark, write_tasks)
    return quarantined.select(*TRANSACTIONS.columns, "reasons").drop("created_at")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per raw table and op, for reconciliation with the source after a load."""
    return raw_logs.profile(read_logs(spark, data_dir))


def raw_log_deduplication(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the account log, removing redelivered and reloaded rows."""
    return store(
        raw_logs.deduplicate_changes(read_log(spark, data_dir, ACCOUNT), ACCOUNT),
        "account_log",
        location,
    )


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily capture-to-landing latency to show when the warehouse lagged behind the source."""
    return raw_logs.compute_landing_delays(read_logs(spark, data_dir))
