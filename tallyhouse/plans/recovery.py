"""Post-load maintenance of the landing folder: salvage skipped files and identify files that are safe to delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import TABLES, RawLogs
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.raw import FILE_KEY_COLUMNS, SET_ASIDE, RawLayer
from tallyhouse.sources.landed_files import (
    FAILED_STATUSES,
    LOADED,
    SALVAGED,
    is_load_candidate,
)
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

_SALVAGE_COLUMNS = {
    "object_path": "string",
    "file_row": "int",
    "table_name": "string",
    "outcome": "string",
    "bad_columns": "string",
    "row_id": "string",
    "ts_ms": "bigint",
    "money": "decimal(18,2)",
}


def salvage_skipped_files(landing: LandingFolder, raw: RawLayer) -> int | None:
    """Load valid rows from skipped files and return the load number, or None if no files are pending.

    Invalid rows are quarantined in `SET_ASIDE` with their original values, along with entries for unreadable
    files. Data and audit records are committed as one load, so the operation is idempotent. Source files are
    not modified, and a salvaged path is never reloaded, since that would duplicate its valid rows.
    """
    with scratch_scope():
        skipped_files = landing.listing().join(
            raw.ledger().where(F.col("outcome").isin(*FAILED_STATUSES)),
            FILE_KEY_COLUMNS,
            "semi",
        )
        candidate_files = raw.never_taken(skipped_files).join(
            raw.part(SET_ASIDE), FILE_KEY_COLUMNS, "anti"
        )
        pending_files, file_count = materialize_with_metric(
            candidate_files, F.count("*")
        )
        if not file_count:
            return None
        files = landing.open(pending_files).materialized()
        cleaned_files = files.without_bad_rows()
        ledger_entries = materialize(cleaned_files.ledger())
        rejected_rows = files.records.where("is_bad").withColumn(
            "outcome", F.lit("rejected")
        )
        return raw.append(
            RawLogs(*(cleaned_files.rows_of(table) for table in TABLES)),
            ledger_entries.where(F.col("outcome") == LOADED).withColumn(
                "outcome", F.lit(SALVAGED)
            ),
            {
                SET_ASIDE: union_all(
                    [rejected_rows, ledger_entries.where(F.col("outcome") != LOADED)]
                )
            },
        )


def build_salvage_report(raw: RawLayer) -> DataFrame:
    """Report each row of the salvaged files as `recovered` or `rejected`, plus one row per `unreadable` file."""
    salvaged_paths = (
        raw.ledger().where(F.col("outcome") == SALVAGED).select("object_path")
    )
    recovered_dfs = (
        lookup_join(df, salvaged_paths, "object_path", "semi").withColumns(
            {
                "table_name": F.lit(table.name),
                "outcome": F.lit("recovered"),
                "row_id": F.col(table.key),
                "money": F.expr(table.money or "NULL"),
            }
        )
        for table, df in raw.logs().by_table()
    )
    return union_all(
        pad_to(df, _SALVAGE_COLUMNS)
        for df in (raw.part(SET_ASIDE).drop("row_id"), *recovered_dfs)
    )


def classify_files_for_retirement(landing: LandingFolder, raw: RawLayer) -> DataFrame:
    """Assign each object in the landing folder a `decision`: not_candidate, pending, failed or retired.

    Only retired files are safe for a retention job to delete: all their rows are in a committed load, and
    the files haven't changed since. This function does not open or delete any landed files.
    """
    load_status = (
        raw.ledger()
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.bool_or(F.col("outcome") == LOADED).alias("is_loaded"))
    )
    decision = (
        F.when(~is_load_candidate(), "not_candidate")
        .when(F.isnull("is_loaded"), "pending")
        .when(F.col("is_loaded"), "retired")
        .otherwise("failed")
    )
    files_with_status = landing.listing().join(load_status, FILE_KEY_COLUMNS, "left")
    return files_with_status.select(
        "object_path", "size_bytes", decision.alias("decision")
    )
