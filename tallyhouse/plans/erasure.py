"""Propagate source deletes of customers, accounts and transactions to the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import (
    DELETE_OP,
    TRANSACTIONS,
    VERSIONED_TABLES,
    RawLogs,
    SourceTable,
)
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.raw import ERASED, SET_ASIDE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.feed_audits import EVENT_COLUMNS, get_last_events_with_state
from tallyhouse.storage.scratch import materialize, scratch_scope


def erase_deleted_rows(warehouse: Warehouse, deletes: DataFrame) -> None:
    """Remove every deleted id, including cascading deletes, from its raw log, snapshot and mart.

    `deletes` comes from the landing stream. A change after a delete restores the row, and transfers to an
    erased account are retained. The raw logs are rewritten first, together with a tombstone (the last event)
    for each erased id, which later loads use to reject its stale changes. Each remaining table is then
    rewritten atomically based on the tombstones, so erasure is idempotent. The old files remain until a
    retention job removes them.
    """
    raw = warehouse.raw
    with scratch_scope():
        logs = raw.logs()
        events = [
            *(_log_to_events(df, table) for table, df in logs.by_table()),
            raw.part(ERASED),
        ]
        events.append(pad_to(deletes.withColumn("op", F.lit(DELETE_OP)), EVENT_COLUMNS))
        tombstones = materialize(
            get_last_events_with_state(union_all(events))
            .where("state <> 'live'")
            .select(*EVENT_COLUMNS)
        )
        if not tombstones.subtract(raw.part(ERASED)).isEmpty():
            retained_logs = RawLogs(
                *(
                    _exclude_deleted(df, table, tombstones)
                    for table, df in logs.by_table()
                )
            )
            quarantined = raw.part(SET_ASIDE).join(
                tombstones, ["table_name", "row_id"], "anti"
            )
            raw.append(
                retained_logs,
                raw.ledger(),
                {ERASED: tombstones, SET_ASIDE: quarantined},
            )

        def erase_history(table: SourceTable) -> None:
            snapshot = warehouse.snapshots[table]
            snapshot.replace(_exclude_deleted(snapshot.read(), table, tombstones))
            warehouse.rebuild_dimension(table)

        erase_fact = partial(
            warehouse.replace_fact,
            _exclude_deleted(warehouse.fact_table.read(), TRANSACTIONS, tombstones),
        )
        history_actions = (partial(erase_history, table) for table in VERSIONED_TABLES)
        run_concurrently(
            warehouse.spark, [*history_actions, erase_fact, warehouse.current_accounts]
        )


def _log_to_events(log: DataFrame, table: SourceTable) -> DataFrame:
    row_id = F.col(table.key).try_cast("bigint")
    parent_id = F.expr(table.parent_key or "NULL")
    events = log.withColumns(
        {"table_name": F.lit(table.name), "row_id": row_id, "parent_id": parent_id}
    )
    return pad_to(events, EVENT_COLUMNS)


def _exclude_deleted(
    df: DataFrame, table: SourceTable, tombstones: DataFrame
) -> DataFrame:
    join_key = F.col("row_id").cast(dict(df.dtypes)[table.key]).alias(table.key)
    return lookup_join(
        df,
        tombstones.where(F.col("table_name") == table.name).select(join_key),
        table.key,
        "anti",
    )
