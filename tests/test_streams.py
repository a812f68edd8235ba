"""Tests that streaming results match batch results regardless of input order, batch boundaries and crashes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.bank import TRANSACTIONS
from tallyhouse.definitions import build_standalone_sql
from tallyhouse.sources.dataset import BATCH_BYTES_CONF, MESSAGE_COLUMNS, read_log
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import PRUNE_FROM_BYTES_CONF
from tallyhouse.streaming.alerts import ActivitySessions, OutflowAlerts
from tallyhouse.streaming.current_state import (
    CustomerHistory,
    FactUpserts,
    LatestAccounts,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.landing import ChangeLanding
from tallyhouse.streaming.matching import UnmatchedBookings
from tallyhouse.streaming.queries import stream_money_flow, stream_net_movement
from tallyhouse.streaming.replay import Inbox
from tallyhouse.streaming.totals import MoneyFlow, NetMovement
from tests.comparing import assert_matches_sql, rows_of
from tests.made_up import append_log_file, at, make_change, make_df, make_message, naive

JOBS = {
    "stream_latest_account": LatestAccounts,
    "stream_fact_upsert": FactUpserts,
    "stream_customer_history": CustomerHistory,
    "stream_money_flow": MoneyFlow,
    "stream_net_movement": NetMovement,
    "stream_outflow_alerts": OutflowAlerts,
    "stream_activity_sessions": ActivitySessions,
    "stream_unmatched_transactions": UnmatchedBookings,
}
INSERT_EVENT = {"op": "c", "ts_ms": 1000, "after": {"account_id": 7}}


def crash_before_commit(job: StreamJob, *inboxes: Inbox) -> None:
    """Apply the job's next micro-batch, then fail before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain(*(inbox.stream() for inbox in inboxes))


@pytest.fixture(scope="module")
def shuffled_runs(spark, awkward_data, tmp_path_factory):
    """Yield a result future per job, run on three overlapping, out-of-order batches with a crash in the second."""
    spark = spark.newSession()
    spark.conf.set(PRUNE_FROM_BYTES_CONF, 0)
    root = Folder(spark, str(tmp_path_factory.mktemp("streams")))

    def run_job(name: str):
        job_class, folder = JOBS[name], root / name
        inboxes = {
            table: Inbox(folder / table.name, table.raw_columns)
            for table in job_class.reads
        }
        for batch_index, buckets in enumerate([(0, 1), (2,), (1, 3)]):
            for table, inbox in inboxes.items():
                inbox.deliver(
                    read_log(spark, awkward_data, table).where(
                        F.pmod("file_row", 4).isin(*buckets)
                    )
                )
            if batch_index == 1:
                crash_before_commit(job_class(folder), *inboxes.values())
            else:
                job_class(folder).drain(*(inbox.stream() for inbox in inboxes.values()))
        return job_class(folder).result().toArrow()

    with ThreadPoolExecutor() as pool:
        yield {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    shuffled_runs, awkward_data, name
):
    result = shuffled_runs[name].result()
    assert result.num_rows
    assert_matches_sql(result, build_standalone_sql(name), awkward_data)


def test_multi_file_archive_is_streamed_without_copying(spark, awkward_data, folder):
    log_df = read_log(spark, awkward_data, TRANSACTIONS)
    log_df.repartition(6).write.parquet(
        f"{folder}/data/{TRANSACTIONS.raw_name}.parquet"
    )
    result_df = stream_net_movement(spark, f"{folder}/data", f"{folder}/job")
    assert_matches_sql(
        result_df.toArrow(), build_standalone_sql("stream_net_movement"), awkward_data
    )
    assert (folder / "job").names() == ["checkpoint", "tables"]
    assert (folder / "job/checkpoint/commits").names() == ["0", "1", "2"]


def test_rerun_does_not_reprocess_input(spark, small_sample, folder):
    for _ in range(2):
        result_df = stream_money_flow(spark, small_sample, str(folder))
        assert (folder / "checkpoint/commits").names() == ["0", "1", "2"]
    assert_matches_sql(
        result_df.toArrow(), build_standalone_sql("stream_money_flow"), small_sample
    )


def test_stream_resumes_from_new_archive_files_in_bounded_batches(
    spark, configure, folder, tmp_path
):
    def append_and_run(*transaction_ids: int) -> tuple:
        for transaction_id in transaction_ids:
            append_log_file(
                tmp_path, TRANSACTIONS, [make_change(TRANSACTIONS, transaction_id)]
            )
        (legs,) = rows_of(
            stream_net_movement(spark, str(tmp_path), str(folder)), "legs"
        )
        return *legs, len((folder / "checkpoint/commits").names())

    assert append_and_run(1, 2, 3) == (3, 3)
    assert append_and_run(4) == (4, 4)
    configure(
        {
            BATCH_BYTES_CONF: max(
                file.stat().st_size for file in tmp_path.glob("raw_*/*")
            )
            + 100
        }
    )
    assert append_and_run(5, 6, 7) == (7, 7)


def test_late_transaction_merges_sessions_and_its_correction_splits_them(
    spark, configure, folder
):
    configure({PRUNE_FROM_BYTES_CONF: 0})
    job = ActivitySessions(folder)
    inbox = Inbox(folder / "inbox", TRANSACTIONS.raw_columns)

    def ingest_and_get_sessions(*transactions: dict) -> list[tuple]:
        inbox.deliver(make_df(spark, inbox.columns, transactions))
        job.drain(inbox.stream())
        return rows_of(job.result(), "session_start", "session_end", "transactions")

    nine_am, ten_am = at(hours=9), at(hours=10)
    separate_sessions = [
        (naive(nine_am), naive(nine_am), 1),
        (naive(ten_am), naive(ten_am), 1),
    ]
    assert (
        ingest_and_get_sessions(
            make_change(TRANSACTIONS, 1, nine_am), make_change(TRANSACTIONS, 3, ten_am)
        )
        == separate_sessions
    )
    assert ingest_and_get_sessions(
        make_change(TRANSACTIONS, 2, nine_am + timedelta(minutes=30))
    ) == [(naive(nine_am), naive(ten_am), 3)]
    assert (
        ingest_and_get_sessions(make_change(TRANSACTIONS, 2, nine_am, account_id=None))
        == separate_sessions
    )


def test_messages_are_ingested_exactly_once_across_crashes_and_redeliveries(
    spark, folder, tmp_path
):
    inbox = Inbox(folder / "inbox", MESSAGE_COLUMNS)
    # Offsets 8 and 9 contain synthetic malformed messages; offset 9 is repaired later.
    first_batch = [
        *(make_message(INSERT_EVENT, offset) for offset in (0, 1, 63, 64)),
        make_message("junk", 8),
        make_message("junk", 9),
    ]
    second_batch = [
        make_message(INSERT_EVENT, 2),
        make_message(INSERT_EVENT, 9),
        make_message({"op": "d", "ts_ms": 5}, 3),
    ]
    inbox.deliver(make_df(spark, MESSAGE_COLUMNS, first_batch + first_batch))
    crash_before_commit(ChangeLanding(folder, rows_per_file=2), inbox)

    job = ChangeLanding(folder, rows_per_file=2)
    for batch in (first_batch[:-1] + second_batch, first_batch + second_batch):
        inbox.deliver(make_df(spark, MESSAGE_COLUMNS, batch))
        job.drain(inbox.stream())
        assert rows_of(job.result(), "log_offset") == [
            (0,),
            (1,),
            (2,),
            (9,),
            (63,),
            (64,),
        ]
        assert rows_of(job.quarantine.read(), "log_offset", "message_value") == [
            (8, "junk"),
            (9, "junk"),
        ]
        assert rows_of(job.deletes.read(), "log_offset") == [(3,)]

    files = [
        pq.ParquetFile(path)
        for path in tmp_path.glob("work/landed/account/*/*.parquet")
    ]
    assert max(file.metadata.num_rows for file in files) == 2
    assert len({file.schema_arrow.remove_metadata() for file in files}) == 1


@pytest.mark.parametrize("timestamp_type", ["INT96", "TIMESTAMP_MICROS"])
def test_landed_file_with_extreme_values_is_not_rejected(
    spark, configure, folder, timestamp_type
):
    configure({"spark.sql.parquet.outputTimestampType": timestamp_type})
    after_image = {
        "account_id": 2**63 - 1,
        "balance": -99999999.99,
        "created_at": "0001-01-01T00:00:00+14:00",
    }
    microsecond_event = {"op": "", "ts_ms": 1_740_000_000_000_000, "after": after_image}
    job = ChangeLanding(folder)
    inbox = Inbox(folder / "inbox", MESSAGE_COLUMNS)
    inbox.deliver(
        make_df(
            spark,
            MESSAGE_COLUMNS,
            [make_message(INSERT_EVENT, 0), make_message(microsecond_event, 1)],
        )
    )
    job.drain(inbox.stream())
    columns = (
        "account_id",
        "balance",
        "unix_micros(created_at)",
        "unix_micros(event_time)",
    )
    assert rows_of(job.landing.open(job.landing.listing()).rows(), *columns) == rows_of(
        job.result(), *columns
    )
    assert job.result().count() == 2


def test_job_raises_when_output_exists_without_checkpoint(folder):
    job = MoneyFlow(folder)
    job.flow.table.truncate()
    with pytest.raises(FileNotFoundError, match="progress"):
        job.drain(Inbox(folder / "inbox", TRANSACTIONS.raw_columns).stream())
