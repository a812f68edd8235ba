"""Tests for replaying repaired messages and erasing deleted rows. All messages, valid or malformed, are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.bank import ACCOUNT
from tallyhouse.plans import inventory
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.erasure import erase_deleted_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import messages
from tallyhouse.sources.dataset import (
    MESSAGE_COLUMNS,
    REPAIR_COLUMNS,
    read_messages,
    read_repairs,
)
from tallyhouse.streaming import queries
from tallyhouse.streaming.landing import ChangeLanding
from tallyhouse.streaming.repairs import QuarantineReplay
from tallyhouse.streaming.replay import Inbox
from tests.comparing import query_reference_rows, rows_of
from tests.made_up import at, make_df, make_message, naive


def image(ts_ms: int = 1, **after) -> dict:
    return {"op": "c", "ts_ms": ts_ms, "after": after}


def delete(ts_ms: int = 5, **before) -> dict:
    return {"op": "d", "ts_ms": ts_ms, "before": before}


def break_down(*_) -> None:
    raise OSError("made-up outage")


@pytest.fixture
def job(folder) -> ChangeLanding:
    return ChangeLanding(folder / "feed")


@pytest.fixture
def land(spark, folder, job):
    inbox = Inbox(folder / "inbox", MESSAGE_COLUMNS)

    def ingest_messages(*feed: dict) -> None:
        inbox.deliver(make_df(spark, MESSAGE_COLUMNS, feed))
        job.drain(inbox.stream())

    return ingest_messages


def test_first_valid_repair_is_applied_once_despite_failures_and_duplicates(
    spark, job, land, monkeypatch
):
    land(
        make_message(image(account_id=10), 0),
        *(make_message("junk", offset) for offset in (1, 2, 3)),
    )
    attempts = [
        (0, image(account_id=99)),
        (1, "{"),
        (1, image(account_id=11)),
        (1, image(account_id=98)),
    ]
    attempts += [(2, delete(account_id=12)), (3, image()), (4, image(account_id=97))]
    rows = [
        make_message(value, offset, repaired_at=at(days=day))
        for day, (offset, value) in enumerate(attempts)
    ]
    repairs_df = make_df(spark, REPAIR_COLUMNS, rows * 2)
    replay = QuarantineReplay(job)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(job.deletes.repaired, "append", break_down)
        replay.apply(repairs_df)
    replay.apply(repairs_df)
    land(make_message(image(account_id=96), 1), make_message(image(account_id=15), 5))
    assert rows_of(
        replay.outcomes(), "log_offset", "outcome", "reason", "repaired_at", "row_id"
    ) == [
        (0, "landed", None, None, 10),
        (1, "landed", None, naive(at(days=2)), 11),
        (2, "delete", None, naive(at(days=4)), 12),
        (3, "quarantined", "not_json", None, None),
        (5, "landed", None, None, 15),
    ]
    assert rows_of(
        job.landing.open(job.landing.listing()).rows_of(ACCOUNT), "account_id"
    ) == [(10,), (11,), (15,)]


def test_each_sample_message_has_exactly_one_outcome(spark, sample):
    columns = (*messages.POSITION_COLUMNS, "reason", "row_id", "ts_ms")
    expected = {
        row[:3]: row[3:]
        for row in rows_of(messages.decode(read_messages(spark, sample)), *columns)
    }
    for _, *repair in rows_of(
        messages.decode(read_repairs(spark, sample)), "repaired_at", *columns
    ):
        position, repair_result = tuple(repair[:3]), tuple(repair[3:])
        if position in expected and expected[position][0] and not repair_result[0]:
            expected[position] = repair_result
    rows = [
        (*position, *((result[0], None, None) if result[0] else result))
        for position, result in expected.items()
    ]
    assert rows_of(queries.quarantine_replay(spark, sample), *columns) == rows


def test_erased_rows_stay_deleted_until_reinserted_by_newer_change(
    spark, folder, job, land, monkeypatch
):
    warehouse = Warehouse(spark, folder / "warehouse")

    def get_stored_ids() -> set[tuple]:
        models = inventory.get_stored_models(warehouse)
        return {
            (model.key, *sorted(set(rows_of(model.rows, f"int({model.key})"))))
            for model in models
        }

    land(
        *(
            make_message(image(customer_id=customer_id), customer_id, "customers")
            for customer_id in (1, 2)
        ),
        *(
            make_message(
                image(account_id=10 * customer_id, customer_id=customer_id), customer_id
            )
            for customer_id in (1, 2)
        ),
        make_message(image(transaction_id=100, account_id=10), 1, "transactions"),
        make_message(
            image(transaction_id=200, account_id=20, related_account_id=10),
            2,
            "transactions",
        ),
        make_message(delete(customer_id=1), 3, "customers"),
    )
    run_daily(job.landing, warehouse, at(days=1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(warehouse, "replace_fact", break_down)
        erase_deleted_rows(warehouse, job.deletes.read())
    erase_deleted_rows(warehouse, job.deletes.read())
    remaining_ids = {
        ("customer_id", (2,)),
        ("account_id", (20,)),
        ("transaction_id", (200,)),
    }
    assert (
        get_stored_ids() == remaining_ids
        and len(warehouse.raw.superseded_folders()) == 1
    )
    assert rows_of(
        spark.table(f"{warehouse.raw.namespace.name}.account"), "account_id"
    ) == [(20,)]

    land(
        make_message(image(0, account_id=10, customer_id=1), 0),
        make_message(image(9, customer_id=1), 4, "customers"),
    )
    run_daily(job.landing, warehouse, at(days=2))
    assert get_stored_ids() == remaining_ids - {("customer_id", (2,))} | {
        ("customer_id", (1,), (2,))
    }


def test_erasure_retains_exactly_the_live_sample_ids(spark, sample):
    live_counts = Counter(
        name
        for (name,) in query_reference_rows(
            "row_state_after_deletes", sample, "table_name", "state = 'live'"
        )
    )
    stats = {
        row[:2]: row[2:]
        for row in rows_of(queries.warehouse_apply_deletes(spark, sample))
    }
    assert len(stats) == 24
    for _, name in stats:
        (source,) = (table for table in live_counts if table in name)
        assert (
            stats["before", name][1] > stats["erased", name][1] == live_counts[source]
        )
        assert stats["rerun", name] == stats["erased", name]
