"""Tests for exactly-once loading from a real landing folder, including after interruptions."""

from __future__ import annotations

import json
import logging
import os

import pytest

from tallyhouse.bank import ACCOUNT
from tallyhouse.plans.raw import SET_ASIDE, RawLayer
from tallyhouse.plans.recovery import (
    classify_files_for_retirement,
    build_salvage_report,
    salvage_skipped_files,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import folder_steps, queries
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.folders import Folder
from tests.comparing import rows_of
from tests.made_up import START, make_account_file, naive


@pytest.fixture
def raw(spark, folder) -> RawLayer:
    return Warehouse(spark, folder).raw


@pytest.fixture
def accounts(tmp_path):
    path = tmp_path / "the landing zone" / "account"
    path.mkdir(parents=True)
    (path / "first.parquet").write_bytes(make_account_file())
    return path


@pytest.fixture
def landing(spark, accounts) -> LandingFolder:
    return LandingFolder(Folder(spark, str(accounts.parent)))


def test_incremental_load_reads_only_new_and_repaired_files(
    spark, raw, landing, accounts, caplog
):
    # Simulate a truncated upload.
    (accounts / "second.parquet").write_bytes(make_account_file(account_id=[3, 4])[:50])
    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert raw.load_new_files(landing) == 1
    assert "'files_failed': 1, 'files_loaded': 1, 'rows_loaded': 2" in caplog.text
    assert raw.load_new_files(landing) is None

    (accounts / "first.parquet").write_bytes(make_account_file(account_id=[8, 9]))
    (accounts / "second.parquet").write_bytes(make_account_file(account_id=[3, 4]))
    (accounts / "back dated ü.parquet").write_bytes(
        make_account_file(account_id=[5, 6])
    )
    os.utime(accounts / "back dated ü.parquet", (START.timestamp(), START.timestamp()))
    assert raw.load_new_files(landing) == 2

    catalog_df = spark.table(f"{raw.namespace.name}.account")
    assert rows_of(catalog_df, "account_id", "load_no") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
        (6, 2),
    ]
    lineage = rows_of(
        catalog_df.where("account_id = 6"), "object_path", "landed_at", "file_row"
    )
    assert lineage == [("account/back dated ü.parquet", naive(START), 1)]


def test_load_can_be_retried_after_failing_before_commit(raw, landing, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Folder, "move_to", simulate_outage)
        raw.load_new_files(landing)
    assert raw.log(ACCOUNT).isEmpty()
    assert raw.ledger().isEmpty()

    assert raw.load_new_files(landing) == 1
    assert rows_of(raw.log(ACCOUNT), "account_id") == [(1,), (2,)]


def test_load_includes_hidden_files_and_tolerates_invalid_files(
    spark, raw, landing, accounts, monkeypatch
):
    monkeypatch.setattr(folder_steps, "_ENTRIES_PER_TASK", 2)
    for name in (
        "_b.parquet",
        ".c.parquet",
        "_retry/deep/d[1].parquet",
        f"_draft-{'0' * 32}/unpublished.parquet",
    ):
        (accounts / name).parent.mkdir(parents=True, exist_ok=True)
        (accounts / name).write_bytes(make_account_file())
    # Synthetic invalid files: one empty file and two sparse files too large for any task to hold in memory.
    for name, size in {
        "empty.parquet": 0,
        "dump.log": 2**40,
        "dump.parquet": 2**40,
    }.items():
        (accounts / name).touch()
        os.truncate(accounts / name, size)

    raw.load_new_files(landing)
    outcomes = dict.fromkeys(
        ["first.parquet", "_b.parquet", ".c.parquet", "d[1].parquet"], "loaded"
    )
    outcomes |= {
        "empty.parquet": "unreadable",
        "dump.parquet": "unreadable",
        "dump.log": "other_suffix",
    }
    assert dict(rows_of(raw.ledger(), "file_name", "outcome")) == outcomes
    assert raw.log(ACCOUNT).count() == 8
    assert rows_of(
        queries.landed_file_ledger(spark, "unused", landing=str(landing.folder))
    ) == rows_of(raw.ledger())
    preview_df = queries.landed_file_preview(
        spark, "unused", ".*", ACCOUNT, rows=7, landing=str(landing.folder)
    )
    assert (
        rows_of(preview_df, "object_path", "file_row")
        == rows_of(raw.log(ACCOUNT), "object_path", "file_row")[:7]
    )


def test_backdated_file_triggers_no_rereads_and_only_paths_are_shuffled(
    raw, landing, accounts, capsys
):
    raw.load_new_files(landing)
    (accounts / "old.parquet").write_bytes(make_account_file())
    os.utime(accounts / "old.parquet", (0, 0))
    assert rows_of(raw.ledger(raw.load_new_files(landing)), "file_name") == [
        ("old.parquet",)
    ]
    landing.open(landing.listing()).records.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("MapInArrow")[0]


def test_salvage_recovers_valid_rows_once_and_preserves_rejected_values(
    raw, landing, accounts
):
    # Synthetic bad data: a non-numeric balance, a null ID and op, a list in a string column, and a truncated file.
    bad_data = {
        "account_id": [3, 4, None, 6],
        "balance": ["1.005", "much", "2", "3"],
        "op": ["c", "c", None, "c"],
    }
    (accounts / "bad.parquet").write_bytes(
        make_account_file(**bad_data, ts_ms=[1] * 4, currency=[None, None, None, ["X"]])
    )
    (accounts / "cut.parquet").write_bytes(make_account_file()[:50])
    raw.load_new_files(landing)
    assert salvage_skipped_files(landing, raw) == 2
    (accounts / "bad.parquet").write_bytes(make_account_file(account_id=[3, 4]))
    assert (
        salvage_skipped_files(landing, raw) is None
        and raw.load_new_files(landing) is None
    )

    assert rows_of(raw.log(ACCOUNT), "account_id") == [(1,), (2,), (3,)]
    assert rows_of(
        build_salvage_report(raw),
        "file_row",
        "outcome",
        "bad_columns",
        "row_id",
        "string(money)",
    ) == [
        (None, "unreadable", None, None, None),
        (0, "recovered", None, "3", "1.01"),
        (1, "rejected", "balance", None, None),
        (2, "rejected", "account_id,op", None, None),
        (3, "rejected", "currency", None, None),
    ]
    original = json.loads(
        raw.part(SET_ASIDE).where("file_row = 1").first().original_values
    )
    assert original == {"account_id": "4", "balance": "much", "op": "c", "ts_ms": "1"}


def test_only_unchanged_loaded_files_are_eligible_for_retirement(
    raw, landing, accounts
):
    for name, content in {
        "changed.parquet": make_account_file(),
        "empty.parquet": b"",
        ".note": b"?",
    }.items():
        (accounts / name).write_bytes(content)
    raw.load_new_files(landing)
    for name in ("changed.parquet", "new.parquet"):
        (accounts / name).write_bytes(make_account_file(currency=["USD", "USD"]))
    assert rows_of(
        classify_files_for_retirement(landing, raw), "object_path", "decision"
    ) == [
        ("account/.note", "not_candidate"),
        ("account/changed.parquet", "pending"),
        ("account/empty.parquet", "failed"),
        ("account/first.parquet", "retired"),
        ("account/new.parquet", "pending"),
    ]
    assert len(list(accounts.iterdir())) == 5
