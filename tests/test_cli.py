"""End-to-end CLI tests, from ingesting CDC messages to querying the marts with SQL."""

from __future__ import annotations

import logging
import re

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries import discover_queries
from tallyhouse.sources.dataset import MESSAGE_COLUMNS, REPAIR_COLUMNS
from tallyhouse.streaming.current_state import FactUpserts, LatestAccounts
from tallyhouse.streaming.replay import Inbox
from tests.comparing import query_reference_rows, rows_of
from tests.made_up import START, make_account_file, make_df, make_message


@pytest.fixture(autouse=True)
def session_and_log_level(spark, caplog) -> None:
    """Ensure CLI commands reuse the test SparkSession, and restore the log level after they change it."""
    caplog.set_level(logging.INFO, "tallyhouse")


def image(table_name: str, offset: int, **after) -> dict:
    return make_message({"op": "u", "ts_ms": 1000, "after": after}, offset, table_name)


def test_daily_runs_load_messages_into_marts(spark, folder, capsys):
    inbox = Inbox(folder / "messages", MESSAGE_COLUMNS)
    warehouse_args = [
        "--warehouse",
        f"{folder}/warehouse",
        "--catalog-name",
        "two_days",
    ]
    # The customer and email addresses are synthetic.
    messages_by_day = {
        "2025-01-02": [
            image("customers", 0, customer_id=1, email="old@example.test"),
            image("transactions", 0, transaction_id=5, account_id=3, amount=12.5),
        ],
        "2025-01-03": [
            image("customers", 1, customer_id=1, email="new@example.test"),
            image("account", 1, account_id=3, customer_id=1),
            image("account", 0, account_id=3, customer_id=2),
        ],
    }
    for day, messages in messages_by_day.items():
        inbox.deliver(make_df(spark, MESSAGE_COLUMNS, messages))
        assert (
            main(
                [
                    "land",
                    "--messages",
                    str(inbox.folder),
                    "--location",
                    f"{folder}/feed",
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "daily",
                    *warehouse_args,
                    "--landing",
                    f"{folder}/feed/landed",
                    "--run-at",
                    day,
                ]
            )
            == 0
        )

    join_sql = "two_days_analytics.fct_transactions JOIN two_days_analytics.dim_customers USING (customer_id)"
    main(
        [
            "sql",
            *warehouse_args,
            f"SELECT concat_ws(' ', transaction_id, amount, email) FROM {join_sql} WHERE is_current",
        ]
    )
    assert "5 12.50 new@example.test" in capsys.readouterr().out
    assert main(["check", *warehouse_args]) == 0
    assert main(["check", *warehouse_args, "--all-versions"]) == 1

    main(
        [
            "query",
            "customer_history_lookup",
            "--set",
            f"location={folder}/warehouse",
            "--set",
            "customer_ids=1,7",
        ]
    )
    assert re.findall(r"(\w+)@example", capsys.readouterr().out) == ["old", "new"]

    main(["stream", "fact", *warehouse_args, "--location", f"{folder}/fact"])
    assert rows_of(
        FactUpserts(folder / "fact").result(), "transaction_id", "customer_id"
    ) == [("5", "1")]

    main(["superseded", f"{folder}/warehouse/analytics"])
    assert capsys.readouterr().out == ""
    # The fact table's first snapshot backs its previous version, so it takes two more writes to supersede it.
    for _ in range(2):
        main(["transform", *warehouse_args, "--layer", "marts", "--full-refresh"])
    main(["superseded", f"{folder}/warehouse/analytics"])
    assert "fct_transactions/v0000000000" in capsys.readouterr().out


def test_maintenance_and_dashboard_commands_run_end_to_end(spark, folder, tmp_path):
    inbox = Inbox(folder / "messages", MESSAGE_COLUMNS)
    feed_args = ["--location", f"{folder}/feed"]
    warehouse_args = [
        "--warehouse",
        f"{folder}/warehouse",
        "--catalog-name",
        "looked_after",
    ]
    landing_args = ["--landing", f"{folder}/feed/landed"]
    # The malformed message, its repair and the file with a null ID are synthetic.
    deletion = make_message({"op": "d", "ts_ms": 2000, "before": {"account_id": 3}}, 2)
    deposit = image(
        "transactions",
        0,
        transaction_id=5,
        account_id=4,
        run_type="deposit",
        amount=12.5,
    )
    inbox.deliver(
        make_df(
            spark,
            MESSAGE_COLUMNS,
            [
                image("account", 0, account_id=3),
                make_message("{", 1),
                deletion,
                deposit,
            ],
        )
    )
    repair = image("account", 1, account_id=4, account_type="savings") | {
        "repaired_at": START
    }
    make_df(spark, REPAIR_COLUMNS, [repair]).write.parquet(f"{folder}/repairs")

    main(["land", "--messages", str(inbox.folder), *feed_args])
    main(["repair", *feed_args, "--repairs", f"{folder}/repairs"])
    (tmp_path / "work/feed/landed/account/faulty.parquet").write_bytes(
        make_account_file(account_id=[6, None])
    )
    main(["load", *warehouse_args, *landing_args])
    main(["salvage", *warehouse_args, *landing_args])
    main(["transform", *warehouse_args])
    main(["erase", *warehouse_args, *feed_args])
    assert rows_of(spark.table("looked_after_analytics.dim_account"), "account_id") == [
        ("4",),
        ("6",),
    ]

    main(
        ["retirable", *warehouse_args, *landing_args, "--output", f"{folder}/decisions"]
    )
    retained_df = spark.read.parquet(f"{folder}/decisions").where(
        "decision <> 'retired'"
    )
    assert rows_of(retained_df, "object_path", "decision") == [
        ("account/faulty.parquet", "failed")
    ]
    main(
        [
            "dashboard",
            *warehouse_args,
            "--account-type",
            "savings",
            "--until",
            "1971-01-01",
            "--output",
            f"{folder}/cards",
        ]
    )
    assert rows_of(
        spark.read.parquet(f"{folder}/cards").where("visual = 'total_transactions'"),
        "value",
    ) == [(1,)]


def test_imported_logs_feed_a_stateful_stream(spark, awkward_data, folder):
    warehouse_args = [
        "--warehouse",
        f"{folder}/warehouse",
        "--catalog-name",
        "imported",
    ]
    for _ in range(2):
        main(["import-logs", *warehouse_args, "--data", awkward_data])
    assert Warehouse(spark, folder / "warehouse").raw.loads() == [1]
    main(
        [
            "stream",
            "latest-accounts",
            *warehouse_args,
            "--location",
            f"{folder}/accounts",
        ]
    )
    assert rows_of(
        LatestAccounts(folder / "accounts").result()
    ) == query_reference_rows("stg_account", awkward_data)


def test_query_command_writes_parquet_output(spark, small_sample, folder):
    assert (
        main(["query", "kpi_cards", "--data", small_sample, "--output", str(folder)])
        == 0
    )
    assert rows_of(spark.read.parquet(str(folder))) == query_reference_rows(
        "kpi_cards", small_sample
    )


def test_list_command_shows_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
