"""Test snapshots, marts and the daily run, including idempotency and failure handling."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, CUSTOMERS, TABLES, TRANSACTIONS, VERSIONED_TABLES
from tallyhouse.plans import inventory
from tallyhouse.plans.backfill import backfill_nightly
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.incremental import IncrementalFactJob
from tallyhouse.plans.marts import FACT_TABLE_NAME
from tallyhouse.plans.queries import daily_warehouse_run, fct_incremental_changes
from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.duplicates import DuplicateKeysError, enforce_unique_keys
from tallyhouse.reports import dashboard
from tallyhouse.reports.money_flow import Slicers
from tallyhouse.sources.dataset import log_archive, read_logs
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.tables import PRUNE_FROM_BYTES_CONF
from tests import by_hand
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import (
    append_log_file,
    at,
    make_change,
    make_failing_df,
    make_df,
    naive,
    make_raw_logs,
)

MONDAY, TUESDAY, WEDNESDAY = (at(days=day) for day in (5, 6, 7))


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


@pytest.fixture
def snapshot_accounts(spark, warehouse):
    """Return a function that merges accounts (column values by ID) into the snapshot and returns its rows."""

    def merge(run_at, accounts: dict) -> list[tuple]:
        rows = [
            make_change(ACCOUNT, account_id, **values)
            for account_id, values in accounts.items()
        ]
        warehouse.take_snapshot(
            ACCOUNT, make_df(spark, ACCOUNT.raw_columns, rows), run_at
        )
        columns = ("account_id", "valid_from", "valid_to", "currency", "balance")
        return rows_of(warehouse.snapshots[ACCOUNT].read(), *columns)

    return merge


def make_minimal_logs(spark, email: str = "ada@example.test"):
    return make_raw_logs(
        spark,
        [make_change(CUSTOMERS, 1, email=email)],
        [make_change(ACCOUNT, 1)],
        [make_change(TRANSACTIONS, 1)],
    )


def test_snapshot_adds_version_only_for_new_id_or_tracked_change(snapshot_accounts):
    snapshot_accounts(
        MONDAY, {1: {}, 2: {"currency": None}, 3: {"currency": None}, 4: {}}
    )
    second_batch = {
        1: {"currency": "usd"},
        2: {},
        3: {"currency": None, "balance": "5.00"},
        5: {},
    }
    monday, tuesday = naive(MONDAY), naive(TUESDAY)
    expected = [
        ("1", monday, tuesday, "USD", 100),
        ("1", tuesday, None, "usd", 100),
        ("2", monday, tuesday, None, 100),
        ("2", tuesday, None, "USD", 100),
        ("3", monday, None, None, 100),
        ("4", monday, None, "USD", 100),
        ("5", tuesday, None, "USD", 100),
    ]
    assert snapshot_accounts(TUESDAY, second_batch) == expected
    assert snapshot_accounts(TUESDAY, second_batch) == expected


def test_reruns_with_different_input_do_not_create_overlapping_versions(
    snapshot_accounts,
):
    snapshot_accounts(MONDAY, {1: {}})
    snapshot_accounts(TUESDAY, {1: {"currency": "EUR"}})
    expected = [
        ("1", naive(MONDAY), naive(TUESDAY), "USD", 100),
        ("1", naive(TUESDAY), None, "CHF", 100),
    ]
    assert snapshot_accounts(TUESDAY, {1: {"currency": "CHF"}}) == expected
    assert snapshot_accounts(MONDAY, {1: {}}) == expected


def test_snapshot_extends_backfilled_history(spark, warehouse, snapshot_accounts):
    backfill_nightly(
        warehouse,
        ACCOUNT,
        make_df(spark, ACCOUNT.raw_columns, [make_change(ACCOUNT, 1, MONDAY)]),
    )
    assert snapshot_accounts(WEDNESDAY, {1: {"currency": "EUR"}}) == [
        ("1", naive(TUESDAY), naive(WEDNESDAY), "USD", 100),
        ("1", naive(WEDNESDAY), None, "EUR", 100),
    ]


def test_fact_resolves_late_arriving_accounts_and_retains_purged_rows_until_dropped(
    spark, warehouse
):
    purged = make_change(TRANSACTIONS, 1)
    early_arriving = make_change(TRANSACTIONS, 2)
    run_transform(
        warehouse,
        MONDAY,
        ["marts"],
        make_raw_logs(spark, transactions=[purged, early_arriving]),
    )
    later_logs = make_raw_logs(
        spark,
        account=[make_change(ACCOUNT, 1, customer_id=9)],
        transactions=[early_arriving],
    )
    for _ in range(2):
        run_transform(warehouse, TUESDAY, ["marts"], later_logs)
        catalog_df = spark.table(f"{warehouse.analytics.name}.{FACT_TABLE_NAME}")
        assert rows_of(
            catalog_df, "transaction_id", "customer_id", "first_run_at", "last_run_at"
        ) == [
            ("1", None, naive(MONDAY), naive(MONDAY)),
            ("2", "9", naive(MONDAY), naive(TUESDAY)),
        ]

    warehouse.drop_fact()
    assert not spark.catalog.tableExists(
        f"{warehouse.analytics.name}.{FACT_TABLE_NAME}"
    )
    run_transform(warehouse, WEDNESDAY, ["marts"], later_logs)
    assert rows_of(warehouse.fact(), "transaction_id") == [("2",)]


def test_large_fact_preserves_purged_rows_and_updates_reassigned_transactions(
    spark, configure, warehouse
):
    configure({PRUNE_FROM_BYTES_CONF: 0})
    accounts = [
        make_change(ACCOUNT, account_id, customer_id=10 * account_id)
        for account_id in (1, 2)
    ]
    inserts = [
        make_change(TRANSACTIONS, txn_id, account_id=1, amount=f"{txn_id}.00")
        for txn_id in range(1, 6)
    ]
    run_transform(
        warehouse,
        MONDAY,
        ["marts"],
        make_raw_logs(spark, account=accounts, transactions=inserts),
    )
    reassignments = {2: 2, 3: 99, 4: None}
    updates = [
        make_change(TRANSACTIONS, txn_id, MONDAY, account_id=account_id, amount="9.00")
        for txn_id, account_id in reassignments.items()
    ]
    run_transform(
        warehouse,
        TUESDAY,
        ["marts"],
        make_raw_logs(spark, account=accounts, transactions=inserts[1:] + updates),
    )
    columns = ("transaction_id", "customer_id", "amount", "first_run_at", "last_run_at")
    monday, tuesday = naive(MONDAY), naive(TUESDAY)
    assert rows_of(warehouse.fact(with_runs=True), *columns) == [
        ("1", "10", 1, monday, monday),
        ("2", "20", 9, monday, tuesday),
        ("3", None, 9, monday, tuesday),
        ("4", None, 9, monday, tuesday),
        ("5", "10", 5, monday, tuesday),
    ]


def test_inventory_distinct_count_is_exact_for_any_id_size_or_format(spark):
    ids_by_type = {
        "bigint": [0, 1, 1, 63, 64, 65, -1, -64, 2**63 - 1, -(2**63), None],
        "string": [
            "7",
            "7",
            "007",
            "+7",
            "7 ",
            "7\n",
            "71",
            "0",
            "-7",
            "",
            "x",
            "9" * 19,
            None,
        ],
    }
    dfs = {
        dtype: make_df(spark, {"id": dtype, "event_time": "timestamp"}, zip(ids))
        for dtype, ids in ids_by_type.items()
    }
    dfs["empty"] = dfs["string"].limit(0)
    metrics_df = inventory.measure(
        inventory.Model(name, "id", df) for name, df in dfs.items()
    )
    expected = [("bigint", 11, 9), ("empty", 0, 0), ("string", 13, 11)]
    assert rows_of(metrics_df, "model", "row_count", "distinct_ids") == expected


def test_truncated_dimensions_are_rebuilt_with_all_versions(spark, warehouse):
    run_transform(warehouse, MONDAY, ["snapshots"], make_minimal_logs(spark))
    run_transform(
        warehouse, TUESDAY, logs=make_minimal_logs(spark, email="quill@example.test")
    )
    warehouse.truncate_marts()
    assert all(mart.isEmpty() for mart in warehouse.marts(all_versions=True))

    run_transform(warehouse, TUESDAY, ["marts"], make_minimal_logs(spark))
    versions = rows_of(warehouse.dimension(CUSTOMERS), "email", "is_current")
    assert versions == [("ada@example.test", False), ("quill@example.test", True)]
    assert [result.outcome for result in enforce_unique_keys(warehouse.marts())] == [
        "passed"
    ] * 3
    with pytest.raises(DuplicateKeysError, match="duplicate_customer_id") as exc_info:
        enforce_unique_keys(warehouse.marts(all_versions=True))
    assert [result[2:] for result in exc_info.value.results] == [
        (0, "passed"),
        (1, "failed"),
        (None, "not_run"),
    ]


def test_snapshots_and_marts_use_zstd_compression(spark, warehouse, tmp_path):
    run_transform(warehouse, MONDAY, logs=make_minimal_logs(spark))
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_layer_failure_skips_downstream_layers(spark, warehouse):
    logs = make_minimal_logs(spark)
    with pytest.raises(Exception, match="made-up failure"):
        run_transform(
            warehouse,
            MONDAY,
            logs=logs._replace(customers=make_failing_df(logs.customers)),
        )
    assert warehouse.snapshots[ACCOUNT].exists()
    assert not any(
        table.exists()
        for table in [warehouse.snapshots[CUSTOMERS], *warehouse.mart_tables.values()]
    )


def test_load_failure_aborts_daily_run(warehouse, folder, caplog):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_daily(LandingFolder(folder / "mistyped"), warehouse, MONDAY)
    assert "task load failed" in caplog.text
    assert not warehouse.analytics.folder.exists()


def test_transform_rejects_unknown_layer(warehouse):
    with pytest.raises(ValueError, match="snapshot"):
        run_transform(warehouse, MONDAY, ["snapshot"])


def test_dashboard_rejects_duplicate_dimension_keys(spark, warehouse):
    run_transform(warehouse, MONDAY, logs=make_minimal_logs(spark))
    dim_account = warehouse.mart_tables["dim_account"]
    dim_account.replace(dim_account.read().union(dim_account.read()))
    with pytest.raises(DuplicateKeysError, match="duplicate_account_id"):
        dashboard.refresh_dashboard(warehouse)


def test_current_accounts_applies_loaded_changes_in_capture_order(spark, warehouse):
    assert warehouse.current_accounts().isEmpty()
    warehouse.raw.append(
        make_raw_logs(
            spark,
            account=[
                make_change(ACCOUNT, account_id, TUESDAY) for account_id in (1, 2)
            ],
        )
    )
    warehouse.current_accounts()
    warehouse.raw.append(
        make_raw_logs(
            spark,
            account=[
                make_change(ACCOUNT, 1, MONDAY, balance="1.00"),
                make_change(ACCOUNT, 3),
            ],
        )
    )
    warehouse.raw.append(
        make_raw_logs(
            spark, account=[make_change(ACCOUNT, 2, WEDNESDAY, balance="2.00")]
        )
    )
    assert rows_of(warehouse.current_accounts(), "account_id", "balance") == [
        (1, 100),
        (2, 2),
        (3, 100),
    ]


def test_incremental_update_resumes_after_failure_and_includes_backdated_rows(
    folder, tmp_path, monkeypatch
):
    append_log_file(
        tmp_path,
        ACCOUNT,
        [make_change(ACCOUNT, 1), make_change(ACCOUNT, 1, MONDAY, customer_id=2)],
    )
    transactions = [
        make_change(TRANSACTIONS, 1),
        make_change(TRANSACTIONS, 2, MONDAY),
        make_change(TRANSACTIONS, 3, WEDNESDAY),
    ]
    append_log_file(tmp_path, TRANSACTIONS, transactions)
    logs = [log_archive(str(tmp_path), table) for table in (ACCOUNT, TRANSACTIONS)]
    IncrementalFactJob(folder).update(*logs, until=MONDAY)
    failing_job = IncrementalFactJob(folder)
    monkeypatch.setattr(
        failing_job.fact.transactions,
        "merge",
        lambda rows, version: make_failing_df(rows).collect(),
    )
    with pytest.raises(Exception, match="made-up failure"):
        failing_job.update(*logs, until=TUESDAY)

    columns = ("transaction_id", "change_kind", "old_customer_id", "customer_id")
    assert rows_of(IncrementalFactJob(folder).update(*logs), *columns) == [
        ("1", "update", "1", "2"),
        ("2", "insert", None, "2"),
        ("3", "insert", None, "2"),
    ]
    assert IncrementalFactJob(folder).update(*logs).isEmpty()
    append_log_file(tmp_path, TRANSACTIONS, [make_change(TRANSACTIONS, 4)])
    assert rows_of(
        fct_incremental_changes(folder.spark, str(tmp_path), str(folder)), *columns
    ) == [("4", "insert", None, "2")]


def test_incremental_fact_matches_fully_restaged_fact(
    spark, configure, awkward_data, folder
):
    configure({PRUNE_FROM_BYTES_CONF: 0})
    incremental = Warehouse(spark, folder / "daily")
    restaged = Warehouse(spark, folder / "restaged")
    logs = read_logs(spark, awkward_data)
    for day, buckets in enumerate([(0,), (1, 2), (3,), (4, 2)]):
        incremental.raw.append(logs.where(F.pmod("file_row", 5).isin(*buckets)))
        if day == 2:
            # Simulate purging the oldest load.
            (incremental.raw.folder / "load-000001").move_to(folder / "purged")
        incremental.update_fact(at(days=day))
        run_transform(restaged, at(days=day), ["marts"], incremental.raw.logs())
        expected_df = restaged.fact(with_runs=True).drop("last_run_at")
        assert_same_rows(
            incremental.fact(with_runs=True).drop("last_run_at"), expected_df
        )
        assert_same_rows(
            spark.table(f"{incremental.analytics.name}.{FACT_TABLE_NAME}").select(
                *expected_df.columns
            ),
            expected_df,
        )
    assert [
        name.partition("-")[2] for name in incremental.fact_table.folder.names()
    ] == ["full", "delta"] * 2


def test_transform_writes_only_changed_rows_and_date_slicer_prunes_partitions(
    spark, warehouse, capsys
):
    history = [
        make_change(TRANSACTIONS, month, at(days=31 * month), account_id=month)
        for month in range(4)
    ]
    warehouse.raw.append(
        make_raw_logs(
            spark,
            account=[make_change(ACCOUNT, 0), make_change(ACCOUNT, 1)],
            transactions=history,
        )
    )
    run_transform(warehouse, MONDAY)
    accounts = [
        make_change(ACCOUNT, 0, MONDAY, balance="1.00"),
        make_change(ACCOUNT, 1, MONDAY, customer_id=2),
    ]
    accounts.append(make_change(ACCOUNT, 2))
    warehouse.raw.append(
        make_raw_logs(
            spark,
            account=accounts,
            transactions=[history[3], make_change(TRANSACTIONS, 9)],
        )
    )
    run_transform(warehouse, TUESDAY)
    assert rows_of(
        warehouse.fact_table.changes(since=1), "transaction_id", "customer_id"
    ) == [(1, 2), (2, 1), (9, 2)]

    february_filter = Slicers(since=at(days=31), until=at(days=59))
    february_filter.apply(warehouse.marts()).fact.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202502.*<= 202502", capsys.readouterr().out
    )
    assert rows_of(
        dashboard.build_sliced_visuals(warehouse, february_filter).where(
            "visual = 'total_transactions'"
        ),
        "value",
    ) == [(1,)]


def test_failed_full_refresh_preserves_existing_fact(spark, warehouse):
    logs = make_minimal_logs(spark)
    run_transform(warehouse, MONDAY, ["marts"], logs)
    with pytest.raises(Exception, match="made-up failure"):
        run_transform(
            warehouse,
            TUESDAY,
            ["marts"],
            logs._replace(transactions=make_failing_df(logs.transactions)),
            True,
        )
    assert spark.table(f"{warehouse.analytics.name}.{FACT_TABLE_NAME}").count() == 1
    run_transform(
        warehouse, TUESDAY, ["marts"], make_raw_logs(spark), full_refresh=True
    )
    assert (
        spark.table(f"{warehouse.analytics.name}.{FACT_TABLE_NAME}").count()
        == warehouse.fact().count()
        == 0
    )


def test_daily_run_is_idempotent(spark, awkward_data, folder):
    first_run_df, second_run_df = (
        daily_warehouse_run(spark, awkward_data, str(folder)) for _ in range(2)
    )
    expected = [
        (name, count, count)
        for name, count in rows_of(first_run_df, "table_name", "rows_after")
    ]
    assert rows_of(second_run_df, "table_name", "rows_before", "rows_after") == expected


@pytest.mark.parametrize("data_dir", ["awkward_data", "sample"], indirect=True)
def test_daily_run_loads_landed_files_into_every_layer(spark, data_dir):
    _, landed_rows = by_hand.load(
        pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    )
    expected = []
    for table in TABLES:
        raw_before = pq.read_table(f"{data_dir}/{table.raw_name}.parquet").to_pylist()
        raw_after = raw_before + [
            row for row in landed_rows if row["table_name"] == table.name
        ]
        latest_before, latest_after = by_hand.latest(raw_before, table), by_hand.latest(
            raw_after, table
        )
        rows_by_table = {table.raw_name: (raw_before, raw_after)}
        if table in VERSIONED_TABLES:
            versions = [
                *latest_before.values(),
                *(
                    row
                    for key, row in latest_after.items()
                    if by_hand.opens_new_version(latest_before.get(key), row, table)
                ),
            ]
            rows_by_table |= dict.fromkeys(
                [f"{table.name}_snapshot", f"dim_{table.name}"],
                (latest_before, versions),
            )
        else:
            rows_by_table[FACT_TABLE_NAME] = (latest_before, latest_after.values())
        for name, (rows_before, rows_after) in rows_by_table.items():
            total_amount = sum(
                row.get("balance") or row.get("amount") or Decimal(0)
                for row in rows_after
            )
            expected.append(
                (
                    name,
                    len(rows_before),
                    len(rows_after),
                    len(latest_after),
                    None if table is CUSTOMERS else total_amount,
                )
            )
    assert_same_rows(daily_warehouse_run(spark, data_dir), expected)
