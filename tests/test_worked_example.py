"""Test reports, quality checks, balances and history against hand-computed results for a small synthetic bank."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.bank import ACCOUNT, CUSTOMERS, TRANSACTIONS
from tallyhouse.queries import discover_queries
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import START, at, make_change, write_data_folder

JAN, FEB, APR = (date(2025, month, 1) for month in (1, 2, 4))
OLD_MAIL = "ada@example.test"
NEW_MAIL = "quill@example.test"


def make_datetime(month: int, day: int) -> datetime:
    return datetime(2025, month, day)


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    customers = [
        make_change(CUSTOMERS, 1),
        make_change(CUSTOMERS, 1, at(days=40), email=NEW_MAIL, created_at=START),
        make_change(CUSTOMERS, 1, at(days=41), created_at=START),
        make_change(CUSTOMERS, 2),
        make_change(CUSTOMERS, 3, at(days=35), first_name="Bo", last_name=None),
    ]
    accounts = [
        make_change(ACCOUNT, 1),
        make_change(ACCOUNT, 1, at(days=10), balance=150),
        make_change(ACCOUNT, 1, at(days=40), balance=120),
        make_change(ACCOUNT, 2, customer_id=2, account_type="savings", balance=50),
        make_change(
            ACCOUNT,
            2,
            at(days=45),
            customer_id=3,
            account_type="savings",
            balance=80,
            landed_at=at(days=130),
        ),
        make_change(
            ACCOUNT,
            3,
            at(days=31),
            customer_id=9,
            account_type="Savings",
            balance=-5,
            currency="EUR",
        ),
    ]
    transactions = [
        *[make_change(TRANSACTIONS, 1, at(days=10), amount=50)] * 2,
        make_change(
            TRANSACTIONS,
            2,
            at(days=40),
            run_type="transfer",
            amount=30,
            related_account_id=2,
        ),
        make_change(
            TRANSACTIONS, 3, at(days=20), account_id=2, amount=7, status="PENDING"
        ),
        make_change(TRANSACTIONS, 3, at(days=33), account_id=2, amount=8),
        make_change(
            TRANSACTIONS,
            4,
            at(days=50),
            account_id=7,
            run_type="withdrawal",
            amount=4,
            landed_at=at(days=70),
        ),
        make_change(
            TRANSACTIONS,
            5,
            at(days=95),
            account_id=3,
            run_type="fee",
            amount=None,
            related_account_id=1,
        ),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"), customers, accounts, transactions
    )


EXPECTED_FULL_RESULTS = {
    "kpi_cards": [(92, 3, 5, 3)],
    "top_customers_by_volume": [
        (1, "current", "Ada Quill", 80, 80),
        (2, "savings", "Bo ", 8, 8),
        (3, None, None, 4, 4),
        (3, "Savings", None, None, 4),
    ],
    "most_active_customers": [(1, "Ada Quill", 2), (2, None, 2), (3, "Bo ", 1)],
    "money_flow_monthly": [
        (JAN, "deposit", 50, 1),
        (FEB, "deposit", 8, 1),
        (FEB, "transfer", 30, 1),
        (FEB, "withdrawal", 4, 1),
        (APR, "fee", None, 1),
    ],
    "money_flow_daily": [
        (date(2025, 1, 11), 50, None, None, None),
        (date(2025, 2, 3), 8, None, None, None),
        (date(2025, 2, 10), None, None, 30, None),
        (date(2025, 2, 20), None, 4, None, None),
        (date(2025, 4, 6), None, None, None, None),
    ],
    "inflow_outflow_monthly": [
        (JAN, 50, 0, 50, 50, False),
        (FEB, 8, 34, -26, 24, True),
        (APR, 0, 0, 0, 24, False),
    ],
    "transaction_type_share": [
        ("deposit", 2, 0.4),
        ("transfer", 1, 0.2),
        ("withdrawal", 1, 0.2),
        ("fee", 1, 0.2),
    ],
    "money_flow_sliced": [(date(2025, 2, 3), "deposit", 8, 1, 1)],
    "customer_overview": [
        ("1", OLD_MAIL, 1, 120, 2, 80, make_datetime(2, 10), False),
        ("2", OLD_MAIL, 0, 0, 0, 0, None, True),
        ("3", OLD_MAIL, 1, 80, 1, 8, make_datetime(2, 3), True),
    ],
    "customer_cohort_activity": [
        (JAN, JAN, 1, 2, 0.5),
        (JAN, FEB, 1, 2, 0.5),
        (FEB, FEB, 1, 1, 1.0),
    ],
    "dq_orphan_keys": [
        ("account_without_customer", "3", "9", make_datetime(2, 1)),
        ("transaction_without_account", "4", "7", make_datetime(2, 20)),
    ],
    "dq_domain_values": [
        ("raw_account", "account_type", "Savings", 1, 1, 1),
        ("raw_account", "currency", "EUR", 1, 1, 1),
        ("raw_transactions", "run_type", "fee", 1, 1, 1),
        ("raw_transactions", "status", "PENDING", 1, 1, 0),
    ],
    "dq_transaction_quarantine": [
        (4, 7, "withdrawal", 4, None, "COMPLETED", "unknown_account"),
        (
            5,
            3,
            "fee",
            None,
            1,
            "COMPLETED",
            "missing_value,unknown_type,unexpected_target",
        ),
    ],
    "dq_duplicate_keys": [("duplicate_account_id", "2", 2)],
    "account_net_movement": [(1, 50, 30, 20, 2), (2, 38, 0, 38, 2), (7, 0, 4, -4, 1)],
    "account_running_balance": [
        (1, 1, 1, "source", make_datetime(1, 11), 50, 50),
        (1, 2, 2, "source", make_datetime(2, 10), -30, 20),
        (2, 1, 3, "source", make_datetime(2, 3), 8, 8),
        (2, 2, 2, "target", make_datetime(2, 10), 30, 38),
        (7, 1, 4, "source", make_datetime(2, 20), -4, -4),
    ],
    "balance_reconciliation": [
        (1, 100, 120, 20, 0, "match"),
        (2, 50, 80, 38, -8, "mismatch"),
        (3, -5, -5, 0, 0, "match"),
    ],
    "account_monthly_statement": [
        (1, JAN, None, 50, 0, 1, 150),
        (1, FEB, 150, 0, 30, 1, 120),
        (2, JAN, None, 0, 0, 0, 50),
        (2, FEB, 50, 38, 0, 2, 80),
        (3, FEB, None, 0, 0, 0, -5),
    ],
    "customers_history_from_log": [
        ("1", 1, "Ada", "Quill", OLD_MAIL, make_datetime(1, 1), make_datetime(2, 10)),
        ("1", 2, "Ada", "Quill", NEW_MAIL, make_datetime(2, 10), make_datetime(2, 11)),
        ("1", 3, "Ada", "Quill", OLD_MAIL, make_datetime(2, 11), None),
        ("2", 1, "Ada", "Quill", OLD_MAIL, make_datetime(1, 1), None),
        ("3", 1, "Bo", None, OLD_MAIL, make_datetime(2, 5), None),
    ],
    "transaction_owner_as_of": [
        (1, 1, 50, make_datetime(1, 11), 1, "current", 1, False),
        (2, 1, 30, make_datetime(2, 10), 1, "current", 1, False),
        (3, 2, 8, make_datetime(2, 3), 2, "savings", 3, True),
        (4, 7, 4, make_datetime(2, 20), None, None, None, False),
        (5, 3, None, make_datetime(4, 6), 9, "Savings", 9, False),
    ],
    "money_flow_restatement": [
        (JAN, "deposit", 2, 1, 57, 50, -7),
        (FEB, "deposit", 1, 1, 8, 8, 0),
        (FEB, "transfer", 1, 1, 30, 30, 0),
        (FEB, "withdrawal", 0, 1, 0, 4, 4),
        (APR, "fee", 1, 1, 0, 0, 0),
    ],
}

# Maps each query name to (row filter, columns to drop, expected rows).
EXPECTED_PARTIAL_RESULTS = {
    "slicer_totals": (
        "all_months AND all_transaction_types",
        ["all_months", "all_transaction_types", "month", "transaction_type"],
        [
            (False, "current", 80, 2, 1),
            (False, "savings", 8, 1, 1),
            (False, "Savings", None, 1, 1),
            (False, None, 4, 1, 0),
            (True, None, 92, 5, 3),
        ],
    ),
    "dq_constraint_report": (
        "raw_violations > 0",
        [],
        [
            ("raw_customers", "last_name", "not_null", 5, 1, 3, 1),
            ("raw_account", "balance", "not_negative", 6, 1, 3, 1),
            ("raw_transactions", "amount", "not_null", 7, 1, 5, 1),
        ],
    ),
    "daily_balances_held": (
        "day = '2025-01-10' OR day >= '2025-02-15'",
        [],
        [
            (date(2025, 1, 10), "current", "USD", 1, 100),
            (date(2025, 1, 10), "savings", "USD", 1, 50),
            (date(2025, 2, 15), "current", "USD", 1, 120),
            (date(2025, 2, 15), "savings", "USD", 1, 80),
            (date(2025, 2, 15), "Savings", "EUR", 1, -5),
        ],
    ),
    "tracked_column_audit": (
        "true",
        ["landed_at", "file_row"],
        [
            ("raw_customers", "1", "email", OLD_MAIL, NEW_MAIL, make_datetime(2, 10)),
            ("raw_customers", "1", "email", NEW_MAIL, OLD_MAIL, make_datetime(2, 11)),
            ("raw_account", "2", "customer_id", "2", "3", make_datetime(2, 15)),
        ],
    ),
    "account_state_as_of": (
        "true",
        ["ts_ms"],
        [
            (1, 1, "current", "USD", 120, True, 120, False),
            (2, 3, "savings", "USD", 80, True, 50, True),
            (3, 9, "Savings", "EUR", -5, True, -5, False),
        ],
    ),
    "account_snapshot_daily_backfill": (
        "true",
        ["ts_ms"],
        [
            ("1", make_datetime(1, 2), None, "1", "current", 100, "USD"),
            ("2", make_datetime(1, 2), make_datetime(5, 12), "2", "savings", 50, "USD"),
            ("2", make_datetime(5, 12), None, "3", "savings", 80, "USD"),
            ("3", make_datetime(2, 2), None, "9", "Savings", -5, "EUR"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(spark, bank, name):
    assert_same_rows(
        rows_of(discover_queries()[name](spark, bank)), EXPECTED_FULL_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_partial_result_matches_expected(spark, bank, name):
    row_filter, columns_to_drop, expected = EXPECTED_PARTIAL_RESULTS[name]
    assert_same_rows(
        rows_of(
            discover_queries()[name](spark, bank)
            .where(row_filter)
            .drop(*columns_to_drop)
        ),
        expected,
    )
