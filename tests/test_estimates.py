"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.bank import TRANSACTIONS
from tallyhouse.monitoring import estimates, queries
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log
from tests.comparing import query_reference_rows, rows_of
from tests.made_up import make_change, write_data_folder


@pytest.fixture(params=["awkward_data", "large_sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_accounts_by_day(data_dir: str) -> dict[date, list[int]]:
    accounts_by_day = defaultdict(list)
    for day, account in query_reference_rows(
        "stg_transactions", data_dir, "event_time::DATE, account_id", "account_id <> ''"
    ):
        accounts_by_day[day].append(account)
    return dict(accounts_by_day)


def approx_distinct_accounts(
    accounts_by_day: dict[date, list[int]], end_date: date, window_days: int
):
    accounts = set().union(
        *(
            accounts_by_day.get(end_date - timedelta(days=lag), ())
            for lag in range(window_days)
        )
    )
    return pytest.approx(len(accounts), rel=0.05, abs=2)


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    accounts_by_day = get_accounts_by_day(data_dir)
    assert rows_of(queries.approx_active_accounts(spark, data_dir)) == [
        (
            day,
            len(accounts),
            *(
                approx_distinct_accounts(accounts_by_day, day, window)
                for window in (1, 7, 30)
            ),
        )
        for day, accounts in accounts_by_day.items()
    ]


def test_daily_sketches_merge_over_arbitrary_date_range(spark, sample):
    sketches = estimates.daily_account_sketches(
        get_current_rows(read_log(spark, sample, TRANSACTIONS), TRANSACTIONS)
    )
    estimate = estimates.estimate_active_between(
        sketches, date(2025, 2, 1), date(2025, 3, 12)
    )
    assert rows_of(estimate) == [
        (approx_distinct_accounts(get_accounts_by_day(sample), date(2025, 3, 12), 40),)
    ]


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    columns = "date_trunc('month', event_time)::DATE, transaction_type, amount"
    for month, transaction_type, amount in query_reference_rows(
        "stg_transactions", data_dir, columns, "amount IS NOT NULL"
    ):
        groups[month, transaction_type].append(amount)

    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_amount_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, amounts in groups.items():
        count, min_amount, *quantiles, max_amount = actual[group]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, quantile) + 1, bisect_right(amounts, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark, tmp_path):
    amount = "9007199254740993.01"
    data_dir = write_data_folder(
        tmp_path, transactions=[make_change(TRANSACTIONS, 1, amount=amount)]
    )
    assert rows_of(queries.approx_amount_quantiles(spark, data_dir), "p50", "p99") == [
        (Decimal(amount),) * 2
    ]


def test_busiest_accounts_include_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    counts = Counter(
        pq.read_table(f"{data_dir}/raw_account.parquet")["account_id"].to_pylist()
    )
    tolerance = counts.total() / 1000
    actual = rows_of(queries.approx_busiest_accounts(spark, data_dir))
    assert {account for account, count in counts.items() if count > 2 * tolerance} <= {
        account for account, *_ in actual
    }
    for account, estimate, total in actual:
        assert counts[account] >= tolerance
        assert (estimate, total) == (
            pytest.approx(counts[account], abs=tolerance),
            counts.total(),
        )


def test_heavy_hitters_detects_key_just_above_threshold(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "IF(id % 499 = 0, -1, id) AS key"
    )
    assert rows_of(estimates.heavy_hitters(df, "key", 0.002)) == [
        (-1, pytest.approx(802, abs=200), 400_000)
    ]
