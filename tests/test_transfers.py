"""Test iterative queries on transfers and ledger legs against single-process reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyhouse.bank import TRANSACTIONS
from tallyhouse.ledger.queries import funds_check_replay
from tallyhouse.monitoring import queries
from tallyhouse.operators.graph import page_rank
from tests import by_hand
from tests.comparing import assert_same_rows, query_reference_rows, rows_of
from tests.made_up import at, make_change, write_data_folder

IS_TRANSFER = (
    "run_type = 'transfer' AND amount > 0 AND account_id <> related_account_id"
)


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write a transfer graph with a long chain, a hub, a cycle, a longer but earlier path, and invalid transfers."""
    chain = [
        (account, account + 1, "5.00", 200 - account) for account in range(100, 160)
    ]
    hub = [(1, account, "20.00", account) for account in range(2, 40)] + [
        (7, 1, "1000.01", 20)
    ]
    cycle = [
        (-3, -2, "1000.00", 1),
        (-2, -1, "3000.00", 2),
        (-1, -3, "0.01", 2),
        (-1, -2, "0.01", 3),
    ]
    alt_paths = [
        (50, 51, "2000.00", 1),
        (51, 52, "1.00", 2),
        (50, 52, "2000.00", 9),
        (52, 53, "1.00", 5),
    ]
    invalid_edges = [
        (60, 60, "5000.00", 1),
        (61, None, "5000.00", 1),
        (None, 62, "5000.00", 1),
        (1, 100, "0.00", 1),
    ]
    rows = [
        make_change(
            TRANSACTIONS, txn_id, at(hours=hour), run_type="transfer", amount=amount
        )
        | {"account_id": source, "related_account_id": target}
        for txn_id, (source, target, amount, hour) in enumerate(
            chain + hub + cycle + alt_paths + invalid_edges
        )
    ]
    undated = rows[-5] | {
        "transaction_id": 900,
        "related_account_id": 54,
        "created_at": None,
    }
    updated = make_change(TRANSACTIONS, 30, at(days=30), op="u")
    return write_data_folder(
        tmp_path_factory.mktemp("network"),
        transactions=[*rows, *rows[::3], undated, updated],
    )


@pytest.fixture(params=["network", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_transfers(
    data_dir: str,
    columns: str = "account_id, related_account_id, amount",
    where: str = "true",
):
    return query_reference_rows(
        "latest_transactions", data_dir, columns, f"{IS_TRANSFER} AND {where}"
    )


def test_transfer_groups_match_connected_components(spark, data_dir):
    edges = get_transfers(data_dir)
    group_by_account = by_hand.components(edge[:2] for edge in edges)
    sizes = Counter(group_by_account.values())
    volumes = Counter()
    for source, _, amount in edges:
        volumes[group_by_account[source]] += amount
    expected = [
        (account, group, sizes[group], volumes[group])
        for account, group in group_by_account.items()
    ]
    assert_same_rows(queries.transfer_groups(spark, data_dir), expected)


def test_account_scores_match_weighted_page_rank(spark, network):
    edges = get_transfers(network)
    ranked = queries.transfer_account_rank(spark, network).collect()
    assert {row.account_id: row.score for row in ranked} == pytest.approx(
        by_hand.page_rank(edges, 20), rel=1e-10
    )
    for row in ranked:
        assert row.received == sum(
            amount for _, target, amount in edges if target == row.account_id
        )


def test_salting_skewed_source_key_preserves_scores(spark, configure, network):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        }
    )
    edges = get_transfers(network)
    edges_df = spark.createDataFrame(
        edges, "src bigint, dst bigint, weight decimal(18,2)"
    )
    rank_df = page_rank(edges_df, 3, edges_per_salt=5)
    assert {row.vertex: row.score for row in rank_df.collect()} == pytest.approx(
        by_hand.page_rank(edges, 3), rel=1e-10
    )


def test_large_transfers_are_traced_chronologically(spark, data_dir):
    edges = get_transfers(
        data_dir,
        "account_id, related_account_id, amount, created_at",
        "created_at IS NOT NULL",
    )
    expected = [
        (account, *best)
        for account, best in by_hand.find_transfer_chains(edges, Decimal(1000)).items()
    ]
    assert max(hops for _, hops, _ in expected) >= 3
    assert_same_rows(queries.large_transfer_trace(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_funds_check_replays_from_opening_balance(spark, awkward_data):
    legs_by_account = defaultdict(list)
    sort_columns = (
        "epoch_ms(event_time), transaction_id, side, account_id, signed_amount"
    )
    for ts_ms, _, _, account, amount in query_reference_rows(
        "ledger_legs", awkward_data, sort_columns
    ):
        legs_by_account[account].append((ts_ms, amount))
    expected = []
    for account, balance, opened_ms in query_reference_rows(
        "account_openings", awkward_data
    ):
        amounts = [
            amount for ts_ms, amount in legs_by_account[account] if ts_ms > opened_ms
        ]
        expected.append((account, balance or 0, *by_hand.replay(balance or 0, amounts)))
    assert rows_of(funds_check_replay(spark, awkward_data)) == expected
