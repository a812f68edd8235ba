"""Test that ordered operators split hot keys across tasks and still match a sequential implementation."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.overdraft import replay_without_overdraft
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.operators.temporal import as_of_join, sessions, with_trailing_sums
from tests import by_hand
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import at, make_df, naive

pytestmark = pytest.mark.usefixtures("as_if_large")

STEP_COLUMNS = {"key": "bigint", "step": "bigint", "value": "bigint"}


def generate_skewed_keys(size: int) -> list[int | None]:
    """Generate skewed keys where 1 and null each account for about a third of the rows."""
    rng = random.Random(size)
    return [rng.choice([1, None, rng.randint(2, 40)]) for _ in range(size)]


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    rng = random.Random(1)
    sparse_values = [None] * 60 + [-5, 0, 7, 30]
    return [
        (key, step, rng.choice(sparse_values))
        for step, key in enumerate(generate_skewed_keys(600))
    ]


def test_hot_keys_are_split_into_balanced_slices(spark, steps):
    regular_df, hot_df = split_hot_keys(make_df(spark, STEP_COLUMNS, steps), ["key"])
    assert rows_of(hot_df.select("key").distinct()) == [(None,), (1,)]
    assert_same_rows(regular_df.union(hot_df), steps)
    sizes = dict(
        rows_of(
            ordered.with_slice_id(hot_df, ["key"], ["step"])
            .groupBy(ordered.SLICE_COLUMN)
            .count()
        )
    )
    assert len(sizes) == 8
    assert max(sizes.values()) < 2 * min(sizes.values())


def test_scans_propagate_state_across_slices(spark, steps):
    window = ordered.KeyedWindow.of(
        make_df(spark, STEP_COLUMNS, steps + steps[:200]), ["key"], ["step"]
    )
    scanned = window.without_copies().scan(
        number=ordered.running_count(),
        so_far=ordered.running_sum("step"),
        in_all=ordered.partition_sum("step"),
        highest=ordered.running_max("value"),
        known=ordered.forward_fill("value"),
        in_the_end=ordered.partition_last_non_null("value"),
        before=ordered.lag_value("step"),
        after=ordered.lead_value("step"),
    )
    expected = []
    for key, step, value in steps:
        key_steps = [row_step for row_key, row_step, _ in steps if row_key == key]
        non_null = {
            row_step: val
            for row_key, row_step, val in steps
            if row_key == key and val is not None
        }
        seen = [val for row_step, val in non_null.items() if row_step <= step]
        index = key_steps.index(step)
        sums = (index + 1, sum(key_steps[: index + 1]), sum(key_steps))
        values = (
            max(seen, default=None),
            [None, *seen][-1],
            [None, *non_null.values()][-1],
        )
        expected.append(
            (
                key,
                step,
                value,
                *sums,
                *values,
                [None, *key_steps][index],
                [*key_steps, None][index + 1],
            )
        )
    assert_same_rows(scanned.rows(), expected)


def test_slices_are_deterministic_after_shuffle_output_loss(spark, steps):
    window = ordered.KeyedWindow.of(
        make_df(spark, STEP_COLUMNS, steps), ["key"], ["step"]
    )
    numbered_df = window.scan(number=ordered.running_count()).rows()
    baseline = numbered_df.collect()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
        jvm_context.env().executorId()
    )
    assert_same_rows(numbered_df.collect(), baseline)


def test_as_of_join_finds_latest_state_at_or_before_each_event(spark):
    rng = random.Random(2)
    events = [
        (key, number, rng.randint(0, 50))
        for number, key in enumerate(generate_skewed_keys(300))
    ]
    states = [
        (key, rng.randint(5, 45), tie_break, rng.choice(["a"] * 4 + ["b", None]))
        for tie_break, key in enumerate(generate_skewed_keys(200))
    ]
    joined_df = as_of_join(
        make_df(spark, {"key": "bigint", "number": "bigint", "time": "bigint"}, events),
        make_df(
            spark,
            {"key": "bigint", "time": "bigint", "tie_break": "int", "owner": "string"},
            states + states,
        ),
        "key",
        ["time", "tie_break"],
        "number",
    )

    def get_state_as_of(key, cutoff):
        candidates = [
            state
            for state in states
            if key is not None and state[0] == key and state[1] <= cutoff
        ]
        return (True, max(candidates)[-1]) if candidates else (False, None)

    exprs = (
        "number",
        "state_then IS NOT NULL",
        "state_then.owner",
        "state_now IS NOT NULL",
        "state_now.owner AS now",
    )
    expected = [
        (number, *get_state_as_of(key, time), *get_state_as_of(key, 99))
        for key, number, time in events
    ]
    assert rows_of(joined_df, *exprs) == expected


def test_trailing_sums_include_window_start_and_exclude_current_timestamp(spark):
    rng = random.Random(3)
    rows = [
        (key or 0, number, at(hours=rng.randint(0, 30)))
        for number, key in enumerate(generate_skewed_keys(300))
    ]
    lookback = timedelta(hours=5)
    events_df = make_df(
        spark, {"key": "bigint", "number": "bigint", "time": "timestamp"}, rows
    )
    result_df = with_trailing_sums(
        events_df, "key", "time", "number", lookback, {"total": F.col("number")}
    )
    assert rows_of(result_df, "number", "total") == [
        (
            number,
            sum(
                val
                for row_key, val, row_time in rows
                if row_key == key and time - lookback <= row_time < time
            ),
        )
        for key, number, time in rows
    ]


def test_gap_equal_to_timeout_extends_session(spark):
    existing_session = (at(minutes=29), at(minutes=200))
    event_times = [
        at(minutes=29),
        at(minutes=100),
        at(minutes=230),
        at(minutes=260, microseconds=1),
    ]
    columns = {
        "key": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "count": "bigint",
    }
    intervals_df = make_df(
        spark,
        columns,
        [(1, *existing_session, 10), *((1, time, time, 1) for time in event_times)],
    )
    session_start, _, session_end, next_start = map(naive, event_times)
    result_df = sessions(intervals_df, "key", timedelta(minutes=30), sums=["count"])
    assert rows_of(result_df) == [
        (1, session_start, session_end, 13),
        (1, next_start, next_start, 1),
    ]


@pytest.mark.parametrize("drift", [-400, 900], ids=["mostly empty", "mostly funded"])
def test_overdraft_replay_matches_sequential_reference(spark, configure, drift):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(drift)
    opening_balances = {
        account: Decimal(rng.choice(["0.00", "-3.00", "25.00"]))
        for account in range(45)
    }
    legs = [
        (
            key or 0,
            step,
            opening_balances[key or 0],
            Decimal(rng.choice([0, drift + rng.randint(-3000, 3000)])) / 100,
        )
        for step, key in enumerate(generate_skewed_keys(500))
    ]
    dtype = "decimal(18,2)"
    leg_columns = {
        "account_id": "bigint",
        "step": "bigint",
        "opening_balance": dtype,
        "signed_amount": dtype,
    }
    result_df = replay_without_overdraft(
        make_df(
            spark,
            {"account_id": "bigint", "opening_balance": dtype},
            opening_balances.items(),
        ),
        make_df(spark, leg_columns, reversed(legs)),
        ["step"],
    )
    assert rows_of(result_df) == [
        (
            account,
            opening_balance,
            *by_hand.replay(
                opening_balance, [leg[-1] for leg in legs if leg[0] == account]
            ),
        )
        for account, opening_balance in opening_balances.items()
    ]
