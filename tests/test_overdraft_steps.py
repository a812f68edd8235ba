"""Tests that a segment replay reports the exact range of entry balances for which it is valid."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.overdraft_steps import SegmentReplay
from tests import by_hand

CENTS = st.integers(-20, 20)


def get_cumulative_decline_counts(entry_balance: int, amounts: list[int]) -> list[int]:
    return [
        by_hand.replay(entry_balance, amounts[: end + 1])[1]
        for end in range(len(amounts))
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(guess=CENTS, entry=CENTS, amounts=st.lists(CENTS, max_size=8))
def test_entry_balance_is_in_valid_range_iff_same_legs_are_declined(
    guess, entry, amounts
):
    replay = SegmentReplay(account_id=1, segment=0, opening=0, entry=guess)
    replay.apply(amounts)
    too_low = replay.holds_from is not None and entry < replay.holds_from
    too_high = replay.holds_below is not None and entry >= replay.holds_below
    assert (too_low or too_high) == (
        get_cumulative_decline_counts(entry, amounts)
        != get_cumulative_decline_counts(guess, amounts)
    )
