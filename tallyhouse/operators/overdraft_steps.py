"""Sequential part of the no-overdraft replay, which runs inside Spark tasks. Amounts are in cents.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_SUM_TYPE = pa.decimal128(38, 0)
OUTCOME_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "segment": pa.int32(),
        "opening": pa.int64(),
        "legs_applied": pa.int64(),
        "legs_refused": pa.int64(),
        "refused": _SUM_TYPE,
        "net": _SUM_TYPE,
        "holds_from": _SUM_TYPE,
        "holds_below": _SUM_TYPE,
    }
)


class SegmentReplay:
    """Replay state for one segment, starting from the balance `entry`.

    Any entry balance in [holds_from, holds_below) would apply and refuse the same legs.
    """

    def __init__(self, account_id: int, segment: int, opening: int, entry: int):
        self.account_id = account_id
        self.segment = segment
        self.opening = opening
        self.entry = entry
        self.legs_applied = self.legs_refused = self.refused = self.net = 0
        self.holds_from = self.holds_below = None

    def apply(self, amounts: Iterable[int]) -> None:
        for cents in amounts:
            if cents < 0:
                required_balance = -(self.net + cents)
                if self.entry < required_balance:
                    self.legs_refused += 1
                    self.refused -= cents
                    if self.holds_below is None or required_balance < self.holds_below:
                        self.holds_below = required_balance
                    continue
                if self.holds_from is None or required_balance > self.holds_from:
                    self.holds_from = required_balance
            self.legs_applied += 1
            self.net += cents


def replay_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay sorted (account_id, segment, opening, entry, cents) rows, producing one outcome per segment."""
    replays: list[SegmentReplay] = []
    for batch in batches:
        for (account_id, segment, opening, entry), amounts in _iter_segment_chunks(
            batch
        ):
            if not replays or (replays[-1].account_id, replays[-1].segment) != (
                account_id,
                segment,
            ):
                replays.append(SegmentReplay(account_id, segment, opening, int(entry)))
            replays[-1].apply(amounts)
        # The last segment may continue in the next batch.
        yield _to_outcome_batch(replays[:-1])
        replays = replays[-1:]
    yield _to_outcome_batch(replays)


def _iter_segment_chunks(batch: pa.RecordBatch) -> Iterator[tuple[tuple, list[int]]]:
    """Iterate over the batch's segments as ((account_id, segment, opening, entry), amounts) pairs."""
    account_ids, segment_ids, cents = (
        batch[name].to_numpy() for name in ("account_id", "segment", "cents")
    )
    is_segment_start = np.ones(len(batch), dtype=bool)
    is_segment_start[1:] = (account_ids[1:] != account_ids[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    headers = zip(
        *batch.drop_columns("cents").filter(is_segment_start).to_pydict().values()
    )
    bounds = pairwise([*np.flatnonzero(is_segment_start), len(batch)])
    return zip(headers, (cents[start:end].tolist() for start, end in bounds))


def _to_outcome_batch(replays: list[SegmentReplay]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [vars(replay) for replay in replays], OUTCOME_SCHEMA
    )
