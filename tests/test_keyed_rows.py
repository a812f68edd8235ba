"""Tests for deduplication by key, lookup joins and upserts."""

from __future__ import annotations

import pytest

from tallyhouse.bank import ACCOUNT
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.operators.latest import (
    compare_with_stored,
    earliest_by_key,
    latest_by_key,
)
from tallyhouse.operators.upsert import diff_rows, upsert
from tests.comparing import rows_of
from tests.made_up import at, make_change, make_df

KEY_VALUE_COLUMNS = {"id": "bigint", "value": "string"}


def test_versions_are_ordered_by_capture_time_landing_time_and_file_row(spark):
    def make_version(label, capture_day, landing_day, file_row):
        return make_change(
            ACCOUNT,
            1,
            at(days=capture_day),
            landed_at=at(days=landing_day),
            file_row=file_row,
            currency=label,
        )

    rows = [
        make_version("late", 1, 9, 9),
        make_version("first file", 2, 3, 9),
        make_version("top", 2, 4, 0),
        make_version(None, 2, 4, 1),
    ]
    log_df = make_df(spark, ACCOUNT.raw_columns, rows + rows)
    assert rows_of(latest_by_key(log_df, "account_id"), "currency") == [(None,)]
    assert rows_of(earliest_by_key(log_df, "account_id"), "currency") == [("late",)]


@pytest.mark.parametrize(
    ("earliest", "winners"), [(False, [9, None, None, 1]), (True, [None, 1, None, 1])]
)
def test_stored_row_is_replaced_only_by_higher_ranked_row(spark, earliest, winners):
    columns = {"id": "bigint", "ts_ms": "bigint"}
    stored_df = make_df(spark, columns, [(1, 5), (2, 5), (3, 5)])
    incoming_df = make_df(spark, columns, [(1, 7), (1, 9), (2, 1), (3, 5), (4, 1)])
    assert rows_of(
        compare_with_stored(stored_df, incoming_df, "id", earliest), "id", "new.ts_ms"
    ) == list(enumerate(winners, 1))


def test_lookup_join_does_not_drop_or_duplicate_rows(spark):
    fact_df = make_df(spark, {"id": "bigint"}, [(1,), (1,), (2,), (None,)])
    dim_df = make_df(spark, KEY_VALUE_COLUMNS, [(1, "one"), (None, "nobody")])
    assert rows_of(lookup_join(fact_df, dim_df, "id")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    assert rows_of(join_null_safe(fact_df, dim_df, ["id"], "inner")) == [
        (None, "nobody"),
        (1, "one"),
        (1, "one"),
    ]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_df(spark, {"id": "string"}, [("1",)]),
            make_df(spark, KEY_VALUE_COLUMNS, [(1, "one")]),
            "id",
        )


def test_upsert_overwrites_matched_rows_and_preserves_unmatched(spark):
    columns = {**KEY_VALUE_COLUMNS, "since": "int"}
    old = make_df(spark, columns, [(1, "kept", 1), (2, "replaced", 1)])
    new = make_df(spark, columns, [(2, None, 2), (3, "added", 2)])
    assert rows_of(upsert(old, new, ["id"], insert_only=["since"])) == [
        (1, "kept", 1),
        (2, None, 1),
        (3, "added", 2),
    ]


def test_diff_rows_excludes_unchanged_rows(spark):
    old = make_df(spark, KEY_VALUE_COLUMNS, [(None, None), (1, "gone"), (2, "before")])
    new = make_df(spark, KEY_VALUE_COLUMNS, [(None, None), (2, None), (3, "added")])
    assert rows_of(diff_rows(old, new, ["id"], "gone")) == [
        (1, "gone", True),
        (2, None, False),
        (3, "added", False),
    ]
