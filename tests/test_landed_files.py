"""Tests for reading landed files with schema drift. The corrupt files are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.bank import ACCOUNT, TABLES
from tallyhouse.functions.instants import EPOCH
from tallyhouse.plans.queries import (
    FIRST_LOAD_AT,
    landed_file_retirement,
    load_landed_files,
    load_new_files_only,
    skipped_file_salvage,
)
from tallyhouse.sources import queries
from tallyhouse.sources.landed_files import LOADED_ROW_COLUMNS
from tests import by_hand
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import (
    START,
    make_account_file,
    at,
    write_data_folder,
    make_df,
    landed,
    naive,
    make_parquet_bytes,
)

FILES_BY_OUTCOME = {
    "loaded": {
        "account/plain.parquet": make_account_file(),
        "account/deep/er/copy.parquet": make_account_file(),
        "account/_hidden name ü%20.parquet": make_account_file(),
        "account/../../outside.parquet": make_account_file(),
        "account/floats.parquet": make_account_file(
            account_id=[1.0, 1e15], customer_id=[3.0, None], balance=[1.005, 1e7]
        ),
        "account/texts.parquet": make_account_file(
            account_id=["1", "2"], balance=["-0.125", "7"], ts_ms=["5", "6"]
        ),
        "account/categories.parquet": make_account_file(
            currency=pa.array(["USD", None]).dictionary_encode()
        ),
        "account/case.parquet": make_account_file(
            op=None, OP=["c", "u"], extra=[[1], [2]], amount=["n/a", "n/a"]
        ),
        "account/nulls.parquet": make_account_file(
            balance=[None, None], created_at=pa.array([None, None], pa.bool_())
        ),
        "account/times.parquet": make_account_file(
            created_at=["2025-01-01T02:00:00+02:00", None], event_time=[START] * 2
        ),
        "account/zoneless.parquet": make_account_file(
            event_time=pa.array([naive(START)] * 2, pa.timestamp("ns"))
        ),
        "account/no_rows.parquet": make_parquet_bytes(
            account_id=pa.array([], pa.int64())
        ),
        "customers/floats.parquet": make_parquet_bytes(
            customer_id=[18.0], email=["ü "], op=["c"], ts_ms=[1]
        ),
    },
    "bad_values": {
        "account/fraction.parquet": make_account_file(account_id=[1.0, 2.5]),
        "account/null_id.parquet": make_account_file(account_id=[1, None]),
        "account/huge_id.parquet": make_account_file(account_id=[1.0, 1e19]),
        "account/no_op.parquet": make_account_file(op=None),
        "account/overflow.parquet": make_account_file(balance=[1.5, 99999999.995]),
        "account/infinite.parquet": make_account_file(balance=[1.5, float("inf")]),
        "account/words.parquet": make_account_file(created_at=[None, "unknown"]),
        "account/lists.parquet": make_account_file(balance=[None, [1.5]]),
    },
    "unreadable": {
        "account/cut.parquet": make_account_file()[:-9],
        "account/empty.parquet": b"",
        "account/text.parquet": b"account_id,op\n1,c\n",
    },
    "other_suffix": {
        "account/upper.PARQUET": make_account_file(),
        "account/plain.parquet.tmp": make_account_file(),
    },
    "other_folder": {
        "Account/upper.parquet": make_account_file(),
        "account.parquet": make_account_file(),
        "account": b"?",
    },
}


@pytest.fixture(scope="module")
def odd_files(tmp_path_factory) -> str:
    contents = [file for group in FILES_BY_OUTCOME.values() for file in group.items()]
    files = [
        landed(*file, FIRST_LOAD_AT - timedelta(microseconds=n % 2))
        for n, file in enumerate(contents)
    ]
    return write_data_folder(tmp_path_factory.mktemp("files"), files=files)


@pytest.fixture(params=["odd_files", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_landed_files(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()


def test_ledger_records_outcome_for_each_file(spark, odd_files):
    expected = [
        (path, path.rpartition("/")[2], len(content), outcome)
        for outcome, group in FILES_BY_OUTCOME.items()
        for path, content in group.items()
    ]
    ledger = queries.landed_file_ledger(spark, odd_files)
    assert_same_rows(
        ledger.select("object_path", "file_name", "size_bytes", "outcome"), expected
    )


def test_load_matches_sequential_reference(spark, data_dir):
    _, rows = by_hand.load(read_landed_files(data_dir))
    expected = [
        row | {"customer_id": str(row["customer_id"])} if "customer_id" in row else row
        for row in rows
    ]
    assert_same_rows(
        load_landed_files(spark, data_dir), make_df(spark, LOADED_ROW_COLUMNS, expected)
    )


def test_load_counters_aggregate_files_per_table(spark, data_dir):
    objects = read_landed_files(data_dir)
    outcomes, rows = by_hand.load(objects)
    expected = {}
    for table in TABLES:
        table_files = [
            (outcomes[obj["object_path"]], obj)
            for obj in objects
            if by_hand.get_source_table(obj) is table
        ]
        staged_sizes = [
            len(obj["content"])
            for outcome, obj in table_files
            if outcome != "other_suffix"
        ]
        num_loaded = sum(outcome == "loaded" for outcome, _ in table_files)
        file_stats = (
            len(table_files),
            len(table_files) - len(staged_sizes),
            len(staged_sizes),
            sum(staged_sizes),
            len(staged_sizes) - num_loaded,
            num_loaded,
        )
        expected[table.name] = (
            *file_stats,
            sum(row["table_name"] == table.name for row in rows),
        )
    expected["total"] = tuple(map(sum, zip(*expected.values())))
    assert_same_rows(
        queries.load_counters(spark, data_dir),
        [(name, *counts) for name, counts in expected.items()],
    )


def test_incremental_loads_ingest_each_file_once(spark, data_dir):
    objects = read_landed_files(data_dir)
    listings = [
        [],
        [obj for obj in objects if obj["landed_at"] < FIRST_LOAD_AT],
        objects,
        objects,
    ]
    expected = []
    for table in TABLES:
        loads = [
            by_hand.load(
                [obj for obj in listing if by_hand.get_source_table(obj) is table]
            )
            for listing in listings
        ]
        files = [Counter(outcomes.values())["loaded"] for outcomes, _ in loads]
        rows = [len(loaded) for _, loaded in loads]
        for n in (1, 2, 3):
            expected.append(
                (
                    n,
                    table.name,
                    files[n] - files[n - 1],
                    rows[n] - rows[n - 1],
                    files[n - 1],
                    rows[n],
                )
            )
    assert_same_rows(load_new_files_only(spark, data_dir), expected)


def test_retiring_files_between_loads_preserves_all_rows(spark, data_dir):
    objects = read_landed_files(data_dir)
    outcomes, rows = by_hand.load(objects)
    counts = Counter(row["object_path"] for row in rows)
    expected = []
    for obj in objects:
        outcome = outcomes[obj["object_path"]]
        status = (
            "pending"
            if obj["landed_at"] >= FIRST_LOAD_AT
            else "retired" if outcome == "loaded" else "failed"
        )
        decision = "not_candidate" if outcome.startswith("other") else status
        is_retained = decision != "retired"
        expected.append(
            (
                obj["object_path"],
                len(obj["content"]),
                decision,
                is_retained,
                counts[obj["object_path"]],
            )
        )
    assert_same_rows(landed_file_retirement(spark, data_dir), expected)


def test_salvage_validates_each_row_independently(spark, data_dir):
    objects = read_landed_files(data_dir)
    expected = []
    outcomes, _ = by_hand.load(objects)
    for obj in objects:
        path = obj["object_path"]
        if outcomes[path] == "unreadable":
            expected.append((path, None, "unreadable", None, None))
        elif outcomes[path] == "bad_values":
            table = pq.read_table(pa.BufferReader(obj["content"]))
            for position in range(table.num_rows):
                single_row_file = make_parquet_bytes(
                    **dict(zip(table.column_names, table.slice(position, 1).columns))
                )
                _, rows = by_hand.load([landed(path, single_row_file)])
                recovered = [
                    (
                        "recovered",
                        row["ts_ms"],
                        row.get(by_hand.get_source_table(obj).money),
                    )
                    for row in rows
                ]
                expected.append(
                    (
                        path,
                        position,
                        *(recovered[0] if recovered else ("rejected", None, None)),
                    )
                )
    salvaged_df = skipped_file_salvage(spark, data_dir).select(
        "object_path", "file_row", "outcome", "ts_ms", "money"
    )
    assert_same_rows(salvaged_df, expected)


def test_preview_returns_first_rows_of_matching_valid_files(spark, sample):
    pattern = r"customers/.*customers_[0-9_]+\.parquet"
    _, rows = by_hand.load(
        [
            obj
            for obj in read_landed_files(sample)
            if re.fullmatch(pattern, obj["object_path"])
        ]
    )
    expected = sorted(
        (row["object_path"], row["file_row"], str(row["customer_id"]), row.get("email"))
        for row in rows
    )
    preview = queries.landed_file_preview(spark, sample)
    assert (
        rows_of(preview, "object_path", "file_row", "customer_id", "email")
        == expected[:5]
    )


def test_preview_matches_full_paths_and_skips_invalid_files(spark, odd_files):
    preview = queries.landed_file_preview(
        spark, odd_files, r"account/(cut|fraction|plain)\.parquet|copy", ACCOUNT
    )
    assert rows_of(preview, "object_path", "account_id") == [
        ("account/plain.parquet", 1),
        ("account/plain.parquet", 2),
    ]


@pytest.mark.parametrize("data_dir", ["odd_files", "small_sample"], indirect=True)
def test_compaction_preserves_rows_and_overwrites_on_rerun(spark, data_dir, folder):
    keys = {table.name: table.key for table in TABLES}
    partitions = defaultdict(list)
    for row in by_hand.load(read_landed_files(data_dir))[1]:
        day = (EPOCH + timedelta(milliseconds=row["ts_ms"])).date()
        partitions[row["table_name"], day].append(
            (row[keys[row["table_name"]]], row["object_path"], row["ts_ms"])
        )
    expected = []
    for day, rows in partitions.items():
        ids, paths, times = zip(*rows)
        expected.append(
            (
                *day,
                len(rows),
                len(set(ids)),
                len(set(paths)),
                min(times),
                max(times),
                -(-len(rows) // 10),
            )
        )
    queries.landed_file_compaction(spark, data_dir, str(folder))
    assert_same_rows(
        queries.landed_file_compaction(spark, data_dir, str(folder), rows_per_file=10),
        expected,
    )


def test_schema_drift_counts_types_case_variants_and_missing_columns(spark, tmp_path):
    variants = [
        {"id": [1], "note": ["a"], "seen": [START]},
        {"ID": [1.0], "note": [None]},
        {"seen": pa.array([], pa.bool_()), "id": pa.array([], pa.int8())},
        {"id": [2], "note": ["b"], "seen": [START]},
    ]
    files = [
        landed(f"account/{n}.parquet", make_parquet_bytes(**columns), at(days=n))
        for n, columns in enumerate(variants)
    ]
    files += [
        landed("account/cut.parquet", b"PAR1"),
        landed("account/other.txt", make_account_file()),
    ]
    day1, day2, day3 = (datetime(2025, 1, day) for day in (1, 2, 3))
    assert rows_of(
        queries.landed_schema_drift(
            spark, write_data_folder(tmp_path, files=files)
        ).drop("table_name")
    ) == [
        ("id", "float", 1, 1, day2),
        ("id", "integer", 3, 0, day1),
        ("note", "absent", 1, 0, day3),
        ("note", "null", 1, 0, day2),
        ("note", "text", 2, 0, day1),
        ("seen", "absent", 1, 0, day2),
        ("seen", "other", 1, 0, day3),
        ("seen", "timestamp", 2, 0, day1),
    ]


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark, tmp_path):
    cdc_columns = {"op": ["c"], "ts_ms": [1]}
    files = [
        landed(
            "account/bare.parquet", make_parquet_bytes(account_id=[1], **cdc_columns)
        ),
        landed(
            "account/null.parquet",
            make_parquet_bytes(
                account_id=[2], Balance=[None], created_at=[None], **cdc_columns
            ),
        ),
        landed(
            "customers/bare.parquet", make_parquet_bytes(customer_id=[3], **cdc_columns)
        ),
        landed(
            "transactions/bare.parquet",
            make_parquet_bytes(transaction_id=[4], **cdc_columns),
        ),
    ]
    result_df = queries.load_column_defaults(
        spark, write_data_folder(tmp_path, files=files)
    )
    assert rows_of(
        result_df,
        "row_id",
        "balance",
        "currency",
        "status",
        "created_at",
        "defaults_applied",
    ) == [
        ("1", Decimal(0), "USD", None, naive(START), 3),
        ("2", None, "USD", None, None, 1),
        ("3", None, None, None, naive(START), 1),
        ("4", None, None, "COMPLETED", naive(START), 2),
    ]
