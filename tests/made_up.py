"""Test data builders. All names, addresses, amounts and malformed messages are synthetic."""

from __future__ import annotations

import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import (
    ACCOUNT,
    CUSTOMERS,
    TABLES,
    TRANSACTIONS,
    Columns,
    RawLogs,
    SourceTable,
)
from tallyhouse.functions.instants import EPOCH, utc_midnight, to_millis
from tallyhouse.operators.skew import HOT_KEY_ROWS_CONF
from tallyhouse.sources.dataset import (
    MESSAGE_COLUMNS,
    OBJECT_COLUMNS,
    REPAIR_COLUMNS,
    REVIEW_COLUMNS,
)

START = utc_midnight("2025-01-01")

LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: 20,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
"""Session settings that simulate a large dataset: a low hot-key threshold and no partition coalescing."""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_DEFAULT_VALUES = {
    CUSTOMERS: {"first_name": "Ada", "last_name": "Quill", "email": "ada@example.test"},
    ACCOUNT: {
        "customer_id": 1,
        "account_type": "current",
        "balance": "100.00",
        "currency": "USD",
    },
    TRANSACTIONS: {
        "account_id": 1,
        "run_type": "deposit",
        "amount": "10.00",
        "status": "COMPLETED",
    },
}
_position_counter = count()


def at(**delta_kwargs: float) -> datetime:
    return START + timedelta(**delta_kwargs)


def naive(moment: datetime) -> datetime:
    """Strip the time zone from a UTC datetime to match the output of `rows_of`."""
    return moment.replace(tzinfo=None)


def make_change(
    table: SourceTable, row_id, captured_at: datetime = START, **overrides
) -> dict:
    """Build a CDC log row that lands one second after capture, with `overrides` replacing column defaults."""
    row = {
        **_DEFAULT_VALUES[table],
        table.key: str(row_id) if table is CUSTOMERS else row_id,
        "created_at": captured_at,
        "op": "c",
        "ts_ms": to_millis(captured_at - EPOCH),
        "event_time": captured_at + timedelta(hours=2),
        "landed_at": captured_at + timedelta(seconds=1),
        "file_row": next(_position_counter),
        **overrides,
    }
    decimal_values = {
        name: Decimal(row[name])
        for name in ("balance", "amount")
        if row.get(name) is not None
    }
    return row | decimal_values


def make_message(value, offset: int, table_name: str = "account", **fields) -> dict:
    """Build a broker message, serializing `value` to JSON if it is a dict."""
    text = json.dumps(value) if isinstance(value, dict) else value
    position = {
        "topic": f"banking.public.{table_name}",
        "partition_no": 0,
        "log_offset": offset,
    }
    return {
        **position,
        "message_value": text,
        "broker_time": at(seconds=offset % 1000),
        **fields,
    }


def make_parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_account_file(**columns) -> bytes:
    """Build a Parquet file of two account changes. `columns` overrides or adds columns; None drops one."""
    defaults = {
        "account_id": [1, 2],
        "balance": [1.5, 2.5],
        "op": ["c", "u"],
        "ts_ms": [1000, 2000],
    }
    return make_parquet_bytes(
        **{
            name: values
            for name, values in (defaults | columns).items()
            if values is not None
        }
    )


def landed(path: str, content: bytes, landed_at: datetime = START) -> dict:
    return {"object_path": path, "landed_at": landed_at, "content": content}


def make_df(spark: SparkSession, columns: Columns, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(columns, rows))


def make_raw_logs(
    spark: SparkSession, customers=(), account=(), transactions=()
) -> RawLogs:
    logs = zip(TABLES, (customers, account, transactions))
    return RawLogs(*(make_df(spark, table.raw_columns, rows) for table, rows in logs))


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task that evaluates a row."""
    return df.where(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )


def write_data_folder(
    path: Path,
    customers=(),
    account=(),
    transactions=(),
    messages=(),
    files=(),
    repairs=(),
) -> str:
    logs = zip(TABLES, (customers, account, transactions))
    tables = {table.raw_name: (table.raw_columns, rows) for table, rows in logs}
    tables |= {
        "change_messages": (MESSAGE_COLUMNS, messages),
        "landed_files": (OBJECT_COLUMNS, files),
    }
    tables |= {
        "repaired_messages": (REPAIR_COLUMNS, repairs),
        "fraud_labels": (REVIEW_COLUMNS, ()),
    }
    path.mkdir(exist_ok=True)
    for name, (columns, rows) in tables.items():
        pq.write_table(_to_arrow_table(columns, rows), path / f"{name}.parquet")
    return str(path)


def append_log_file(data_dir: Path, table: SourceTable, rows) -> None:
    """Write `rows` as a new part file in the table's raw log directory."""
    log_dir = data_dir / f"{table.raw_name}.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table.raw_columns, rows),
        log_dir / f"part {next(_position_counter)}.parquet",
    )


def generate_edge_case_logs(seed: int) -> dict[str, list[dict]]:
    """Generate a small dataset with nulls, duplicates, ties, late rows, a hot account and boundary timestamps."""
    rng = random.Random(seed)
    boundaries = [utc_midnight(f"2025-{month:02d}-01") for month in (2, 3, 5, 6, 7)]
    deltas = [
        timedelta(milliseconds=ms)
        for ms in (-1, 0, 0, 1, 5000, 5001, -5000, 1_800_000, 1_800_001, 3_600_000)
    ]
    delays = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(seconds=1),
        timedelta(days=1),
        timedelta(days=45),
    ]

    def random_timestamp() -> datetime:
        return (
            rng.choice(boundaries)
            + rng.choice(deltas)
            + timedelta(days=rng.choice([0, 0, 0, 30, -60]))
        )

    def random_value(typical: list, *edge_cases):
        return rng.choice(typical if rng.random() < 0.85 else [None, *edge_cases])

    def random_account_id() -> int:
        return 1 if rng.random() < 0.34 else rng.randint(2, 24)

    def generate_log(table: SourceTable, size: int, row_id, make_values) -> list[dict]:
        rows = []
        for position in rng.sample(range(size), size):
            captured_at = random_timestamp()
            arrival = {
                "landed_at": captured_at + rng.choice(delays),
                "file_row": position,
            }
            common = {
                "op": rng.choice("ccuur"),
                "created_at": random_value([random_timestamp()]),
            }
            rows.append(
                make_change(
                    table, row_id(), captured_at, **arrival, **common, **make_values()
                )
            )
        return rows + rng.choices(rows, k=size // 5)

    logs = {
        "customers": generate_log(
            CUSTOMERS,
            90,
            lambda: rng.choice([*range(1, 10), 18, 18, 18, 26, "018", "x"]),
            lambda: {
                "first_name": random_value(
                    ["Zoë"], "Zoë", "zoë", " Zoë", "", "😀" * 100, "z" * 101
                ),
                "last_name": random_value(["Quill", "Ünder"], ""),
                "email": random_value(["zoe@example.test"], ""),
            },
        ),
        "account": generate_log(
            ACCOUNT,
            300,
            random_account_id,
            lambda: {
                "customer_id": random_value([1, 2, 3, 4, 5, 18], 99),
                "account_type": random_value(
                    ["current", "savings"], "Savings", "s" * 51
                ),
                "balance": random_value(
                    ["0.00", "20.00", "350.10"], "-0.01", "99999999.99"
                ),
                "currency": random_value(["USD"], "usd", "", "EURO"),
            },
        ),
        "transactions": generate_log(
            TRANSACTIONS,
            700,
            lambda: rng.randint(1, 450),
            lambda: {
                "account_id": random_value([random_account_id()], 77),
                "run_type": random_value(
                    ["deposit", "withdrawal", "transfer", "transfer"],
                    "Deposit",
                    "transfer ",
                ),
                "amount": random_value(
                    ["0.01", "10.00", "25.50", "40.00"],
                    "0.00",
                    "-5.00",
                    "1000.00",
                    "9000.01",
                ),
                "related_account_id": rng.choice(
                    [None, random_account_id(), random_account_id(), 78]
                ),
                "status": random_value(["COMPLETED"], "PENDING", "p" * 21),
            },
        ),
    }
    return {
        **logs,
        "messages": _generate_edge_case_feed(rng, logs),
        "files": _generate_late_files(rng, logs),
    }


def _generate_late_files(rng: random.Random, logs: dict[str, list[dict]]) -> list[dict]:
    """Generate files that land after the logs end.

    They mix existing and new IDs with stale and fresh changes, and include one truncated file per table.
    """
    files = []
    for table in TABLES:
        for index in range(3):
            rows = [
                row
                | {
                    table.key: rng.choice([1, 2, 3, 18, 500 + index]),
                    "ts_ms": row["ts_ms"] + index * 10**10,
                }
                for row in rng.sample(logs[table.name], 8)
            ]
            content = make_parquet_bytes(
                **{
                    name: [row[name] for row in rows]
                    for name in (*table.columns, "op", "ts_ms")
                }
            )
            files.append(
                landed(
                    f"{table.name}/{table.name}_{index}.parquet",
                    content,
                    at(days=300 + index),
                )
            )
        files.append(landed(f"{table.name}/cut.parquet", content[:-1], at(days=300)))
    return files


def _generate_edge_case_feed(
    rng: random.Random, logs: dict[str, list[dict]]
) -> list[dict]:
    feed = []
    for table in TABLES:
        rows = logs[table.name][:150]
        for offset, row in zip(rng.sample(range(-5, 220), len(rows)), rows):
            row_id = (
                int(row[table.key]) if str(row[table.key]).isdigit() else row[table.key]
            )
            after = {name: row.get(name) for name in table.columns} | {
                table.key: row_id
            }
            envelope = {
                "after": after,
                "op": row["op"],
                "ts_ms": row["ts_ms"],
                "source": {"ts_ms": 1},
            }
            envelope |= rng.choice(
                [{}] * 14
                + [
                    {"op": "d", "after": None, "before": before}
                    for before in ({table.key: row_id}, None)
                ]
                + [
                    {"op": None},
                    {"ts_ms": "7"},
                    {"after": []},
                    {"after": {table.key: row_id}},
                ]
                + [
                    {
                        "after": after
                        | {
                            "tags": {"nested": 1},
                            "Email": None,
                            "balance": "n/a",
                            "created_at": "n/a",
                        }
                    }
                ]
            )
            document = rng.choice(
                [envelope, {"payload": envelope}, {"payload": None, **envelope}]
            )
            text = json.dumps(
                document, default=_to_json_value, indent=rng.choice([None, 2])
            )
            text = rng.choice(
                [text] * 40
                + [None, "", " ", "[]", text[:-1], text + "}", '{"payload": 3}']
            )
            fields = {
                "partition_no": offset % 2,
                "message_key": rng.choice(
                    [json.dumps({table.key: row_id}), None, "junk"]
                ),
                "broker_time": row["landed_at"],
            }
            feed.append(
                make_message(
                    text,
                    offset,
                    rng.choice([table.name] * 30 + [f"old.{table.name}"]),
                    **fields,
                )
            )
    return feed + rng.choices(feed, k=40)


def _to_json_value(value):
    return float(value) if isinstance(value, Decimal) else value.isoformat()


def _to_arrow_table(columns: Columns, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )
