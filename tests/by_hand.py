"""Single-process reference implementations, for small inputs, of computations that SQL can't express."""

from __future__ import annotations

import io
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.bank import CHANGE_COLUMNS, TABLES, SourceTable


def latest(change_log: list[dict], table: SourceTable) -> dict[str, dict]:
    """Return the latest row for each key."""
    sorted_rows = sorted(
        change_log, key=lambda row: (row["ts_ms"], row["landed_at"], row["file_row"])
    )
    return {str(row[table.key]): row for row in sorted_rows}


def opens_new_version(version: dict | None, row: dict, table: SourceTable) -> bool:
    """Return whether the row starts a new version: none exists yet, or a tracked column changed."""
    return version is None or any(
        version.get(name) != row.get(name) for name in table.tracked
    )


def components(edges) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack.extend(neighbours[vertex])
    return component_ids


def page_rank(edges, iterations: int) -> dict[int, float]:
    vertices = {vertex for source, target, _ in edges for vertex in (source, target)}
    out_weights = defaultdict(float)
    for source, _, weight in edges:
        out_weights[source] += float(weight)
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_share = sum(
            score for vertex, score in scores.items() if vertex not in out_weights
        ) / len(vertices)
        contributions = dict.fromkeys(vertices, dangling_share)
        for source, target, weight in edges:
            contributions[target] += (
                scores[source] * float(weight) / out_weights[source]
            )
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * value
            for vertex, value in contributions.items()
        }
    return scores


def find_transfer_chains(edges, threshold: Decimal) -> dict[int, tuple]:
    """Return minimum hops and earliest arrival per account, scanning (source, target, amount, time) in time order."""
    arrivals = defaultdict(list)
    for source, target, amount, time in sorted(edges, key=lambda edge: edge[3]):
        hop_counts = (
            [0]
            if amount > threshold
            else [hops for hops, arrived_at in arrivals[source] if arrived_at < time]
        )
        if hop_counts:
            arrivals[target].append((min(hop_counts) + 1, time))
    return {
        account: tuple(map(min, zip(*paths)))
        for account, paths in arrivals.items()
        if paths
    }


def replay(opening_balance: Decimal, amounts) -> tuple:
    """Return (applied legs, rejected legs, rejected amount, closing balance) under the no-overdraft rule."""
    balance, rejected = opening_balance, []
    for amount in amounts:
        if amount < 0 and balance + amount < 0:
            rejected.append(-amount)
        else:
            balance += amount
    return len(amounts) - len(rejected), len(rejected), sum(rejected), balance


def get_source_table(obj: dict) -> SourceTable | None:
    return next(
        (table for table in TABLES if obj["object_path"].startswith(f"{table.name}/")),
        None,
    )


def load(objects: list[dict]) -> tuple[dict[str, str], list[dict]]:
    """Return the load outcome of each landed object, and the successfully loaded rows."""
    outcomes, loaded_rows = {}, []
    for obj in objects:
        path = obj["object_path"]
        table = get_source_table(obj)
        if table is None or not path.endswith(".parquet"):
            outcomes[path] = "other_suffix" if table else "other_folder"
            continue
        try:
            rows = [
                _cast_row(row, table)
                for row in pq.read_table(io.BytesIO(obj["content"])).to_pylist()
            ]
        except pa.ArrowException:
            outcomes[path] = "unreadable"
        except (ValueError, ArithmeticError):
            outcomes[path] = "bad_values"
        else:
            outcomes[path] = "loaded"
            lineage = {
                "table_name": table.name,
                "object_path": path,
                "landed_at": obj["landed_at"],
            }
            loaded_rows += [
                row | lineage | {"file_row": position}
                for position, row in enumerate(rows)
            ]
    return outcomes, loaded_rows


def _cast_row(row: dict, table: SourceTable) -> dict:
    fields = {name.lower(): value for name, value in row.items() if value is not None}
    if not {table.key, "op", "ts_ms"} <= fields.keys():
        raise ValueError("incomplete row")
    columns = {**table.columns, **CHANGE_COLUMNS}
    return {
        name: _cast_value(fields[name], sql_type)
        for name, sql_type in columns.items()
        if name in fields
    }


def _cast_value(value, sql_type: str):
    if sql_type == "string":
        return str(value)
    if sql_type == "timestamp":
        timestamp = datetime.fromisoformat(str(value))
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if sql_type == "bigint":
        if int(value) != Decimal(value) or abs(int(value)) >= 2**63:
            raise ValueError(value)
        return int(value)
    amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(amount) >= {"decimal(10,2)": 10**8, "decimal(18,2)": 10**16}[sql_type]:
        raise ValueError(value)
    return amount
