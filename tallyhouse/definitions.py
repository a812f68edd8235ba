"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package stores them in its `sql` directory, one file per result. They favor clarity over scalability,
and the tests validate the Spark output against them. A file can reference tables in the data directory or
other SQL files by name. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(root: Path = Path(__file__).parent) -> dict[str, Path]:
    """Return the SQL files under `root`, keyed by result name (the file stem)."""
    return {path.stem: path for path in sorted(root.rglob("*.sql"))}


def build_standalone_sql(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Build a single SQL statement for a definition, with its dependencies inlined as CTEs."""
    files = files or find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
