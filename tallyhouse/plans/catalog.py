"""Register the warehouse's Parquet folders in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.bank import Columns, to_ddl
from tallyhouse.storage.folders import Folder


class Namespace:
    """A catalog namespace of external tables. Dropping a table leaves its files intact."""

    def __init__(self, name: str, folder: Folder):
        if not name.isidentifier():
            raise ValueError(f"{name!r} can't name a namespace")
        self.name = name
        self.folder = folder
        self.spark: SparkSession = folder.spark

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_location(self.folder)}"
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def create_table(
        self,
        table: str,
        columns: Columns,
        location: str | Folder,
        partition: str | None = None,
    ) -> None:
        """Create a table if it doesn't exist; `partition` names an extra integer partition column."""
        partition_clause = f"PARTITIONED BY ({partition} int)" if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}.{table} ({to_ddl(columns)}) USING parquet "
            f"{partition_clause} LOCATION {_quote_location(location)}"
        )

    def add_partitions(
        self, table: str, partition: str, locations: dict[int, str]
    ) -> None:
        clauses = [
            f"PARTITION ({partition} = {value}) LOCATION {_quote_location(location)}"
            for value, location in locations.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def point_table(self, table: str, columns: Columns, location: str) -> None:
        """Atomically set a table's location, creating the table if it doesn't exist."""
        if self.has_table(table):
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table} SET LOCATION {_quote_location(location)}"
            )
        else:
            self.create()
            self.create_table(table, columns, location)

    def partition_numbers(self, table: str) -> set[int]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}.{table}").collect()
        return {int(name.rpartition("=")[2]) for (name,) in partitions}

    def swap_in(self, table: str, replacement: str) -> None:
        """Drop `table` and rename `replacement` to `table`."""
        self.drop_table(table)
        self.spark.sql(
            f"ALTER TABLE {self.name}.{replacement} RENAME TO {self.name}.{table}"
        )

    def point_view(self, view: str, query: str) -> None:
        """Create or replace a view in one statement, first dropping any table with the same name."""
        self.create()
        if self.has_table(view) and not self._is_view(view):
            self.drop_table(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {query}")

    def drop_table(self, table: str) -> None:
        if self.has_table(table):
            self.spark.sql(
                f"DROP {'VIEW' if self._is_view(table) else 'TABLE'} {self.name}.{table}"
            )

    def _is_view(self, table: str) -> bool:
        return self.spark.catalog.getTable(f"{self.name}.{table}").tableType == "VIEW"


def _quote_location(location: str | Folder) -> str:
    return "'" + str(location).replace("\\", "\\\\").replace("'", "\\'") + "'"
