"""Raw layer: three append-only change logs and a ledger of their source files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import (
    OFFSET_COLUMNS,
    TABLES,
    Columns,
    RawLogs,
    SourceTable,
    to_ddl,
)
from tallyhouse.operators.frames import no_rows, pad_to, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.catalog import Namespace
from tallyhouse.sources.dataset import get_batch_bytes, log_archive
from tallyhouse.sources.feed_audits import EVENT_COLUMNS
from tallyhouse.sources.file_audits import summarize_file_counts
from tallyhouse.sources.landed_files import (
    LEDGER_COLUMNS,
    LOADED,
    SALVAGED,
    loaded_columns,
)
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.encoding import get_write_options
from tallyhouse.storage.scratch import materialize_with_metric, scratch_scope

log = logging.getLogger(__name__)

FILE_KEY_COLUMNS = ["object_path", "size_bytes", "landed_at"]
SET_ASIDE, ERASED = "set_aside", "erased"

_LEDGER = "file_ledger"
_LOAD_SCHEMAS: dict[str, Columns] = {
    **{table.name: loaded_columns(table) for table in TABLES},
    _LEDGER: LEDGER_COLUMNS,
}
_ALL_SCHEMAS: dict[str, Columns] = {
    **_LOAD_SCHEMAS,
    ERASED: EVENT_COLUMNS,
    SET_ASIDE: {
        **{
            name: LEDGER_COLUMNS[name]
            for name in (*FILE_KEY_COLUMNS, "table_name", "outcome")
        },
        "file_row": "int",
        "bad_columns": "string",
        "row_id": "bigint",
        "original_values": "string",
    },
}
_LOAD_PREFIX = "load-"
_ERASURE_SUFFIX = "-erasure"


class RawLayer:
    """Raw tables that are appended to in atomic loads.

    A load is one folder with the new rows of all three tables and their ledger entries, committed by a
    single rename. This keeps the data and ledger consistent even if a load is interrupted. A salvage load
    adds the `SET_ASIDE` quarantine dataset. An erasure load adds the `ERASED` dataset and rewrites all
    remaining data, so it supersedes every earlier load.
    """

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self.folder = namespace.folder
        self.spark = namespace.spark

    def register(self) -> None:
        """Create the namespace and its tables in the catalog if missing, with one partition per load."""
        self.namespace.create()
        run_concurrently(
            self.spark, [partial(self._register, name) for name in _LOAD_SCHEMAS]
        )

    def logs(self, since: int = 0) -> RawLogs:
        """Read the change logs from load number `since` onward (all loads by default)."""
        return RawLogs(*(self.log(table, since) for table in TABLES))

    def log(self, table: SourceTable, since: int = 0) -> DataFrame:
        return self.part(table.name, since)

    def loads(self) -> list[int]:
        """Return the numbers of the active (not superseded) loads."""
        return list(self._live_loads())

    def last_load(self) -> int:
        """Return the latest load number, or 0 if there are no loads. Numbering starts at 1."""
        return max(self.loads(), default=0)

    def stream(self, table: SourceTable) -> DataFrame:
        """Read a raw table as a stream that picks up each load once it is committed."""
        reader = self.spark.readStream.schema(to_ddl(_LOAD_SCHEMAS[table.name]))
        rate_limited_reader = reader.option(
            "maxBytesPerTrigger", get_batch_bytes(self.spark)
        )
        return rate_limited_reader.parquet(
            f"{self.folder}/{_LOAD_PREFIX}*/{table.name}"
        )

    def ledger(self, since: int = 0) -> DataFrame:
        """Read the file ledger, which records the load outcome of each file."""
        return self.part(_LEDGER, since)

    def part(self, name: str, since: int = 0) -> DataFrame:
        paths = [
            path for load_no, path in self._locations(name).items() if load_no >= since
        ]
        if not paths:
            return no_rows(self.spark, _ALL_SCHEMAS[name])
        return self.spark.read.schema(to_ddl(_ALL_SCHEMAS[name])).parquet(*paths)

    def superseded_folders(self) -> list[str]:
        """Return the load folders that predate the latest erasure and still contain the erased rows."""
        active_loads = self._live_loads()
        return [
            f"{self.folder}/{name}"
            for load_no, name in self._all_loads().items()
            if load_no not in active_loads
        ]

    def append(
        self,
        logs: RawLogs,
        ledger: DataFrame | None = None,
        extra_parts: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Commit the rows as the next load and return its load number."""
        parts = {
            table.name: self._unerased(df, table) for table, df in logs.by_table()
        } | dict(extra_parts or {})
        parts[_LEDGER] = (
            no_rows(self.spark, LEDGER_COLUMNS) if ledger is None else ledger
        )
        load_no = self.last_load() + 1
        with self.folder.publish(
            f"{_LOAD_PREFIX}{load_no:06d}{_ERASURE_SUFFIX if ERASED in parts else ''}"
        ) as tmp_dir:
            run_concurrently(
                self.spark,
                [
                    partial(self._write, name, df, str(tmp_dir))
                    for name, df in parts.items()
                ],
            )
        self.register()
        return load_no

    def import_logs(self, data_dir: str) -> int | None:
        """Import the change logs from a data directory, skipping files that were already imported."""
        archives = {table.name: log_archive(data_dir, table) for table in TABLES}
        entries = union_all(
            archive.files(self.spark).selectExpr(
                "path AS object_path",
                "size_bytes",
                "timestamp_micros(modified_micros) AS landed_at",
                f"'{name}' AS table_name",
                "'imported' AS outcome",
            )
            for name, archive in archives.items()
        )
        with scratch_scope():
            # Collect the paths to the driver because Spark's reader needs them as a list.
            new_entries, new_files = materialize_with_metric(
                entries.join(self.ledger(), FILE_KEY_COLUMNS, "anti"),
                F.collect_set(F.struct("table_name", "object_path")),
            )
            if not new_files:
                return None
            paths = {
                name: [path for table_name, path in new_files if table_name == name]
                for name in archives
            }
            return self.append(
                RawLogs(
                    *(archives[name].read(self.spark, paths[name]) for name in archives)
                ),
                new_entries,
            )

    def load_new_files(self, landing: LandingFolder) -> int | None:
        """Load new valid files and return the load number, or None if no files are pending.

        A loaded path is never read again. A rejected file is retried once its size or landing time changes.
        """
        with scratch_scope():
            unprocessed_files = landing.listing().join(
                self.ledger(), FILE_KEY_COLUMNS, "anti"
            )
            pending_files, file_count = materialize_with_metric(
                self.never_taken(unprocessed_files), F.count("*")
            )
            if not file_count:
                log.info("load: no new files in %s", landing.folder)
                return None
            files = landing.open(pending_files).materialized()
            load_no = self.append(
                RawLogs(*(files.rows_of(table) for table in TABLES)), files.ledger()
            )
        if log.isEnabledFor(logging.INFO):
            # Safe to collect: one row per table, plus a total row.
            for counters in summarize_file_counts(self.ledger(load_no)).collect():
                log.info("load %d: %s", load_no, counters.asDict())
        return load_no

    def never_taken(self, listing: DataFrame) -> DataFrame:
        """Filter a file listing to paths that have never been loaded or salvaged."""
        return listing.join(
            self.ledger().where(F.col("outcome").isin(LOADED, SALVAGED)),
            "object_path",
            "anti",
        )

    def _unerased(self, df: DataFrame, table: SourceTable) -> DataFrame:
        """Drop late-arriving changes for an erased id that are at or before its erasure position in the log."""
        if not self._locations(ERASED):
            return df
        position = F.struct("ts_ms", *OFFSET_COLUMNS)
        join_key = F.col("row_id").cast(table.raw_columns[table.key]).alias(table.key)
        erasures = (
            self.part(ERASED)
            .where(F.col("table_name") == table.name)
            .select(join_key, position.alias("erased_at"))
        )
        joined = lookup_join(pad_to(df, _LOAD_SCHEMAS[table.name]), erasures, table.key)
        return joined.where(F.isnull("erased_at") | (position > F.col("erased_at")))

    def _register(self, name: str) -> None:
        locations = self._locations(name)
        table_exists = self.namespace.has_table(name)
        # Dropping partitions from a table in use would expose inconsistent data, so swap in a new table instead.
        is_stale = (
            table_exists
            and not self.namespace.partition_numbers(name) <= locations.keys()
        )
        target_table = f"{name}_next" if is_stale else name
        if is_stale or not table_exists:
            (self.folder / name).create()
            self.namespace.drop_table(target_table)
            self.namespace.create_table(
                target_table,
                _LOAD_SCHEMAS[name],
                self.folder / name,
                partition="load_no",
            )
        self.namespace.add_partitions(target_table, "load_no", locations)
        if is_stale:
            self.namespace.swap_in(name, target_table)

    def _write(self, name: str, df: DataFrame, load_folder: str) -> None:
        output_df = pad_to(df, _ALL_SCHEMAS[name])
        output_df.write.options(**get_write_options(output_df)).parquet(
            f"{load_folder}/{name}"
        )

    def _all_loads(self) -> dict[int, str]:
        names = (name for name in self.folder.names() if name.startswith(_LOAD_PREFIX))
        return {
            int(name.removeprefix(_LOAD_PREFIX).removesuffix(_ERASURE_SUFFIX)): name
            for name in names
        }

    def _live_loads(self) -> dict[int, str]:
        loads = self._all_loads()
        last_erasure_no = max(
            (
                load_no
                for load_no, name in loads.items()
                if name.endswith(_ERASURE_SUFFIX)
            ),
            default=0,
        )
        return {
            load_no: name
            for load_no, name in loads.items()
            if load_no >= last_erasure_no
        }

    def _locations(self, name: str) -> dict[int, str]:
        loads = self._live_loads().items()
        matching_loads = (
            (load_no, load)
            for load_no, load in loads
            if name in _LOAD_SCHEMAS or (self.folder / f"{load}/{name}").exists()
        )
        return {
            load_no: f"{self.folder}/{load}/{name}" for load_no, load in matching_loads
        }
