"""Run the jobs of a CDC warehouse for retail banking tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank import TABLES, SourceTable, to_ddl
from tallyhouse.plans.daily import run_daily
from tallyhouse.plans.erasure import erase_deleted_rows
from tallyhouse.plans.recovery import (
    classify_files_for_retirement,
    salvage_skipped_files,
)
from tallyhouse.plans.transform import LAYERS, run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.duplicates import DuplicateKeysError, enforce_unique_keys
from tallyhouse.queries import discover_queries
from tallyhouse.reports import dashboard
from tallyhouse.reports.money_flow import Slicers
from tallyhouse.session import STREAM_DEFAULTS, apply_defaults, build_session
from tallyhouse.sources.dataset import MESSAGE_COLUMNS, REPAIR_COLUMNS
from tallyhouse.sources.kafka import read_topics
from tallyhouse.sources.landing_folder import LandingFolder
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import StoredTable
from tallyhouse.streaming.alerts import ActivitySessions, OutflowAlerts
from tallyhouse.streaming.current_state import (
    CustomerHistory,
    FactUpserts,
    LatestAccounts,
)
from tallyhouse.streaming.landing import ROWS_PER_FILE, ChangeLanding
from tallyhouse.streaming.matching import UnmatchedBookings
from tallyhouse.streaming.repairs import QuarantineReplay
from tallyhouse.streaming.replay import Inbox
from tallyhouse.streaming.totals import MoneyFlow, NetMovement

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "latest-accounts": LatestAccounts,
    "fact": FactUpserts,
    "customer-history": CustomerHistory,
    "money-flow": MoneyFlow,
    "net-movement": NetMovement,
    "outflow-alerts": OutflowAlerts,
    "sessions": ActivitySessions,
    "unmatched": UnmatchedBookings,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a duplicate key check fails, so a scheduler can detect the failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except DuplicateKeysError as error:
        log.error("%s", error)
        return 1
    return 0


def _list(arguments: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: Namespace) -> None:
    """Run a built-in query on a data directory."""
    query = discover_queries()[arguments.name]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    overrides = dict(setting.partition("=")[::2] for setting in arguments.set)
    if unknown := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{arguments.name} has no setting {', '.join(sorted(unknown))}; it has {list(defaults)}"
        )
    settings = {
        name: _parse_setting(text, defaults[name]) for name, text in overrides.items()
    }
    _output_result(query(_session(), arguments.data, **settings), arguments)


def _land(arguments: Namespace) -> None:
    """Land CDC messages as Parquet files under LOCATION/landed."""
    spark = _session()
    if arguments.kafka:
        messages = read_topics(
            spark,
            arguments.kafka,
            dict(option.split("=", 1) for option in arguments.kafka_option),
        )
    else:
        messages = Inbox(Folder(spark, arguments.messages), MESSAGE_COLUMNS).stream()
    job = ChangeLanding(Folder(spark, arguments.location), arguments.rows_per_file)
    job.start(messages, every=arguments.every).awaitTermination()


def _import_logs(arguments: Namespace) -> None:
    """Import raw logs from a data directory, skipping files that were already imported."""
    _get_warehouse(arguments).raw.import_logs(arguments.data)


def _repair(arguments: Namespace) -> None:
    """Replay quarantined messages under LOCATION that have a valid repair."""
    spark = _session()
    repairs = spark.read.schema(to_ddl(REPAIR_COLUMNS)).parquet(arguments.repairs)
    QuarantineReplay(_get_existing_feed(arguments)).apply(repairs)


def _load(arguments: Namespace) -> None:
    """Append the newly landed files to the raw tables."""
    _get_warehouse(arguments).raw.load_new_files(_get_landing_folder(arguments))


def _salvage(arguments: Namespace) -> None:
    """Load valid rows from previously skipped files and quarantine the invalid rows."""
    salvage_skipped_files(_get_landing_folder(arguments), _get_warehouse(arguments).raw)


def _retirable(arguments: Namespace) -> None:
    """List the landed files and whether a retention job can delete each one."""
    _output_result(
        classify_files_for_retirement(
            _get_landing_folder(arguments), _get_warehouse(arguments).raw
        ),
        arguments,
    )


def _erase(arguments: Namespace) -> None:
    """Purge rows deleted at the source from the warehouse, using the delete events under LOCATION."""
    erase_deleted_rows(
        _get_warehouse(arguments), _get_existing_feed(arguments).deletes.read()
    )


def _transform(arguments: Namespace) -> None:
    """Build the staging, snapshot and mart layers, or a subset of them."""
    layers = arguments.layer or LAYERS
    run_transform(
        _get_warehouse(arguments),
        arguments.run_at,
        layers,
        full_refresh=arguments.full_refresh,
    )


def _check(arguments: Namespace) -> None:
    """Check the marts for duplicate keys."""
    enforce_unique_keys(_get_warehouse(arguments).marts(arguments.all_versions))


def _daily(arguments: Namespace) -> None:
    """Run the daily pipeline: load, transform and check."""
    run_daily(
        _get_landing_folder(arguments), _get_warehouse(arguments), arguments.run_at
    )


def _dashboard(arguments: Namespace) -> None:
    """Refresh the dashboard data from the marts, or show filtered data if slicers are given."""
    slicers = Slicers(
        arguments.since,
        arguments.until,
        arguments.account_type,
        arguments.transaction_type,
    )
    warehouse = _get_warehouse(arguments)
    _output_result(
        (
            dashboard.refresh_dashboard(warehouse)
            if slicers == Slicers()
            else dashboard.build_sliced_visuals(warehouse, slicers)
        ),
        arguments,
    )


def _stream(arguments: Namespace) -> None:
    """Run a streaming job that updates its output at LOCATION from the warehouse's raw tables."""
    warehouse = _get_warehouse(arguments)
    apply_defaults(warehouse.spark, STREAM_DEFAULTS)
    job = STREAM_JOBS[arguments.job](Folder(warehouse.spark, arguments.location))
    job.start(
        *map(warehouse.raw.stream, job.reads), every=arguments.every
    ).awaitTermination()


def _sql(arguments: Namespace) -> None:
    """Run SQL on bank_raw.*, bank_analytics.* and the staging and snapshot views."""
    warehouse = _get_warehouse(arguments)
    warehouse.register()
    warehouse.spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _superseded(arguments: Namespace) -> None:
    """Print the directories of superseded table versions for a retention job to delete."""
    tables_dir = Folder(_session(), arguments.tables)
    for name in tables_dir.names():
        for folder in StoredTable(tables_dir / name, columns={}).superseded_folders():
            print(folder)
    for folder in Warehouse(_session(), tables_dir).raw.superseded_folders():
        print(folder)


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _parse_setting(text: str, default: Any) -> Any:
    """Parse a query setting using the type of its default value. Lists are comma-separated."""
    match default:
        case None:
            return text
        case datetime():
            return _parse_timestamp(text)
        case SourceTable():
            return {table.name: table for table in TABLES}[text]
        case tuple():
            return tuple(_parse_setting(item, default[0]) for item in text.split(","))
        case str() | int() | float() | Decimal():
            return type(default)(text)
    raise SystemExit(f"a {type(default).__name__} can't be set on the command line")


def _get_existing_feed(arguments: Namespace) -> ChangeLanding:
    folder = Folder(_session(), arguments.location)
    if not folder.exists():
        raise SystemExit(f"nothing has landed under {folder}")
    return ChangeLanding(folder)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_session(), arguments.warehouse, arguments.catalog_name)


def _get_landing_folder(arguments: Namespace) -> LandingFolder:
    return LandingFolder(Folder(_session(), arguments.landing))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "--data": {
            "required": True,
            "help": "folder with the change data as <table>.parquet",
        },
        "--warehouse": {"required": True, "help": "the warehouse's folder"},
        "--catalog-name": {
            "default": "bank",
            "help": "prefix of the warehouse's namespaces",
        },
        "--landing": {
            "required": True,
            "help": "folder with one subfolder of landed files per table",
        },
        "--location": {
            "required": True,
            "help": "folder for the job's tables and progress",
        },
        "--run-at": {
            "type": _parse_timestamp,
            "default": datetime.now(UTC),
            "help": "ISO time, by default now",
        },
        "--every": {
            "help": "keep running at this interval, such as '1 minute'; else stop when caught up"
        },
        "--output": {
            "help": "new folder for the whole result; else its first rows are shown"
        },
    }
    warehouse_options = ("--warehouse", "--catalog-name")
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", default=".", help=shared_options["--data"]["help"]
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as customer_ids=18,62",
    )

    land_parser = add_command("land", _land, "--location", "--every")
    land_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    source_group = land_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the broker"
    )
    source_group.add_argument(
        "--messages",
        metavar="FOLDER",
        help="folder that receives Parquet files of messages",
    )
    land_parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as maxOffsetsPerTrigger=1000000",
    )

    repair_parser = add_command("repair", _repair, "--location")
    repair_parser.add_argument(
        "--repairs", required=True, help="Parquet file or folder of repaired messages"
    )

    add_command("import-logs", _import_logs, *warehouse_options, "--data")
    add_command("load", _load, *warehouse_options, "--landing")
    add_command("salvage", _salvage, *warehouse_options, "--landing")
    add_command("retirable", _retirable, *warehouse_options, "--landing", "--output")
    add_command("erase", _erase, *warehouse_options, "--location")
    transform_parser = add_command(
        "transform", _transform, *warehouse_options, "--run-at"
    )
    transform_parser.add_argument(
        "--layer",
        action="append",
        choices=LAYERS,
        help="may be repeated; by default all",
    )
    transform_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact from staging alone",
    )
    check_parser = add_command("check", _check, *warehouse_options)
    check_parser.add_argument(
        "--all-versions",
        action="store_true",
        help="count closed dimension versions too",
    )
    add_command("daily", _daily, *warehouse_options, "--landing", "--run-at")
    dashboard_parser = add_command(
        "dashboard", _dashboard, *warehouse_options, "--output"
    )
    dashboard_parser.add_argument(
        "--since", type=_parse_timestamp, help="ISO time, included"
    )
    dashboard_parser.add_argument(
        "--until", type=_parse_timestamp, help="ISO time, excluded"
    )
    for option in ("--account-type", "--transaction-type"):
        dashboard_parser.add_argument(option, action="append", help="may be repeated")
    add_command(
        "stream", _stream, *warehouse_options, "--location", "--every"
    ).add_argument("job", choices=STREAM_JOBS)
    sql_parser = add_command("sql", _sql, *warehouse_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    superseded_parser = add_command("superseded", _superseded)
    superseded_parser.add_argument(
        "tables",
        help="WAREHOUSE for raw loads, WAREHOUSE/analytics, or a job's LOCATION/tables",
    )
    return parser
