"""Command-line interface: ``python -m tillhouse <command>``."""

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.plans.erasure import erase
from tillhouse.plans.freshness import FreshnessMonitor
from tillhouse.plans.loading import DEFAULT_FILE_NAMES
from tillhouse.plans.publishing import publish_marts
from tillhouse.plans.refresh import SUCCEEDED, refresh
from tillhouse.queries import all_queries
from tillhouse.schemas import PERSON_KEY
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse

# Read credentials from environment variables to keep them out of process lists and shell history.
_CREDENTIAL_ENV_VARS = {"user": "DB_USER", "password": "DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.run(options) or 0


def _cmd_refresh(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    file_names = {name: getattr(options, f"{name}_file") for name in DEFAULT_FILE_NAMES}
    if options.register is not None:
        warehouse.register(options.register)
    report = refresh(
        warehouse,
        options.folder,
        file_names,
        cancelled=options.drop_status,
        retries=options.retries,
        retry_delay=options.retry_delay,
        run_date=options.date,
        keep_versions=options.keep,
        log_changes=not options.no_change_log,
    )
    for load in report.loads:
        print(
            f"{load.dataset}: {load.outcome}"
            + ("" if load.rows is None else f", {load.rows} rows")
        )
    folders_to_delete = set(report.folders_to_delete)
    for folder in report.replaced_folders:
        print(
            f"{'due to be freed' if folder in folders_to_delete else 'replaced, still stored'}: {folder}"
        )
    print(report.outcome + (f": {report.reason}" if report.reason else ""))
    return 0 if report.outcome == SUCCEEDED else 1


def _cmd_query(options: argparse.Namespace) -> None:
    _output_result(
        all_queries()[options.name](build_session(), options.folder), options
    )


def _cmd_sql(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    warehouse.register(lasting=False)
    _output_result(warehouse.spark.sql(options.statement), options)


def _cmd_export(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    snapshot = warehouse.layers[options.layer].snapshot()
    prefix = f"{options.layer}_" if options.prefix is None else options.prefix
    _print_row_counts(
        _open_database(options).replace_all(
            {prefix + name: snapshot.read(name) for name in snapshot.tables}
        )
    )


def _cmd_publish(options: argparse.Namespace) -> None:
    _print_row_counts(
        publish_marts(_open_database(options), options.raw_prefix, options.marts_prefix)
    )


def _cmd_freshness(options: argparse.Namespace) -> int:
    monitor = FreshnessMonitor(build_session(), options.warehouse, options.prefix)
    tables = (
        monitor.read(options.date or datetime.date.today())
        .orderBy("table_name")
        .collect()
    )
    for table in tables:
        freshness = (
            "no dated file"
            if table.stale_days is None
            else f"oldest file of {table.oldest_source}"
        )
        print(f"{table.table_name}: {table.row_count} rows, {freshness}")
    if options.max_stale_days is None:
        return 0
    return int(
        any(
            table.stale_days is None or table.stale_days > options.max_stale_days
            for table in tables
        )
    )


def _cmd_erase(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    report = erase(
        warehouse, warehouse.spark.read.text(options.persons).toDF(PERSON_KEY)
    )
    for name, deleted, updated, remaining in report.tables:
        print(f"{name}: {deleted} rows deleted, {updated} changed, {remaining} left")
    for folder in report.folders_to_delete:
        print(f"still to delete: {folder}")
    for path in report.unsearched:
        print(f"not searched: {path}")
    return 0 if report.is_complete else 1


def _cmd_unused(options: argparse.Namespace) -> None:
    layers, _ = _open_warehouse(options).contents()
    for layer in layers.values():
        for folder in layer.unused_folders(options.keep):
            print(folder)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_database(options: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(build_session(), options.url, credentials)


def _print_row_counts(counts: Mapping[str, int]) -> None:
    for table, row_count in counts.items():
        print(f"{table}: {row_count} rows")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A Spark warehouse for marketplace orders."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    database_args = argparse.ArgumentParser(add_help=False)
    database_args.add_argument(
        "url", help="the JDBC URL; credentials are read from DB_USER and DB_PASSWORD"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print this many rows",
    )

    refresh_parser = add_command(
        "refresh",
        _cmd_refresh,
        "load a folder of CSV files and rebuild staging and the marts",
        warehouse_args,
    )
    refresh_parser.add_argument("folder", help="the folder with the day's CSV files")
    for name, file_name in DEFAULT_FILE_NAMES.items():
        refresh_parser.add_argument(
            f"--{name}-file",
            default=file_name,
            metavar="NAME",
            help=f"default: {file_name}",
        )
    refresh_parser.add_argument(
        "--drop-status",
        action="append",
        default=[],
        help="leave such orders out of staging",
    )
    refresh_parser.add_argument(
        "--retries",
        type=int,
        default=1,
        help="further attempts at a failed step; default: 1",
    )
    refresh_parser.add_argument(
        "--retry-delay", type=float, default=120, metavar="SECONDS", help="default: 120"
    )
    refresh_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="the day of the files, which tables record",
    )
    refresh_parser.add_argument(
        "--no-change-log",
        action="store_true",
        help="do not log the marts' changes under that date",
    )
    refresh_parser.add_argument(
        "--keep",
        type=int,
        metavar="N",
        help="free all but each table's N newest versions",
    )
    refresh_parser.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="show the tables in Spark's catalog",
    )

    query_parser = add_command(
        "query", _cmd_query, "run one of the listed queries", output_args
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "folder", help="a warehouse, or a folder of source tables"
    )

    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "run Spark SQL on the tables raw.*, staging.* and marts.*",
        warehouse_args,
        output_args,
    )
    sql_parser.add_argument("statement")

    freshness_parser = add_command(
        "freshness",
        _cmd_freshness,
        "print each table's rows and the day of its oldest file",
        warehouse_args,
    )
    freshness_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="the day to measure from; default: today",
    )
    freshness_parser.add_argument(
        "--max-stale-days",
        type=int,
        metavar="DAYS",
        help="fail if a table is older, or undated",
    )
    freshness_parser.add_argument(
        "--prefix", default="", help="put before the layers' names in Spark's catalog"
    )

    publish_parser = add_command(
        "publish",
        _cmd_publish,
        "rebuild both marts in a relational database from its raw tables",
        database_args,
    )
    publish_parser.add_argument(
        "--raw-prefix",
        default="raw_",
        help="before each raw table's name; default: raw_",
    )
    publish_parser.add_argument(
        "--marts-prefix",
        default="marts.",
        help="before each mart's name; default: marts.",
    )

    export_parser = add_command(
        "export",
        _cmd_export,
        "replace tables in a relational database with a layer's",
        warehouse_args,
        database_args,
    )
    export_parser.add_argument(
        "--layer", choices=["raw", "staging", "marts"], default="raw"
    )
    export_parser.add_argument(
        "--prefix",
        help="put before each table's name, such as 'raw.'; default: the layer and '_'",
    )

    erase_parser = add_command(
        "erase",
        _cmd_erase,
        "erase persons from every layer; fails while copies may remain",
        warehouse_args,
    )
    erase_parser.add_argument(
        "persons", help="a text file with one person id on each line"
    )

    unused_parser = add_command(
        "unused",
        _cmd_unused,
        "print the folders that no table uses any more",
        warehouse_args,
    )
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="versions of each table that count as used; default: 1",
    )
    add_command("list", _cmd_list, "print the queries")
    return parser
