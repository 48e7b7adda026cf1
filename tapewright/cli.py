"""CLI entry point: `python -m tapewright <command>` or `spark-submit tapewright/__main__.py`."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from tapewright import commands
from tapewright.plans.models import MODELS, VIEWS, with_views
from tapewright.plans.warehouse import Warehouse
from tapewright.runtime import start_session
from tapewright.schemas import LOAN_ID, RAW_TABLES

AddCommand = Callable[[Callable], ArgumentParser]

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on the failure described in its help, else 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tapewright").setLevel(logging.INFO)
    database_names = (options.raw, options.cleansed)
    models = with_views(options.view)
    warehouse = Warehouse(start_session(), *database_names, options.root, models=models)

    report_df, succeeded = options.command(warehouse, options)
    if report_df is not None and options.report:
        report_df.write.parquet(options.report)
    elif report_df is not None:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if succeeded else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tapewright")
    parser.add_argument(
        "--root", help="folder for the databases (default: Spark's warehouse)"
    )
    parser.add_argument("--raw", default="raw", help="name of the raw database")
    parser.add_argument(
        "--cleansed", default="cleansed", help="name of the cleansed database"
    )
    parser.add_argument(
        "--report", help="write the whole report to this new Parquet folder"
    )
    parser.add_argument(
        "--view",
        action="append",
        default=[],
        choices=VIEWS,
        help="publish this model as a view",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    for add_group in (
        _add_landing,
        _add_models,
        _add_mapping,
        _add_inspection,
        _add_streams,
    ):
        add_group(add)
    return parser


def _add_landing(add: AddCommand) -> None:
    _add_bucket_args(add(commands.check_files))

    mode_group = _add_bucket_args(add(commands.land)).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--by-position", action="store_true", help="match fields by position"
    )
    mode_group.add_argument(
        "--unified", action="store_true", help="land all in one wide table"
    )

    land_once = _add_bucket_args(add(commands.land_once))
    land_once.add_argument(
        "--stop-at-bad-file", action="store_true", help="load only those before it"
    )
    _add_ledger_args(land_once)


def _add_models(add: AddCommand) -> None:
    build = add(commands.build)
    update = add(commands.update)
    run = _add_bucket_args(add(commands.run))
    refresh = add(commands.refresh)
    for parser in (build, update, run, refresh):
        parser.add_argument(
            "--keep-grain", action="store_true", help="no copies for matches"
        )
    for parser in (build, update):
        parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid value"
        )
        parser.add_argument(
            "--model", action="append", choices=MODELS, help="default: all"
        )
    update.add_argument(
        "--full-refresh", action="store_true", help="ignore what is stored"
    )
    _add_ledger_args(run).add_argument(
        "--once", action="store_true", help="land only new files"
    )
    add(commands.test)

    refresh.add_argument(
        "--since", type=_utc_time, help="time of the last refresh (default: none)"
    )
    refresh.add_argument(
        "--into", default="current", help="database of the refreshed models"
    )


def _add_mapping(add: AddCommand) -> None:
    add(commands.add_mappings).add_argument(
        "requests", help="a JSON file, or a folder of them"
    )
    add(commands.mappings)
    _add_bucket_args(add(commands.suggest_mappings))

    build = add(commands.build_targets)
    build.add_argument(
        "--infer", action="store_true", help="find keys, joins and load rules"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail on a rename that can't be used"
    )
    build.add_argument(
        "--target", action="append", help="build only this one (default: all)"
    )
    build.add_argument(
        "--base", help="raw table of the rows (default: the one with most columns)"
    )
    build.add_argument(
        "--key", default=LOAN_ID, metavar="COLUMN[:TYPE]", help="joins and loads"
    )
    for flag, metavar, help_text in (
        ("--join-key", "TABLE=COLUMN[:TYPE]", "join this table on another key"),
        ("--pin", "COLUMN=TABLE", "take this column only from this table"),
        ("--default", "COLUMN=TEXT", "store this in place of the column's nulls"),
    ):
        repeatable_kwargs = {"action": "append", "default": [], "type": _pair}
        build.add_argument(flag, metavar=metavar, help=help_text, **repeatable_kwargs)
    build.add_argument(
        "--since", type=_utc_time, help="rebuild only the keys touched since then"
    )
    build.add_argument(
        "--audit", default="audit", help="database of the rows without a valid key"
    )

    onboard = _add_bucket_args(add(commands.onboard))
    onboard.add_argument(
        "--key", default=LOAN_ID, help="the target column to replace rows by"
    )
    onboard.add_argument(
        "target", help="the target whose columns and name the table gets"
    )
    onboard.add_argument("--into", default="onboarded", help="database of the table")
    for parser in (add(commands.coverage), build, onboard):
        parser.add_argument(
            "--definitions",
            help="Parquet table of target columns (default: the cleansed tables)",
        )


def _add_inspection(add: AddCommand) -> None:
    for command in (commands.describe, commands.unused_folders):
        add(command).add_argument(
            "database", nargs="?", help="default: the raw database"
        )
    add(commands.columns)
    add(commands.profile).add_argument("kind", choices=commands.PROFILES)
    add(commands.join_keys)

    quarantine = add(commands.quarantine)
    quarantine.add_argument(
        "--accepted", default="accepted", help="database of the good rows"
    )
    quarantine.add_argument(
        "--quarantined", default="quarantined", help="database of the others"
    )

    report = add(commands.report)
    report.add_argument("name", choices=commands.REPORTS)
    report.add_argument(
        "--landed-before", type=_utc_time, help="ignore loads from this time on"
    )


def _add_streams(add: AddCommand) -> None:
    def add_stream(command: Callable, folder_help: str) -> ArgumentParser:
        parser = add(command)
        parser.add_argument("folder", help=folder_help)
        parser.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
        return parser

    files_parser = _add_inventory_arg(
        add_stream(commands.stream_files, "folder of delivered CSV files")
    )
    files_parser.add_argument("table", choices=RAW_TABLES)
    for command in (
        commands.stream_payments,
        commands.stream_monitor,
        commands.stream_delinquency,
        commands.stream_documents,
    ):
        feed_parser = add_stream(
            command, "folder in which Parquet files of raw rows arrive"
        )
        feed_parser.add_argument(
            "--into", default="live", help="database of the results"
        )


def _add_bucket_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("bucket", help="folder of delivered CSV files")
    parser.add_argument("--prefix", default="", help="only keys that start with this")
    return _add_inventory_arg(parser)


def _add_inventory_arg(parser: ArgumentParser) -> ArgumentParser:
    columns = "object_key, n_bytes and last_modified"
    parser.add_argument(
        "--inventory", help=f"Parquet table of {columns}, in place of a listing"
    )
    return parser


def _add_ledger_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--audit", default="audit", help="database of the ledger of loaded files"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
