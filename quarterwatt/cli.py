"""The command line: export the dataset, copy the inputs to Parquet, or run any ready-made query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.period import Period
from quarterwatt.plans.dataset import BLOCK_RULES
from quarterwatt.plans.export import export_dataset
from quarterwatt.session import session_builder
from quarterwatt.sources.databases import Database, read_databases
from quarterwatt.sources.log_folder import read_log_folder
from quarterwatt.sources.telemetry import Telemetry, read_telemetry, write_telemetry

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reliability",
    "utilisation",
    "demand",
    "incremental",
    "streaming",
    "models",
)

# How the text of an option becomes each type of parameter that a query can have.
PARAMETER_TYPES = {
    str: str,
    int: int,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}

# Each database is named by three environment variables: the prefix with _URL, _USER and _PASSWORD.
APPLICATION_DATABASE = "QUARTERWATT_APPLICATION_DB"
DEVICE_DATABASE = "QUARTERWATT_DEVICE_DB"


def ready_made_queries() -> dict[str, Query]:
    """The public functions of every package's ``queries`` module."""
    modules = (
        import_module(f"quarterwatt.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="quarterwatt", description=__doc__)
    commands = parser.add_subparsers(required=True)
    _define_export(
        commands.add_parser(
            "export", help="write the charging dataset as CSV, oldest block first"
        )
    )
    _define_snapshot(
        commands.add_parser(
            "snapshot", help="copy the six inputs to a folder of Parquet tables"
        )
    )
    _define_run(
        commands.add_parser(
            "run", help="run a ready-made query and write its result as Parquet"
        )
    )
    options = parser.parse_args(arguments)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quarterwatt").setLevel(logging.INFO)
    options.command(options)


def _define_inputs(parser: ArgumentParser) -> None:
    parser.add_argument("--logs", required=True, help="folder of gzip service logs")
    parser.add_argument(
        "--history_days",
        type=int,
        help="days before the reference date (default: all history)",
    )
    parser.add_argument(
        "--reference_date",
        type=datetime.fromisoformat,
        help="ISO time in UTC (default: now)",
    )
    parser.add_argument(
        "--tables", help="folder of Parquet tables to read instead of the two databases"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="parallel reads per database table"
    )


def _define_export(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        required=True,
        help="folder or file for the CSV; an earlier export is replaced",
    )
    _define_inputs(parser)
    parser.add_argument(
        "--single_file",
        action="store_true",
        help="write one file at --out, not a folder of parts",
    )
    parser.add_argument(
        "--rule",
        choices=BLOCK_RULES,
        default="count",
        help="block rule for status and connectivity",
    )
    parser.add_argument(
        "--forward_only",
        action="store_true",
        help="never fill a block from a later one",
    )
    parser.set_defaults(command=_export)


def _define_snapshot(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="new folder for the tables")
    _define_inputs(parser)
    parser.set_defaults(command=_snapshot)


def _define_run(parser: ArgumentParser) -> None:
    """One subcommand per query, with an option for each of its parameters after the session and the folder."""
    queries = parser.add_subparsers(required=True, metavar="query")
    for name, query in ready_made_queries().items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = queries.add_parser(name, help=summary, description=description)
        command.add_argument("--tables", required=True, help="folder of Parquet tables")
        command.add_argument("--out", required=True, help="new folder for the result")
        for parameter in _own_parameters(query):
            kind, *_ = get_args(parameter.annotation) or [parameter.annotation]
            option = f"--{parameter.name}"
            parse = PARAMETER_TYPES[kind]
            command.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help=_option_help(parameter),
            )
        command.set_defaults(command=_run, query=query)


def _option_help(parameter: inspect.Parameter) -> str | None:
    if parameter.annotation is Period:
        return "two ISO times joined by a slash; either may be left out (default: all history)"
    return None if parameter.default is None else "default: %(default)s"


def _export(options: Namespace) -> None:
    period = Period.looking_back(options.reference_date, options.history_days)
    tables = _tables(options, period)
    export_dataset(
        _session(),
        tables,
        options.out,
        options.logs,
        options.history_days,
        period.end,
        single_file=options.single_file,
        rule=options.rule,
        fill_backward=not options.forward_only,
    )


def _snapshot(options: Namespace) -> None:
    tables = _tables(
        options, Period.looking_back(options.reference_date, options.history_days)
    )
    write_telemetry(
        tables.replace(service_log=read_log_folder(_session(), options.logs)),
        options.out,
    )


def _run(options: Namespace) -> None:
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _own_parameters(options.query)
    }
    options.query(_session(), options.tables, **parameters).write.parquet(options.out)


def _own_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _tables(options: Namespace, period: Period) -> Telemetry:
    if options.tables:
        return read_telemetry(_session(), options.tables).within(period)
    application, devices = map(
        Database.from_environment, (APPLICATION_DATABASE, DEVICE_DATABASE)
    )
    return read_databases(_session(), application, devices, period, options.connections)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
