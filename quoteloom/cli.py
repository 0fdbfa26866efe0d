"""Command-line interface with one subcommand per job and report."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import quoteloom
from quoteloom.plans import (
    collect,
    comovement,
    dashboard,
    history,
    imports,
    models,
    quality,
    recent_analysis,
    rolling_year,
    snapshot,
    statistics,
    store,
    trends,
    uploads,
    year_analysis,
)
from quoteloom.session import build_session
from quoteloom.sources.tables import write_table
from quoteloom.streaming import correlation, landing, loads, quotes

# This order determines how commands are listed in ``--help``.
_MODULES = (
    collect,
    landing,
    imports,
    store,
    uploads,
    quality,
    snapshot,
    dashboard,
    recent_analysis,
    year_analysis,
    rolling_year,
    history,
    statistics,
    trends,
    comovement,
    models,
    quotes,
    loads,
    correlation,
)


def discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions with signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


COMMANDS = discover_commands(*_MODULES)


def main(
    argv: Sequence[str] | None = None,
    commands: dict[str, Callable[..., DataFrame]] = COMMANDS,
    package: ModuleType = quoteloom,
) -> None:
    """Run a command, write its results under ``--output`` if given, and show the first rows."""
    args = _build_parser(commands, package).parse_args(argv)
    command = commands[args.command]
    spark = build_session(f"quoteloom {args.command}")
    if _is_job(command):
        result = command(spark, args.input, args.output)
    else:
        result = command(spark, args.input)
        if args.output:
            result = write_table(result, f"{args.output}/{args.command}")
    result.show(args.rows, truncate=False)


def _is_job(command: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(command).parameters


def _build_parser(
    commands: dict[str, Callable], package: ModuleType
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in commands.items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring.replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=_is_job(command), help="folder for the results"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows of the result to show"
        )
    return parser
