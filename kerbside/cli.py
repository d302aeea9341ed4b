"""Command-line interface: run any query by name, passing its parameters as options."""

import argparse
import importlib
import inspect
import logging
import warnings
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from kerbside.failures import JobFailure
from kerbside.quality.checks import all_passed
from kerbside.session import build_session

QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "quality",
    "plans",
    "coverage",
    "timetable",
    "geography",
    "history",
    "streaming",
    "estimates",
    "network",
    "learning",
)


def discover_queries(
    areas: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"kerbside.{package}.queries") for package in areas
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, areas: Sequence[str] = QUERY_PACKAGES
) -> int:
    """Run one query and return the exit code: 1 if a feed or a reported check failed, else 0."""
    options = vars(_build_parser(areas).parse_args(argv))
    query, output, file_format, num_rows = map(
        options.pop, ("query", "output", "format", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    with warnings.catch_warnings(
        record=True, action="always", category=JobFailure
    ) as caught:
        result = query(build_session(), **options)
    for warning in caught:
        level = logging.ERROR if warning.category is JobFailure else logging.WARNING
        logging.getLogger("kerbside").log(level, "%s", warning.message)
    if output:
        result.write.save(output, file_format, header=True)
    else:
        result.show(num_rows, truncate=False)
    has_failed = any(warning.category is JobFailure for warning in caught)
    return int(has_failed or "passed" in result.columns and not all_passed(result))


def _build_parser(areas: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(areas).items():
        docstring = inspect.getdoc(query)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument("--output", help="a new folder to write the result to")
        command.add_argument(
            "--format", default="parquet", help="parquet, orc, csv or json"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print instead"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        command.add_argument(flag, action="store_true")
    else:
        parse = date.fromisoformat if param_type is date else param_type
        command.add_argument(
            flag, type=parse, default=parameter.default, help="(%(default)s)"
        )
