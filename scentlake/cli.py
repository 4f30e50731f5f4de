"""Command-line interface: `python -m scentlake JOB DATA_DIR [options]` runs a job and shows or saves its result."""

import argparse
import importlib
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.analytics.publishing import CSV_OPTIONS
from scentlake.defaults import COLLECTION_DATE, RUN_DATE
from scentlake.session import build_session

PACKAGES = "plans ingest cleaning extraction matching features warehouse analytics reporting streaming models".split()

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's jobs module, keyed by name."""
    modules = [
        importlib.import_module(f"scentlake.{package}.jobs") for package in PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if it is required, or as an option otherwise.

    Run date parameters default to the current UTC date.
    """
    annotation = parameter.annotation
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        origin_type = typing.get_origin(annotation)
        item_type = (
            typing.get_args(annotation)[0]
            if origin_type in (Sequence, types.UnionType)
            else annotation
        )
        nargs = "*" if origin_type is Sequence else None
        converter = _ARGUMENT_PARSERS.get(item_type, item_type)
        is_run_date = parameter.default in (RUN_DATE, COLLECTION_DATE)
        default = (
            datetime.now(timezone.utc).date() if is_run_date else parameter.default
        )
        parser.add_argument(
            option,
            type=converter,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scentlake", description="Perfume market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="save as CSV instead of Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _save_result(result: DataFrame, out_dir: str, as_csv: bool) -> None:
    if as_csv:
        json_columns = {
            name: F.to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        result.withColumns(json_columns).write.options(**CSV_OPTIONS).csv(out_dir)
    else:
        result.write.parquet(out_dir)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_to = arguments.pop("save_to")
    as_csv = arguments.pop("csv")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scentlake").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if save_to:
        _save_result(result, save_to, as_csv)
    else:
        result.show(truncate=40)
