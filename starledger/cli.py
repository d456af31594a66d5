"""Command-line interface: `python -m starledger <command> --source <folder> ...`.

Every public function whose first parameters are (spark, source) is exposed as a command. Its docstring is the help
text, and parameters of supported types become options. The exit status is 1 if a job's checks fail; its outputs
are still written.
"""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

import starledger
from starledger.jobs.catalog import catalog_releases, compare_releases, switch_catalog
from starledger.jobs.model_import import import_model
from starledger.jobs.order_lookup import find_orders, select_orders
from starledger.quality.outcome import ChecksFailed
from starledger.session import build_session
from starledger.sources.audit import audit_landing
from starledger.sources.csv_load import import_csv_folder, load_landed_files
from starledger.sources.manifest import record_manifest
from starledger.sources.salvage import salvage_rejected
from starledger.streaming.files import audit_stream

_JOB_PACKAGES = (
    "facts",
    "forecasting",
    "jobs",
    "measures",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)

# argparse settings by type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "Source": {},
    "str": {},
    "str | int": {},
    "int": {"type": int},
    "Decimal": {"type": Decimal},
    "datetime.date": {"type": datetime.date.fromisoformat},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[int]": {"nargs": "*", "type": int},
    "Iterable[Measure | str]": {"nargs": "+"},
    "Where": {"type": json.loads, "metavar": "JSON"},
    "Keys": {"type": json.loads, "metavar": "JSON"},
}


def discover_commands() -> dict[str, Callable]:
    commands = [
        load_landed_files,
        salvage_rejected,
        import_csv_folder,
        audit_landing,
        audit_stream,
        record_manifest,
    ]
    commands += [
        import_model,
        find_orders,
        select_orders,
        catalog_releases,
        compare_releases,
        switch_catalog,
    ]
    for package in (
        importlib.import_module(f"starledger.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    commands.append(function)
    return {
        function.__name__: function
        for function in sorted(commands, key=lambda function: function.__name__)
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command, cores, save_path, show_rows = (
        options.pop(name) for name in ("command", "local", "save", "show")
    )
    try:
        result, failures = (
            command(SparkSession.getActiveSession() or build_session(cores), **options),
            [],
        )
    except ChecksFailed as exc:
        result, failures = exc.result, exc.failures
    if isinstance(result, DataFrame):
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(show_rows, truncate=False)
    for failure in failures:
        print(f"FAIL {failure}", file=sys.stderr)
    return 1 if failures else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starledger", description=starledger.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters.values():
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if argparse_kwargs is not None:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=True if parameter.name == "strict" else argparse.SUPPRESS,
                    **argparse_kwargs,
                )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine alone"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print if it isn't saved",
        )
    return parser
