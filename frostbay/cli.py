"""Command-line interface: `python -m frostbay <job> <data_dir> [options]`.

A job's options are derived from its function's optional parameters. Jobs that write tables require
`--out-dir`, so that their output can be located and their runs resumed.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostbay.jobs import COMMANDS
from frostbay.session import build_session
from frostbay.sources.tables import store

# Jobs that exit with a non-zero status if any result row matches the given predicate.
FAILURE_CONDITIONS = {
    "audit_history": "NOT intact",
    "warehouse_test_gate": "NOT passed",
}

_OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Mapping[str, str]": json.loads,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, show or write its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    name, cores, report_path, show_rows = map(
        options.pop, ("job", "local_cores", "report", "show")
    )
    result_df = COMMANDS[name](
        spark or build_session(f"frostbay {name}", cores), **options
    )
    if report_path:
        result_df = store(result_df, report_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
    failed = (
        name in FAILURE_CONDITIONS
        and not result_df.where(FAILURE_CONDITIONS[name]).isEmpty()
    )
    return int(failed)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="frostbay", description="Cold-store analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--report", metavar="PATH", help="store the result as a table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on this machine, not on a cluster",
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is parameter.empty:
            continue
        if parameter.name == "out_dir":
            parser.add_argument(
                "--out-dir", required=True, help="folder for the job's tables"
            )
            continue
        flag = "--" + parameter.name.replace("_", "-")
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": _OPTION_TYPES[type_name]}
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
