"""Run a report, job or stream from the command line.

Each command takes the data directory, plus one option per parameter of its function.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyworks import plans, streaming
from tallyworks.domain import UploadPolicy
from tallyworks.errors import JobError
from tallyworks.operators.dashboard import OverviewFilter
from tallyworks.operators.mailbox import Week
from tallyworks.session import build_session

log = logging.getLogger("tallyworks")

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
    if name != "register_views"
}


def _parse_overview_filters(text: str) -> dict[str, OverviewFilter]:
    def parse_value(key: str, value: Any) -> Any:
        return date.fromisoformat(value) if key.endswith("_day") else value

    return {
        name: OverviewFilter(
            **{key: parse_value(key, value) for key, value in config.items()}
        )
        for name, config in json.loads(text).items()
    }


# Keyword arguments for add_argument, keyed by the parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[date]": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, OverviewFilter]": {
        "type": _parse_overview_filters,
        "metavar": "JSON",
    },
    "UploadPolicy": {
        "type": lambda text: UploadPolicy(**json.loads(text)),
        "metavar": "JSON",
    },
    "Week": {
        "type": lambda text: Week(*map(date.fromisoformat, text.split(".."))),
        "metavar": "FIRST..LAST",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan and stream."""
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        _, data_dir_param, *parameters = inspect.signature(function).parameters.values()
        subparser.add_argument(data_dir_param.name)
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=is_required,
                help=None if is_required else "default: %(default)s",
                **_ARGPARSE_OPTIONS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command, num_rows, output_dir = map(options.pop, ("command", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = COMMANDS[command](spark or build_session(), **options)
    except JobError as error:
        log.error("%s failed: %s", command, error)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=40)
    return 0
