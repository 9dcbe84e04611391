"""Command-line interface: ``python -m tillguard <command> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillguard.commands import COMMANDS
from tillguard.errors import TillguardError


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Literal:
        options = {"choices": get_args(param_type)}
    else:
        options = {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillguard", description="Fraud scoring and review for wallet payments."
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillguard").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillguard {command.__name__}").getOrCreate()
    try:
        result_df: DataFrame | None = command(spark, **options)
    except TillguardError as error:
        print(f"tillguard: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    if result_df is not None:
        result_df.show(max_rows, truncate=False, vertical=len(result_df.columns) > 10)
    return 0
