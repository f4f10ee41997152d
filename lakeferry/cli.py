"""Command-line interface: ``python -m lakeferry COMMAND PARAMETERS``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from lakeferry.commands import COMMANDS, run
from lakeferry.session import build_session

SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, exiting with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parameters = args.parameters
    if not parameters.lstrip().startswith("{"):
        parameters = Path(parameters).read_text(encoding="utf-8")
    spark = build_session(f"lakeferry {args.command}", dict(args.conf))
    _output_result(run(spark, args.command, parameters), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeferry")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        param_names = [
            param.name if param.default is param.empty else f"[{param.name}]"
            for param in inspect.signature(job).parameters.values()
        ]
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "parameters", help=f"JSON, or a JSON file, with: {' '.join(param_names)}"
        )
        subparser.add_argument(
            "--output", help="a new folder for all resulting rows, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting NAME=VALUE",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _output_result(result: object, output: str | None) -> None:
    match result:
        case DataFrame() if output:
            result.write.parquet(output)
        case DataFrame():
            result.show(SHOWN_ROWS, truncate=False)
        case list():
            for item in result:
                print(item)
        case _:
            print(result)
