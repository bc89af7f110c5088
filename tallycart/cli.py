"""Command-line interface for running jobs. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from tallycart.plans.catalog import JOBS
from tallycart.session import build_session
from tallycart.sources.formats import TABLE_FORMATS
from tallycart.sources.outputs import Outputs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in ``argv`` and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, show_rows, save_to, save_as = (
        options.pop(key) for key in ("job", "show", "save_to", "save_as")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallycart").setLevel(logging.INFO)

    spark = build_session()
    result = jobs[name](spark, **options)
    if save_to:
        result = Outputs(spark, save_to).publish(f"{name}.{save_as}", result, save_as)
    if show_rows:
        result.show(show_rows, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallycart", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the whole result to FOLDER/JOB.FORMAT",
        )
        command.add_argument(
            "--save-as",
            choices=TABLE_FORMATS,
            default="parquet",
            help="(default: parquet)",
        )
        hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="(default: %(default)s)",
                **_argparse_options(hints[parameter.name]),
            )
    return parser


def _argparse_options(hint: Any) -> dict[str, Any]:
    if hint is bool:
        return {"action": "store_true"}
    # Unwrap Sequence[T] and Optional[T] to T.
    value_type = next(iter(get_args(hint)), hint)
    return {
        "type": _get_type_converter(value_type),
        "nargs": "+" if get_origin(hint) is Sequence else None,
    }


def _get_type_converter(value_type: type) -> Callable[[str], Any]:
    def json_object(text: str) -> Any:
        return value_type(**json.loads(text))

    if dataclasses.is_dataclass(value_type):
        return json_object
    return date.fromisoformat if value_type is date else value_type
