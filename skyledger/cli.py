"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from skyledger.jobs import (
    analytics,
    audits,
    changes,
    loading,
    reconciliation,
    reports,
    scenarios,
    streams,
)
from skyledger.session import build_session

JOB_MODULES = (
    loading,
    changes,
    scenarios,
    reports,
    analytics,
    audits,
    reconciliation,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then show the first rows of its result or save the full result as Parquet."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for `parameter`, using a union's first type or a sequence's element type."""
    option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    has_default = parameter.default not in (parameter.empty, None)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=getattr(option_type, "parse", option_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help="default: %(default)s" if has_default else None,
    )
