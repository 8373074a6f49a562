"""Run any job by name: ``biotarn <job> <folder> [options]``.

Each public function in a ``queries`` module is a job, and its keyword arguments become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from biotarn.plans.analysis import queries as analysis
from biotarn.plans.curation import queries as curation
from biotarn.plans.discovery import queries as discovery
from biotarn.plans.indexing import queries as indexing
from biotarn.plans.intake import queries as intake
from biotarn.plans.sharing import queries as sharing
from biotarn.runtime.reporting import log
from biotarn.runtime.session import get_session
from biotarn.sources.tables import write_table
from biotarn.streaming import queries as streaming

STAGES = (intake, curation, indexing, discovery, analysis, sharing, streaming)


def jobs(modules: Sequence[ModuleType] = STAGES) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by command name, in pipeline stage order."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_cli_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(param.default, tuple):
        parser.add_argument(
            flag, nargs="*", default=param.default, help="default: %(default)s"
        )
    else:
        arg_type = int if isinstance(param.default, int) else str
        parser.add_argument(
            flag, type=arg_type, default=param.default, help="default: %(default)s"
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "biotarn", description="Curate, index and search a biobank's metadata lake."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, folder_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        for param in option_params:
            _add_cli_option(subparser, param)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = STAGES
) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job, folder, output_path, num_rows = (
        options.pop(name) for name in ("job", "folder", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    result_df = job(get_session(), folder, **options)
    if output_path:
        result_df = write_table(result_df, output_path)
    result_df.show(num_rows, truncate=80)
