"""Command-line interface: ``python -m gavelwatch JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gavelwatch.plans import (
    baselines,
    estimates,
    evaluation,
    experiments,
    ingestion,
    lifecycle,
    maintenance,
    preparation,
    profiling,
    scaling,
    scoring,
    sequences,
    serving,
    stages,
    training,
    unlabelled,
    validation,
)
from gavelwatch.session import get_session
from gavelwatch.streaming import bursts, summaries
from gavelwatch.streaming import ingestion as streamed_ingestion
from gavelwatch.streaming import sequences as streamed_sequences

_JOB_MODULES = (
    ingestion,
    validation,
    profiling,
    estimates,
    sequences,
    scaling,
    preparation,
    training,
    unlabelled,
    baselines,
    experiments,
    scoring,
    serving,
    evaluation,
    stages,
    maintenance,
    lifecycle,
    streamed_ingestion,
    summaries,
    bursts,
    streamed_sequences,
)


def collect_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the given modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gavelwatch", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in collect_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = {int: int, int | None: int, float: float}.get(
                parameter.annotation, str
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
        subparser.add_argument(
            "--result-dir", help="write the returned rows to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and print its result or write it as Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    num_rows = options.pop("show")
    result_df = collect_jobs(modules)[job_name](
        get_session(f"gavelwatch {job_name}"), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=48)
