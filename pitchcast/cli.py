"""Command-line interface exposing each job as a subcommand and its scalar parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pitchcast import plans, streaming
from pitchcast.errors import JobError
from pitchcast.session import build_session

_OPTION_TYPES = {str: str, str | None: str, int: int}

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    return collect_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    )


def collect_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run one job, show or write its result, and return the exit code."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pitchcast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except JobError as error:
        print(error, file=sys.stderr)
        return 1
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchcast")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    option,
                    type=_OPTION_TYPES[parameter.annotation],
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                )
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
    return parser
