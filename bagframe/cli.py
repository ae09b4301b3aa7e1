"""Run a job on a folder of input tables."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from bagframe import plans, streaming
from bagframe.session import build_session
from bagframe.sources.sinks import write_table

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not name.startswith("_") and required == ["spark", "data_dir"]


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the modules' public functions whose only required parameters are ``spark`` and ``data_dir``."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_job(name, function)}


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    return collect_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bagframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output_dir", help="the folder to write into")
        for option in list(inspect.signature(job).parameters.values())[2:]:
            if option.name != "output_dir":
                value_type = str if option.default is None else type(option.default)
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=value_type,
                    default=option.default,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job selected on the command line.

    Jobs that accept ``output_dir`` write their own outputs. Other jobs' results are written to ``<output_dir>/<job>``.
    """
    jobs = jobs or find_jobs()
    arguments = vars(_build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    job = jobs[name]
    spark = build_session(f"bagframe {name}")
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, **arguments)
    else:
        output_dir = arguments.pop("output_dir")
        write_table(job(spark, **arguments), output_dir, name)
