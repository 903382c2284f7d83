"""CLI: ``python -m nightledger JOB DATA_DIR [options]``. Options are generated from each job's keyword arguments."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from nightledger import plans, streaming
from nightledger.session import build_session

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the modules' public functions whose required parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def find_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser, f"{name}.{field.name}", field.type, getattr(default, field.name)
            )
        return
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in typing.get_args(annotation) if member is not NoneType
        )
    is_list = typing.get_origin(annotation) is tuple
    value_type = typing.get_args(annotation)[0] if is_list else annotation
    if value_type in (str, int, float, date):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            dest=name,
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if is_list else None,
            default=default,
            metavar=value_type.__name__.upper(),
            help="default: %(default)s",
        )


def _get_option_value(args: argparse.Namespace, name: str, default: object) -> object:
    if dataclasses.is_dataclass(default):
        fields = {
            key: _get_option_value(args, f"{name}.{key}", value)
            for key, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    value = getattr(args, name, default)
    return tuple(value) if isinstance(value, list) else value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightledger", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = jobs or find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        option.name: _get_option_value(args, option.name, option.default)
        for option in _get_job_options(job)
    }
    result_df = job(build_session(), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)
