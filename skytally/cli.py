"""Command-line interface: `skytally JOB [options]`.

Each job's options are derived from its function signature, and its help text from the docstring.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Iterator, Sequence
from datetime import date

from skytally.errors import SkytallyError
from skytally.jobs import JOBS, Job
from skytally.session import build_session

_REQUIRED = inspect.Parameter.empty


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 if one of its checks failed."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    try:
        job_kwargs = _build_job_arguments(job, options)
        result = job(
            build_session(f"skytally {job.__name__}", options["master"]), **job_kwargs
        )
    except SkytallyError as error:
        print(f"{job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if options["output"]:
        result.write.option("header", True).save(options["output"], options["format"])
    else:
        result.show(options["show"], truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "skytally", description="Airline route analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for option, option_type, default in _iter_job_options(job):
            command.add_argument(
                "--" + option.replace("_", "-"),
                type=date.fromisoformat if option_type is date else option_type,
                required=default is _REQUIRED,
                default=default,
                help=None if default in (_REQUIRED, None) else f"default: {default}",
            )
        command.add_argument("--output", help="write the result to this new folder")
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to show, default: 20"
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit names none"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _iter_job_options(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield each option's name, type and default. Dataclasses expand to one option per field."""
    for parameter in _get_job_parameters(job):
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if dataclasses.is_dataclass(param_type):
            for name, field_type in typing.get_type_hints(param_type).items():
                yield name, field_type, getattr(parameter.default, name)
        else:
            yield parameter.name, param_type, parameter.default


def _build_job_arguments(job: Job, options: dict[str, object]) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        cls = parameter.annotation
        if dataclasses.is_dataclass(cls):
            return cls(
                **{field.name: options[field.name] for field in dataclasses.fields(cls)}
            )
        return options[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }
