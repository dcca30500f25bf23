"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gammatlas.plans import (
    activity,
    alarms,
    areas,
    background,
    heatmaps,
    images,
    ingestion,
    interpolation,
    kriging,
    preparation,
    source_search,
    spectra,
    variograms,
    views,
)
from gammatlas.session import build_session
from gammatlas.sources import sinks
from gammatlas.sources.tables import Inputs
from gammatlas.streaming import readings, uploads
from gammatlas.streaming.runner import Schedule

_JOB_MODULES = (
    ingestion,
    preparation,
    views,
    activity,
    background,
    alarms,
    source_search,
    spectra,
    heatmaps,
    images,
    areas,
    variograms,
    kriging,
    interpolation,
    uploads,
    readings,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_OUTPUT_WRITERS = {
    "parquet": sinks.write_parquet,
    "csv": sinks.write_csv,
    "text": sinks.write_text,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write or display its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gammatlas").setLevel(logging.INFO)
    job = JOBS[args.job]
    offsets = {table: int(offset) for table, offset in args.offset}
    inputs = Inputs(args.input, dict(args.table), offsets)
    spark = build_session(f"gammatlas {args.job}", args.local_cores)
    result_df = job(spark, inputs, **_build_job_kwargs(job, args))
    if args.result:
        _OUTPUT_WRITERS[args.result_format](result_df, args.result)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gammatlas", description="Run a radiation mapping job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_common_options(subparser)
        for param in _get_job_params(job):
            _add_job_argument(subparser, param)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    add(
        "input",
        help="a folder of tables, or the CSV or Parquet data of the job's main table",
    )
    add(
        "--table",
        metavar=("NAME", "PATH"),
        help="read one table from elsewhere",
        **pair_kwargs,
    )
    add(
        "--offset",
        metavar=("NAME", "COLUMN"),
        help="where map data start in CSV",
        **pair_kwargs,
    )
    add(
        "--result",
        metavar="PATH",
        help="save the returned rows here instead of showing some",
    )
    add("--result-format", choices=_OUTPUT_WRITERS, default="parquet")
    add(
        "--local-cores", type=int, metavar="N", help="run on this machine, with N cores"
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    add = parser.add_argument
    flag = "--" + param.name.replace("_", "-")
    help_text = f"default: {param.default}"
    param_type = _get_param_type(param)
    if param.name == "output":
        add("output", help="the folder that the job saves to")
    elif param.name == "sites":
        add(
            "--site",
            dest="sites",
            type=float,
            nargs=2,
            action="append",
            metavar=("LAT", "LON"),
        )
    elif param_type is Schedule:
        add("--files-per-batch", type=int, default=Schedule.files_per_batch)
        add(
            "--every-s",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif dataclasses.is_dataclass(param_type):
        fields = dataclasses.fields(param_type)
        metavars = tuple(field.name.upper() for field in fields)
        add(
            flag,
            type=fields[0].type,
            nargs=len(fields),
            metavar=metavars,
            help=help_text,
        )
    else:
        add(
            flag, type=param_type if param_type in (int, float) else str, help=help_text
        )


def _get_param_type(param: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping `T | None` to `T`."""
    return (typing.get_args(param.annotation) or [param.annotation])[0]


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    """Build the keyword arguments for `job` from the parsed command-line arguments."""
    kwargs = {}
    for param in _get_job_params(job):
        value = getattr(args, param.name, None)
        param_type = _get_param_type(param)
        if param_type is Schedule:
            kwargs[param.name] = Schedule(args.files_per_batch, args.every_s)
        elif value is not None:
            kwargs[param.name] = (
                param_type(*value) if dataclasses.is_dataclass(param_type) else value
            )
    return kwargs


def _get_job_params(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]
