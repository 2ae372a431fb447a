"""Run a job from the command line: `python -m wardbook JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any, get_args, get_origin

from wardbook.catalog import JOBS
from wardbook.period import ReportingPeriod
from wardbook.session import build_session, configure_shuffle_partitions
from wardbook.sources.scratch import scratch_scope
from wardbook.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job, and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    try:
        _run(JOBS[args.job], args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(job: Callable, args: argparse.Namespace) -> None:
    job_kwargs = _build_job_arguments(job, args)
    spark = build_session(args.master)
    configure_shuffle_partitions(spark, args.data_dir)
    with scratch_scope():
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardbook", description="Jobs on clinic appointment data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", nargs="+", help="input folders; the last one wins"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
        for parameter in _get_keyword_parameters(job):
            _add_options(subparser, parameter)
    return parser


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    default_kwargs = _default_option_kwargs(parameter.default)
    if param_type is ReportingPeriod:
        subparser.add_argument(
            "--today", **date_kwargs, **_default_option_kwargs(parameter.default.today)
        )
        subparser.add_argument(
            "--start", **date_kwargs, help="default: 1 January of today's year"
        )
        subparser.add_argument(
            "--end", **date_kwargs, help="default: 31 December of today's year"
        )
    elif param_type is TriggerConfig:
        batch_size_kwargs = _default_option_kwargs(parameter.default.files_per_batch)
        subparser.add_argument("--files-per-batch", type=int, **batch_size_kwargs)
        subparser.add_argument(
            "--poll-interval", help="keep running, such as every '1 minute'"
        )
    elif parameter.name == "output_dir":
        subparser.add_argument(
            flag, help="default: a new folder under spark.checkpoint.dir"
        )
    elif param_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **default_kwargs
        )
    elif get_origin(param_type) is Sequence:
        subparser.add_argument(
            flag, type=get_args(param_type)[0], nargs="*", **default_kwargs
        )
    elif param_type is date:
        subparser.add_argument(flag, **date_kwargs, **default_kwargs)
    else:
        subparser.add_argument(flag, type=param_type, **default_kwargs)


def _default_option_kwargs(value: object) -> dict[str, Any]:
    return {"default": value, "help": "default: %(default)s"}


def _build_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    job_kwargs = {}
    for parameter in _get_keyword_parameters(job):
        if parameter.annotation is ReportingPeriod:
            year = ReportingPeriod.year_of(args.today)
            value = replace(
                year, start=args.start or year.start, end=args.end or year.end
            )
        elif parameter.annotation is TriggerConfig:
            value = TriggerConfig(args.files_per_batch, args.poll_interval)
        else:
            value = getattr(args, parameter.name)
        job_kwargs[parameter.name] = value
    return job_kwargs
