"""Command-line interface: ``skyloom JOB INPUT_DIR OUTPUT_DIR [options]``.

A job's keyword-only parameters are exposed as options. Its result is written to ``OUTPUT_DIR/result`` as Parquet,
alongside any other job outputs.
"""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from skyloom import catalog
from skyloom.errors import SkyloomError
from skyloom.session import build_session
from skyloom.sources.sinks import write_parquet

EXIT_FAILURE = 1


def _get_job_options(job: catalog.Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {**_get_argparse_kwargs(type_args[0]), "nargs": "*"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def build_parser(
    jobs: Mapping[str, catalog.Job] | None = None, program: str = "skyloom"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of tables."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit has given one"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in (jobs or catalog.get_jobs()).items():
        subparser = subparsers.add_parser(
            name,
            help=catalog.get_job_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "output_dir", help="folder for the result and the job's other outputs"
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = _get_argparse_kwargs(option.annotation)
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job selected by the parsed ``arguments`` and write its result."""
    job = arguments.job
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output_dir
    write_parquet(
        job(spark, arguments.input_dir, **options),
        f"{arguments.output_dir.rstrip('/')}/result",
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a job. On invalid input, print a one-line error and return a non-zero exit code."""
    parser = parser or build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyloom").setLevel(logging.INFO)
    try:
        run_job(build_session(arguments.master), arguments)
    except SkyloomError as error:
        print(f"{parser.prog} {arguments.command}: {error}", file=sys.stderr)
        return EXIT_FAILURE
    return 0
