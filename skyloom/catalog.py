"""Catalog of all jobs exported by the job packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from skyloom import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "skyloom.plans.")
    ]
    return {
        name: getattr(package, name)
        for package in (*packages, streaming)
        for name in package.__all__
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default settings, or None if there is none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
