"""Helpers for submitting independent Spark jobs concurrently, so short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8


def parallel_map[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Map ``func`` over ``items`` in threads, preserving order. Each call inherits the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return parallel_map(spark, lambda func: func(), funcs)
