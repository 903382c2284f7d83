"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    A model fit is a long sequence of short Spark jobs that leaves most executors idle, so running several at once
    improves utilisation. The threads inherit the caller's job group, so cancelling the group cancels their jobs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent steps of a job concurrently and return their results in input order."""
    return map_concurrently(spark, lambda task: task(), tasks)
