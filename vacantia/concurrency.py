"""Submit independent Spark jobs concurrently, so one can start while another is finishing."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in threads that inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each wrapper gets its own copy of the local properties, which Spark mutates during a query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
