"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 6


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs in a thread pool and return their results in submission order.

    All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `job` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *[partial(job, name) for name in names]))
    )
