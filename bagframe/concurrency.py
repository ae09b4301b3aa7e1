"""Submit independent Spark jobs concurrently so that short stages do not leave the cluster idle."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from bagframe.settings import CONCURRENT_JOBS

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_most: float = math.inf,
) -> list[Result]:
    """Run the actions in the caller's job group and return their results in order.

    The first failure is re-raised, and any actions that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=min(at_most, CONCURRENT_JOBS.get(spark)))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
