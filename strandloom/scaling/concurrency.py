"""Run independent Spark actions concurrently to make use of otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Submit `action` with the caller's job group and tags so that cancellation propagates to it."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run `actions` concurrently and return their results in order. Failures are raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
