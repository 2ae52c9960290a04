"""Run independent Spark actions concurrently, so that short ones can use idle executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[str, Result]:
    """Run the actions in the caller's job group and scratch scope, and wait for all to finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
