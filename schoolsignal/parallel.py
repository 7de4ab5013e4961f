"""Submit independent Spark jobs concurrently, so that small jobs keep the cluster utilized."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_all_settled(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Run ``func`` on ``items`` concurrently and return the completed futures in input order.

    Uses one thread per item, so it is intended for a small number of items. The threads inherit
    the caller's job group, so cancelling the group also cancels their jobs.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` concurrently, raising the first error once all calls finish."""
    return [future.result() for future in run_all_settled(spark, func, items)]
