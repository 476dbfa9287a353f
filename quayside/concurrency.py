"""Helpers for submitting independent Spark jobs concurrently, so small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_background(
    spark: SparkSession, func: Callable[..., Result], *args: object
) -> Future[Result]:
    """Run ``func`` in a background thread that inherits the caller's job group and tags."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(
        copy_context().run, inheritable_thread_target(spark)(func), *args
    )
    pool.shutdown(wait=False)
    return future


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items concurrently. Errors are raised only after all calls finish."""
    futures = [run_in_background(spark, func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]
