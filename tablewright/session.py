"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds session artifacts, and generated code compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Log replay generates more classes than the 100 Spark caches by default, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def for_each_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(action, item) for item in items]))
    )


@contextmanager
def started_for_each(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> Iterator[dict[Item, Future[Result]]]:
    """Submit a Spark action for each item and yield futures keyed by item, so the caller blocks only as needed."""
    with ThreadPoolExecutor() as pool:
        yield {
            item: pool.submit(inheritable_thread_target(spark)(partial(action, item)))
            for item in items
        }
