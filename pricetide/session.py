"""Spark session setup and helpers for running independent job steps concurrently."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

S = TypeVar("S")
T = TypeVar("T")

# These settings only improve performance and reduce noise; they never affect results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_STEPS = 4


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("pricetide")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_CONF | dict(conf or {})).getOrCreate()


def pickle_modules_by_value(*modules: ModuleType) -> None:
    """Register modules for pickling by value, so executors do not need them installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[S], T], items: Iterable[S]
) -> list[T]:
    """Apply `step` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(step, item) for item in items))


def run_isolating_failures(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> tuple[dict[str, T], dict[str, Exception]]:
    """Run named steps concurrently, logging failures without stopping the other steps.

    Returns the results and the failures, both keyed by step name.
    """
    results: dict[str, T] = {}
    failures: dict[str, Exception] = {}

    def run_step(name: str) -> None:
        try:
            results[name] = steps[name]()
        except Exception as error:
            logger.exception("%s failed", name)
            failures[name] = error

    map_concurrently(spark, run_step, steps)
    return results, failures


def raise_failures(failures: Mapping[str, Exception]) -> None:
    """Raise any failures from `run_isolating_failures` as an `ExceptionGroup`."""
    if failures:
        raise ExceptionGroup(
            f"failed: {', '.join(sorted(failures))}", list(failures.values())
        )
