"""Spark session setup, default job configuration and concurrent step execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A run executes hundreds of short queries. These four settings reduce per-query startup overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Optimize skewed joins even if that adds a downstream shuffle or the result is cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StepsFailedError(RuntimeError):
    """Raised when one or more independent steps fail. ``failures`` maps step names to their exceptions."""

    def __init__(self, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        details = "; ".join(f"{name}: {error}" for name, error in failures.items())
        super().__init__(f"failed: {', '.join(failures)} ({details})")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("orderlake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_job_defaults(builder.getOrCreate())


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_DEFAULTS`` without overriding values set by the cluster or the caller."""
    for name, value in JOB_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for every step to finish, then raises a single ``StepsFailedError`` listing all failures, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures: dict[str, BaseException] = {}
    for name, future in futures.items():
        if error := future.exception():
            failures |= (
                error.failures if isinstance(error, StepsFailedError) else {name: error}
            )
    if failures:
        raise StepsFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
