"""Default Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only: job results do not depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Join fan-out would otherwise produce multi-gigabyte output files.
    "spark.sql.files.maxRecordsPerFile": "10000000",
    # A single build or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description for its listeners after every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session, so generated code needs no per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``; spark-submit sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("visitmart").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def submit(spark: SparkSession, pool: Executor, action: Callable[[], T]) -> Future[T]:
    """Submit ``action`` to the pool, propagating the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
        return [future.result() for future in futures]
