"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run unattended, so the Spark UI is not needed.
    "spark.ui.enabled": "false",
    # A micro-batch compiles more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column can take longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "retailflow") -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(values[name]).alias(name) for name in values)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order, or raises the first failure once all actions have finished.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit(action))
            for action in actions
        ]
        return [future.result() for future in futures]
