"""Spark session setup and concurrent job execution."""

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few partitions, a key with a third of the rows stays below the default skew factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # An RPC response can be 1 MB, so the default batch of 4,096 rows may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # JSON compresses tenfold and is costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Avoid launching a Spark job just to list the few dozen buckets in a merge.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # With one task per directory, task result overhead would far exceed the file listings.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Only hex strings are lowercased, and loading the ICU tables takes several seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several Py4J calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch compiles more classes than the default cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session for the library. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName("blockmill")
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
