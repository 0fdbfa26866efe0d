"""Helpers for creating a Spark session and running Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# None of these options affect results, so the library also works in a caller-provided session.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many similar queries. By default Spark caches only 100 generated classes and
    # recompiles them for every streaming query, since each has its own session and class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "quoteloom",
    master: str | None = None,
    options: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_OPTIONS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_option(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a performance-only option, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def side_by_side(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
