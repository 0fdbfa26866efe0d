"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources.files import Location

# Stored as a Spark local property so that threads started by a job inherit its scope.
_SCRATCH_SCOPE_KEY = "quoteloom.scratchScope"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, outside of any, the application.
    """
    return _create_folder(spark)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch data on exit. Write or collect results inside the block."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    scratch_dir, cleanup = _create_folder(spark)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        cleanup()


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    path = f"{create_scratch_folder(frame.sparkSession)}/rows"
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes inside a ``with`` block, unless already configured.

    Otherwise they stay on the executors' disks until garbage collection triggers their cleanup.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _create_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_SCOPE_KEY
    ) or _get_checkpoint_root(spark)
    scratch_dir = f"{parent_dir}/quoteloom-{uuid.uuid4().hex}"
    return scratch_dir, Location(spark, scratch_dir).create_until_exit()


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
