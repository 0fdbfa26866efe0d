"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.files import limit_listing_parallelism

# Unless the session overrides these, state is kept on disk and a batch uploads only its changelog.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def run_available_now(
    stream_df: DataFrame,
    table_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all unprocessed input to ``process_batch`` in micro-batches, then return.

    An interrupted batch is replayed with the same batch ID. Every state partition writes files in
    every batch, so use few ``state_partitions`` when the state is small.
    """
    with limit_listing_parallelism(stream_df.sparkSession):
        with _QUERY_START_LOCK, _temporary_state_options(
            stream_df.sparkSession, state_partitions
        ):
            query = (
                stream_df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{table_path}/checkpoint")
                .foreachBatch(process_batch)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _temporary_state_options(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Set the state options temporarily, since a query copies the session config when it starts."""
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*STATE_STORE_OPTIONS, SHUFFLE_PARTITIONS.key)
    }
    overrides = {
        key: value
        for key, value in STATE_STORE_OPTIONS.items()
        if original_conf[key] is None
    }
    if partitions:
        overrides[SHUFFLE_PARTITIONS.key] = str(partitions)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
