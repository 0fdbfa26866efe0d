"""Incremental ingestion of a data directory's tables, tracked by Spark file stream checkpoints.

Each stream reads only the paths of new files, in bounded micro-batches. The files are then loaded
with the batch reader, so column pruning applies to each scan that a merge makes over them.

File streams track files by path, so files in a directory must be immutable. A single-file table may
be overwritten, in which case it gets a new stream. Versioned tables are tracked through their
manifests, so only committed rows are ingested.
"""

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources.files import Location, limit_listing_parallelism
from quoteloom.sources.scratch import scratch_scope
from quoteloom.sources.tables import (
    file_or_folder_glob,
    file_stream_reader,
    locate_table,
    read_files,
)
from quoteloom.sources.text_lines import number_lines, read_lines
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.runner import run_available_now

# Directory of plain text files, read as one row per numbered line.
PLAIN_FILES = "landing"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class MicroBatch:
    """A table's new ``rows``, replayed with the same stream and batch ID if interrupted."""

    table: str
    stream: str
    batch_id: int
    rows: DataFrame
    file_format: str


def process_new_files(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    memory: str,
    store: Callable[[MicroBatch], None],
) -> None:
    """Pass ``store`` all data that is new since the last run with checkpoint root ``memory``.

    Tables are processed sequentially in the given order. Missing tables are skipped, but at least
    one must exist.
    """
    for name, location in _locate_existing_tables(spark, data_dir, names).items():
        _process_table_stream(spark, data_dir, name, *location, memory, store)


def take_up_together(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    memory: str,
    store: Callable[[list[MicroBatch]], None],
) -> None:
    """Like ``process_new_files``, but pass the first batch of every table to ``store`` in one call.

    Each stream runs inside the previous stream's open batch, so no batch is committed until
    ``store`` returns. Any further batches of a table with a backlog are passed one at a time.
    """
    remaining_tables = iter(_locate_existing_tables(spark, data_dir, names).items())
    pending_batches: list[MicroBatch] = []

    def collect_batches(*new_batches: MicroBatch) -> None:
        pending_batches.extend(new_batches)
        for name, location in remaining_tables:
            _process_table_stream(
                spark, data_dir, name, *location, memory, collect_batches
            )
        if pending_batches:
            store(pending_batches.copy())
            pending_batches.clear()

    collect_batches()


def _locate_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, tuple[list[str], str]]:
    locations = {name: locate_table(spark, data_dir, name) for name in names}
    if not any(locations.values()):
        raise FileNotFoundError(
            f"{data_dir} has none of the tables {', '.join(locations)}"
        )
    return {name: location for name, location in locations.items() if location}


def _process_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    paths: list[str],
    file_format: str,
    memory: str,
    store: Callable[[MicroBatch], None],
) -> None:
    versioned_table = VersionedTable(
        spark, root := str(Location(spark, f"{data_dir}/{name}"))
    )
    is_versioned = all(path.startswith(f"{root}/") for path in paths)
    source = Location(spark, f"{root}/versions" if is_versioned else paths[0])
    stream_id = f"{name}-{hashlib.sha256(source.identity().encode()).hexdigest()[:16]}"
    errors = []

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if not (new_paths := sorted(path for (path,) in files_df.collect())):
            return
        try:
            with scratch_scope(spark):
                new_paths = (
                    versioned_table.paths_added_by(new_paths)
                    if is_versioned
                    else new_paths
                )
                batch_df = _read(spark, name, new_paths, file_format)
                store(MicroBatch(name, stream_id, batch_id, batch_df, file_format))
        except Exception as error:
            errors.append(error)
            raise

    with limit_listing_parallelism(spark):
        listing_df = file_stream_reader(spark).load(
            file_or_folder_glob(str(source)), "binaryFile", _BINARY_FILE_SCHEMA
        )
    try:
        run_available_now(
            listing_df.select("path"), f"{memory}/{stream_id}", process_batch
        )
    finally:
        # Re-raise the original exception, since the streaming query only reports its text.
        if errors:
            raise errors[0] from None


def _read(
    spark: SparkSession, name: str, paths: list[str], file_format: str
) -> DataFrame:
    if name == PLAIN_FILES:
        return number_lines(read_lines(spark, paths))
    return read_files(spark, name, paths, file_format)
