"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, each write goes to a new
directory and becomes visible once a small manifest listing the current contents is committed::

    <table>/data/<random>/part=2025-06/*.parquet
    <table>/versions/000000000007.json

Committed files are never modified or deleted, so writes do not affect concurrent readers. Only one
job at a time may write to a table.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count_if, expr, lit, when
from pyspark.sql.types import StructType

from quoteloom.functions.utc import format_month, utc_day
from quoteloom.operators.groups import broadcast_if_small
from quoteloom.operators.joins import reduce_hot_keys
from quoteloom.settings import MIN_CHUNK_ROWS
from quoteloom.sources.files import Location

_PARTITION_COLUMN = "part"
_UNPARTITIONED_LABEL = "all"

# Up to this ratio of stored to changed rows, a full rewrite is cheaper than finding affected files.
_BULK_RATIO = 4

# Table-relative directories per partition; individual files once a partition is partly rewritten.
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _Manifest:
    version: int
    batch_id: int | None
    schema: dict
    folders: _PartitionFolders


@dataclass(frozen=True)
class Extent:
    """The row count (``rows``) and partition values (``labels``) of a set of rows."""

    rows: int
    labels: Collection[str] = (_UNPARTITIONED_LABEL,)

    @classmethod
    def of(cls, partition_counts: dict[str, int]) -> "Extent":
        """Build an extent from the per-partition row counts of ``VersionedTable.sizes``."""
        return cls(sum(partition_counts.values()), set(partition_counts))

    @classmethod
    def observed(cls, observations: Iterable[Observation]) -> "Extent":
        """Build an extent from ``VersionedTable.watch`` metrics, once the rows are written."""
        all_metrics = [observation.get for observation in observations]
        labels = {
            label for metrics in all_metrics for label in metrics.get("labels", [])
        }
        return cls(sum(metrics.get("rows", 0) for metrics in all_metrics), labels)


class VersionedTable:
    """A table that supports atomic overwrite, append and merge.

    ``partition_expr`` gives each row a partition label made of letters, digits and dashes, such as
    its month. Labels must be low-cardinality and non-null.

    Streaming jobs pass the ``batch_id`` of their micro-batch. A batch that is already committed is
    skipped, which makes replays after a restart idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ):
        self._spark = spark
        self._path = path
        self._partitioned = partition_expr is not None
        self._label = (
            lit(_UNPARTITIONED_LABEL) if partition_expr is None else partition_expr
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() is not None

    def create_if_absent(self, schema: StructType | str) -> "VersionedTable":
        """Commit an empty initial version if the table does not exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(None, struct_type, {}, None)
        return self

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the result."""
        manifest = self._existing()
        return self._rows(manifest, manifest.folders)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        return self._rows(self._existing(), self.sizes(df))

    def read_partitions(self, labels: Iterable[str]) -> DataFrame:
        """Read the partitions with the given labels."""
        return self._rows(self._existing(), labels)

    def partitions(self) -> dict[str, list[str]]:
        """Return each partition's directories or files. Unchanged paths imply unchanged rows."""
        return self._existing().folders

    def sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(df.groupBy(self._label).count().collect())

    def watch(
        self, df: DataFrame, observation: Observation, condition: str
    ) -> DataFrame:
        """Return ``df`` with an observation of the extent of rows matching the SQL ``condition``.

        The metrics are collected during the write, so no extra scan is needed. The result may be
        filtered afterwards, but must not be shuffled.
        """
        label = when(expr(condition), self._label)
        row_count = count_if(expr(condition))
        labels = collect_set(label)
        return df.observe(observation, row_count.alias("rows"), labels.alias("labels"))

    def current_paths(self) -> list[str]:
        """Return the current version's data paths, for other engines and retention policies."""
        partitions = self._existing().folders.values()
        return [f"{self._path}/{path}" for paths in partitions for path in paths]

    def paths_added_by(self, manifest_paths: Sequence[str]) -> list[str]:
        """Return the data paths added by these consecutive versions and still in the last one."""
        first_version, last_version = (
            int(manifest_paths[i].rpartition("/")[2].partition(".")[0]) for i in (0, -1)
        )
        paths_before, paths_after = (
            (
                [path for paths in manifest.folders.values() for path in paths]
                if manifest
                else []
            )
            for manifest in map(self._version, (first_version - 1, last_version))
        )
        previous_write_ids = {path.split("/")[1] for path in paths_before}
        return [
            f"{self._path}/{path}"
            for path in paths_after
            if path.split("/")[1] not in previous_write_ids
        ]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, creating the table if needed."""
        manifest = self._current()
        if not _skip_committed_batch(manifest, df, batch_id):
            self._publish(
                manifest, df.schema, self._write(self._gathered(df)), batch_id
            )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        manifest = self._existing()
        if _skip_committed_batch(manifest, df, batch_id):
            return
        updated_folders = {
            label: manifest.folders.get(label, []) + folders
            for label, folders in self._write(self._gathered(df)).items()
        }
        self._publish(manifest, df.schema, manifest.folders | updated_folders, batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
        batch_id: int | None = None,
        extent: Extent | None = None,
    ) -> None:
        """Replace the affected rows with ``resolve`` applied to their union with ``changes_df``.

        Pass non-null merge ``keys`` if ``resolve`` only combines rows with equal keys. Then only
        the files containing a changed key are rewritten, rather than whole partitions. Files are
        range-partitioned by the keys, so the first key should be one that changes cluster on, such
        as the date. A bulk update, which is large relative to its partitions, rewrites them in
        full. ``changes_df`` is scanned more than once; passing its ``extent`` saves one scan. The
        table is created if it does not exist.
        """
        manifest = self._current()
        if _skip_committed_batch(manifest, changes_df, batch_id):
            return
        base_manifest = manifest or _Manifest(
            0, None, changes_df.schema.toNullable().jsonValue(), {}
        )
        extent = extent or Extent.of(self.sizes(changes_df))
        num_changes = extent.rows
        affected_labels = extent.labels
        if manifest and not num_changes:
            return
        existing_df = self._rows(base_manifest, affected_labels)
        existing_files = set(map(_table_relative_path, existing_df.inputFiles()))
        files_to_rewrite = existing_files
        is_large_batch = num_changes > MIN_CHUNK_ROWS.get(self._spark)
        if (
            keys
            and existing_files
            and not (
                is_large_batch and existing_df.count() <= _BULK_RATIO * num_changes
            )
        ):
            files_to_rewrite = _find_files_with_keys(
                existing_df, changes_df, keys, num_changes
            )
        if keys and is_large_batch:
            changes_df = reduce_hot_keys(changes_df, keys, resolve)

        combined_df = self._read(base_manifest, sorted(files_to_rewrite)).unionByName(
            changes_df
        )
        # Grouping by the keys reuses the range partitioning, which avoids a second shuffle.
        merged_df = (
            resolve(combined_df.repartitionByRange(*keys))
            if keys
            else self._gathered(resolve(combined_df))
        )
        folders = {
            label: paths
            for label, paths in base_manifest.folders.items()
            if label not in affected_labels
        }
        written_folders = self._write(merged_df.select(*existing_df.columns))
        if missing_labels := sorted(written_folders.keys() & folders.keys()):
            raise ValueError(
                f"the extent of the changes lacks the partitions {missing_labels}"
            )
        folders |= written_folders
        for file in sorted(existing_files - files_to_rewrite):
            folders.setdefault(_partition_label(file.split("/")[-2]), []).append(file)
        self._publish(manifest, existing_df.schema, folders, batch_id)

    def _rows(self, manifest: _Manifest, labels: Iterable[str]) -> DataFrame:
        paths = [path for label in labels for path in manifest.folders.get(label, [])]
        return self._read(manifest, paths)

    def _read(self, manifest: _Manifest, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{path}" for path in paths)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one file and a large one spans many tasks."""
        if not self._partitioned:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._label)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _write(self, df: DataFrame) -> _PartitionFolders:
        folder = f"data/{uuid.uuid4().hex}"
        labelled_df = df.withColumn(_PARTITION_COLUMN, self._label)
        # Prices and timestamps rarely repeat, so dictionary encoding only slows down the write.
        high_cardinality_cols = (
            name for name, dtype in df.dtypes if dtype in ("double", "timestamp")
        )
        options = {
            f"parquet.enable.dictionary#{name}": False for name in high_cardinality_cols
        }
        labelled_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{folder}"
        )
        return {
            _partition_label(name): [f"{folder}/{name}"]
            for name in Location(self._spark, f"{self._path}/{folder}").names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _current(self) -> _Manifest | None:
        name = Location(self._spark, f"{self._path}/versions").last_name()
        if name is None or not name.endswith(".json"):
            return None
        return self._version(int(name.removesuffix(".json")))

    def _version(self, version: int) -> _Manifest | None:
        file = Location(self._spark, f"{self._path}/versions/{version:012d}.json")
        return _Manifest(**json.loads(file.read_text())) if file.exists() else None

    def _existing(self) -> _Manifest:
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"no table at {self._path}")
        return manifest

    def _publish(
        self,
        previous: _Manifest | None,
        schema: StructType,
        folders: _PartitionFolders,
        batch_id: int | None,
    ) -> None:
        if previous is not None and batch_id is None:
            batch_id = previous.batch_id
        version = 0 if previous is None else previous.version + 1
        manifest_file = Location(
            self._spark, f"{self._path}/versions/{version:012d}.json"
        )
        if manifest_file.exists():
            raise FileExistsError(
                f"another job has changed {self._path} in the meantime"
            )
        manifest = _Manifest(version, batch_id, schema.jsonValue(), folders)
        manifest_file.publish_text(json.dumps(asdict(manifest)))


def monthly_table(spark: SparkSession, path: str, timestamp_col: str) -> VersionedTable:
    """Return a versioned table partitioned by the UTC month of ``timestamp_col``."""
    return VersionedTable(spark, path, format_month(utc_day(timestamp_col)))


def _find_files_with_keys(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], num_changes: int
) -> set[str]:
    """Return the files that contain any changed key, reading only the key columns.

    Large key sets use a sort-merge join: broadcasting them in every micro-batch would send all of a
    stream's keys through the driver.
    """
    keys_df = changes_df.select(*keys)
    is_large_batch = num_changes > MIN_CHUNK_ROWS.get(changes_df.sparkSession)
    keys_df = (
        keys_df.distinct().hint("merge")
        if is_large_batch
        else broadcast_if_small(keys_df, num_changes)
    )
    matched_df = existing_df.select(*keys, "_metadata.file_path").join(
        keys_df, list(keys), "left_semi"
    )
    return {
        _table_relative_path(path)
        for (path,) in matched_df.select("file_path").distinct().collect()
    }


def _table_relative_path(file: str) -> str:
    return "/".join(file.split("/")[-4:])


def _partition_label(folder_name: str) -> str:
    return folder_name.removeprefix(f"{_PARTITION_COLUMN}=")


def _skip_committed_batch(
    manifest: _Manifest | None, batch_df: DataFrame, batch_id: int | None
) -> bool:
    """Return whether this batch has already been committed to the table.

    If so, it is still written to a no-op sink, because the streaming state only advances when the
    batch is evaluated.
    """
    committed_id = manifest.batch_id if manifest else None
    if batch_id is None or committed_id is None or batch_id > committed_id:
        return False
    if batch_id < committed_id:
        raise ValueError(
            f"batch {batch_id} after batch {committed_id}: was the checkpoint lost?"
        )
    batch_df.write.save(format="noop", mode="append")
    return True
