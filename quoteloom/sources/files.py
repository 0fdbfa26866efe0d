"""Publish files and directories on any file system that Spark supports.

Publishing never deletes existing data. The previous file or directory is archived in a sibling
``_replaced`` directory, so a wrong output path or a bad run can be rolled back.
"""

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from quoteloom.session import default_option

ARCHIVE_DIR = "_replaced"
SUCCESSOR_SUFFIX = ".next"

_HADOOP_PACKAGE = "org.apache.hadoop.fs"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to two tasks per core inside a ``with`` block, unless already configured.

    By default Spark launches one task per path, and the overhead of reporting each task to the
    driver outweighs the listing it returns.
    """
    return default_option(
        spark, _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
    )


class Location:
    """A path with the few Hadoop file system operations that the DataFrame API lacks.

    Its staging paths, pending replacement (the successor) and archive are placed in ``work_dir``,
    which defaults to the parent directory.
    """

    def __init__(self, spark: SparkSession, path: str, work_dir: str | None = None):
        self._context = spark.sparkContext
        self._aside = work_dir
        self._hadoop = getattr(self._context._jvm, _HADOOP_PACKAGE)
        self._configuration = self._context._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(path)
        fs = self._path.getFileSystem(self._configuration)
        # Bypass local checksum files, which cannot be renamed atomically with their data file.
        self._system = fs.getRawFileSystem() if fs.getScheme() == "file" else fs

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def identity(self) -> str:
        """Return the ``uri``, followed by the size and modification time if it is a file."""
        status = self._system.getFileStatus(self._path)
        metadata = (
            f" {status.getLen()} {status.getModificationTime()}"
            if status.isFile()
            else ""
        )
        return self.uri() + metadata

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path, which must exist, is a directory."""
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last of ``names()`` matching a glob, without fetching the rest from the JVM."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def size(self) -> int:
        """Return the total size in bytes of this path, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Return the content of a small UTF-8 file."""
        return self._read().decode()

    def publish_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically, so readers never see partial content.

        This is a no-op if the file already has the same content.
        """
        if self.exists():
            if (old_content := self._read()) == text.encode():
                return
            self._create(self._archive_path(), old_content)
        staging_path = self._draft_path()
        self._create(staging_path, text.encode())
        if not self._system.rename(staging_path, self._path):
            self._rename_over(staging_path)

    def publish_folder(self, write: Callable[[str], None]) -> None:
        """Create this directory with ``write``. ``published`` never exposes a partial write."""
        self.install_successor()
        staging_path = self._draft_path().toString()
        write(staging_path)
        self.adopt(staging_path)

    def adopt(self, folder: str) -> None:
        """Move a fully written directory to this path, with the guarantees of ``publish_folder``."""
        target = self._successor_path() if self.exists() else self._path
        self._move(self._hadoop.Path(folder), target)
        self.install_successor()

    def install_successor(self) -> None:
        """Complete a pending or interrupted replacement, if there is one."""
        if self._system.exists(successor_path := self._successor_path()):
            self.retire()
            self._move(successor_path, self._path)

    def retire(self) -> None:
        """Move the file or directory at this path to the archive, if it exists."""
        if self.exists():
            self._move(self._path, self._archive_path())

    def published(self) -> str | None:
        """Return this path if it exists, else the successor of an interrupted replacement, if any."""
        paths = (self._path, self._successor_path())
        return next(
            (path.toString() for path in paths if self._system.exists(path)), None
        )

    def make_folder(self) -> str:
        """Create this directory if it does not exist, and return its ``uri``."""
        self._system.mkdirs(self._path)
        return self.uri()

    def create_until_exit(self) -> Callable[[], None]:
        """Create a directory that is deleted on exit, and return a callback to delete it earlier."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            if self._system.cancelDeleteOnExit(self._path):
                self._system.delete(self._path, True)

        return cleanup

    def _entries(self, pattern: str = "*") -> JavaArray:
        """List entries with a glob, which returns them sorted, unlike a plain listing."""
        return self._system.globStatus(self._hadoop.Path(self._path, pattern))

    def _successor_path(self) -> JavaObject:
        return self._beside(self._path.getName() + SUCCESSOR_SUFFIX)

    def _draft_path(self) -> JavaObject:
        return self._beside(f".draft-{uuid.uuid4().hex}")

    def _archive_path(self) -> JavaObject:
        unique_prefix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return self._beside(f"{ARCHIVE_DIR}/{unique_prefix}-{self._path.getName()}")

    def _beside(self, name: str) -> JavaObject:
        return self._hadoop.Path(self._aside or self._path.getParent(), name)

    def _read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _create(self, path: JavaObject, content: bytes) -> None:
        stream = self._system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _rename_over(self, staging_path: JavaObject) -> None:
        """Rename over an existing file, which requires an explicit overwrite option on HDFS."""
        rename_enum = self._hadoop.Options.Rename
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        file_context.rename(staging_path, self._path, options)
