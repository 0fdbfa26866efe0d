"""Direct file I/O from Spark tasks, for formats that Spark does not support natively."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return ``path, length`` for each non-empty file at or recursively under ``path``."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select("path", "length")


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then rename it, so a failed task never publishes a partial one."""
    fs, folder = _resolve_file_system(folder_uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, folder = _resolve_file_system(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def open_buffered(uri: str) -> io.BufferedReader:
    """Open a path from ``list_files`` for buffered reading by line or in small chunks."""
    fs, path = _resolve_file_system(uri)
    return io.BufferedReader(fs.open_input_file(path), 1 << 18)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
