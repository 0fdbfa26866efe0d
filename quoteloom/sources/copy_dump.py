"""Read tables from a plain-text PostgreSQL dump in parallel, without a database.

A dump stores each table as a COPY block of tab-separated lines::

    COPY public.stock (date, kospi) FROM stdin;
    2025-06-11 07:30:00+00<TAB>2907.04
    \\.

A data line does not identify its block, so tasks first scan byte ranges for block start and end
markers. A data source then splits only the requested blocks into byte-range input partitions.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from functools import partial
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.sources.task_files import list_files, open_buffered

# Dumps with more blocks than this are rejected, to limit what is collected to the driver.
MAX_BLOCKS = 1 << 18

_SPLIT_BYTES = (1 << 18, 1 << 27)
_CHUNK_BYTES = 1 << 22

_IDENTIFIER_PATTERN = r'"(?:[^"]|"")*"|[^\s".,()]+'
_MARKER_PATTERN = re.compile(
    rb"^(?:COPY (.+?) \((.*)\) FROM stdin;|\\\.)\r?(?:\n|\Z)", re.MULTILINE
)
_MARKER_SCHEMA = "path string, start bigint, end bigint, table string, columns string"

# Backslash escape sequences for control characters.
_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

_COMPARISONS = {
    datasource.EqualTo: "equal",
    datasource.GreaterThan: "greater",
    datasource.GreaterThanOrEqual: "greater_equal",
    datasource.LessThan: "less",
    datasource.LessThanOrEqual: "less_equal",
}
_NULL_PREDICATES = {datasource.IsNull: "is_null", datasource.IsNotNull: "is_valid"}

# Spark allows re-registering a data source, but registration is not thread-safe.
_REGISTRATION_LOCK = Lock()


@dataclass
class Block(datasource.InputPartition):
    """The lines of a file that start in the byte range [start, end), with their table and columns."""

    path: str
    start: int
    end: int | None
    table: str
    columns: list[str]


class CopyDump:
    """An index of the COPY ``blocks`` in an uncompressed UTF-8 dump (a single file or a folder)."""

    def __init__(self, spark: SparkSession, path: str, split_bytes: int | None = None):
        files_df = list_files(spark, path)
        total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
        min_split, max_split = _SPLIT_BYTES
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
        self._spark = spark
        self._split_bytes = split_bytes or min(
            max(bytes_per_core, min_split), max_split
        )

        offsets = explode(sequence(lit(0), col("length") - 1, lit(self._split_bytes)))
        splits_df = files_df.select("path", offsets.alias("start"))
        markers = splits_df.repartition(
            total_bytes // self._split_bytes + 1
        ).mapInArrow(
            partial(_find_markers, split_bytes=self._split_bytes), _MARKER_SCHEMA
        )
        markers = markers.orderBy("path", "start").limit(2 * MAX_BLOCKS + 1).collect()
        if len(markers) > 2 * MAX_BLOCKS:
            raise ValueError(f"{path} has more than {MAX_BLOCKS} blocks")
        self.blocks = _blocks(markers)

        spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
        with _REGISTRATION_LOCK:
            _activate_session(spark).dataSource.register(CopySource)

    def read(
        self, table: str, schema: str, condition: Column | None = None
    ) -> DataFrame:
        """Read a table and its partitions (such as ``<table>_2025_06``) with the given ``schema``.

        Columns are resolved by name, and those missing from a block are null. Timestamps without a
        time zone are read as UTC. A truncated block or a value that cannot be cast raises an error.
        Simple predicates in ``condition`` are pushed down to the parser.
        """
        blocks = json.dumps(list(map(astuple, self._blocks_of(table))))
        options = {"blocks": blocks, "split": self._split_bytes}
        df = _activate_session(self._spark).read.load(
            format=CopySource.name(), schema=schema, **options
        )
        # Spark 4.1 shares the filters pushed to a Python source across all uses of a DataFrame.
        # This barrier blocks further pushdown, so the caller's filters cannot leak between uses.
        barrier = spark_partition_id() >= 0
        return df.where(barrier if condition is None else condition & barrier)

    def size(self, table: str) -> int:
        """Return the size of a table's row data in bytes."""
        return sum(block.end - block.start for block in self._blocks_of(table))

    def _blocks_of(self, table: str) -> list[Block]:
        table_pattern = re.compile(rf"{re.escape(table)}(_[a-z]?\d\w*|_default)?")
        blocks = [
            block for block in self.blocks if table_pattern.fullmatch(block.table)
        ]
        if not blocks:
            raise LookupError(f"the dump has no table {table}")
        if any(block.end is None for block in blocks):
            raise EOFError(f"the dump is cut off in the table {table}")
        return blocks


class CopySource(datasource.DataSource):
    """The Python data source used by ``CopyDump.read``."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "postgres_copy"

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        """Return a reader for the blocks listed in the options."""
        blocks = [Block(*fields) for fields in json.loads(self.options["blocks"])]
        return _BlockReader(blocks, int(self.options["split"]), to_arrow_schema(schema))


class _BlockReader(datasource.DataSourceReader):
    def __init__(self, blocks: list[Block], split_bytes: int, schema: pa.Schema):
        self._blocks = blocks
        self._split_bytes = split_bytes
        self._schema = schema
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        """Accept simple predicates. Leave float comparisons to Spark, whose NaN ordering differs."""
        for predicate in filters:
            is_comparison = type(predicate) in _COMPARISONS and not isinstance(
                predicate.value, float
            )
            if is_comparison or type(predicate) in _NULL_PREDICATES:
                self._filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[Block]:
        return [
            replace(block, start=start, end=min(start + self._split_bytes, block.end))
            for block in self._blocks
            for start in range(
                block.start, max(block.end, block.start + 1), self._split_bytes
            )
        ]

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        """Read a partition, filtering first so that other columns are cast only for matching rows."""
        for _, lines in _read_line_chunks(
            partition.path, partition.start, partition.end
        ):
            raw_table = _split_cells(lines, partition.columns, self._schema.names)
            for predicate in self._filters:
                (name,) = predicate.attribute
                values = _cast_column(raw_table[name], self._schema.field(name).type)
                raw_table = raw_table.filter(_evaluate_filter(predicate, values))
            arrays = [
                _cast_column(raw_table[field.name], field.type)
                for field in self._schema
            ]
            yield from pa.table(arrays, schema=self._schema).to_batches()


def _activate_session(spark: SparkSession) -> SparkSession:
    """Activate ``spark``, as Spark always looks up Python sources in the thread's active session."""
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    return spark


def _evaluate_filter(
    predicate: datasource.Filter, values: pa.ChunkedArray
) -> pa.ChunkedArray:
    if type(predicate) in _NULL_PREDICATES:
        return pc.call_function(_NULL_PREDICATES[type(predicate)], [values])
    return pc.call_function(
        _COMPARISONS[type(predicate)], [values, pa.scalar(predicate.value, values.type)]
    )


def _read_line_chunks(path: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, chunk)`` pairs covering the whole lines that start in a byte range."""
    with open_buffered(path) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while (offset := file.tell()) < end and (
            chunk := file.read(min(end - offset, _CHUNK_BYTES))
        ):
            yield offset, chunk if chunk.endswith(b"\n") else chunk + file.readline()


def _find_markers(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        for offset, lines in _read_line_chunks(path, start, start + split_bytes):
            for match in _MARKER_PATTERN.finditer(lines):
                table, columns = (text.decode() for text in match.groups(b""))
                span = {
                    "path": path,
                    "start": offset + match.start(),
                    "end": offset + match.end(),
                }
                yield pa.RecordBatch.from_pylist(
                    [span | {"table": table, "columns": columns}]
                )


def _blocks(markers: Iterable[tuple]) -> list[Block]:
    """Pair sorted markers into blocks. A line resembling a COPY header inside a block is data."""
    blocks = []
    for path, start, end, table, columns in markers:
        in_block = bool(blocks) and blocks[-1].path == path and blocks[-1].end is None
        if in_block and not table:
            blocks[-1].end = start
        elif table and not in_block:
            blocks.append(
                Block(
                    path,
                    end,
                    None,
                    _parse_identifiers(table)[-1],
                    _parse_identifiers(columns),
                )
            )
    return blocks


def _parse_identifiers(text: str) -> list[str]:
    names = re.findall(_IDENTIFIER_PATTERN, text)
    return [name[1:-1].replace('""', '"') if name[0] == '"' else name for name in names]


def _split_cells(
    lines: bytes, columns: list[str], selected_columns: list[str]
) -> pa.Table:
    return csv.read_csv(
        pa.BufferReader(lines),
        csv.ReadOptions(
            column_names=columns, block_size=len(lines) + 1, use_threads=False
        ),
        csv.ParseOptions(delimiter="\t", quote_char=False, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=dict.fromkeys(selected_columns, pa.string()),
            null_values=["\\N"],
            strings_can_be_null=True,
            include_columns=selected_columns,
            include_missing_columns=True,
        ),
    )


def _cast_column(values: pa.ChunkedArray, dtype: pa.DataType) -> pa.ChunkedArray:
    if pa.types.is_timestamp(dtype):
        values = pc.replace_substring_regex(values, r"^[\d-]+$", r"\0 00:00:00")
        values = pc.replace_substring_regex(values, r" [\d:.]+$", r"\0+00")
    elif pa.types.is_boolean(dtype):
        return pc.equal(values, "t")
    elif pa.types.is_string(dtype) and pc.any(pc.match_substring(values, "\\")).as_py():
        values = pa.chunked_array(
            [[text and _unescape(text) for text in values.to_pylist()]], dtype
        )
    return values.cast(dtype)


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: _ESCAPES.get(match[1], match[1]), text)
