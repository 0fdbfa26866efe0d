"""Readers for the input tables, using declared schemas, and writers for plain Parquet outputs.

A data directory stores each table as ``<name>.parquet`` or, in JSON Lines, as ``<name>.json``.
Either may be a single file or a directory of files. Job outputs stored in the subdirectory
``<name>``, as a plain or a versioned table, are read in the same way.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quoteloom.catalog import NUMBER_FIELDS, PRICE_FIELDS, get_family_columns
from quoteloom.session import side_by_side
from quoteloom.settings import MAX_FILES_PER_BATCH
from quoteloom.sources.files import Location
from quoteloom.sources.versioned import VersionedTable


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


QUOTE_SCHEMA = f"instrument string, date timestamp, {_double_columns_ddl(NUMBER_FIELDS)}, unit_name string"
_STORED_SCHEMA = (
    f"id string, {QUOTE_SCHEMA}, type string, country string, source string, series_id string, "
    "created_at timestamp"
)
_LANDING_SCHEMA = f"{QUOTE_SCHEMA}, line_id bigint, fetched_at timestamp"
_LANDING_FILE_SCHEMA = (
    f"{QUOTE_SCHEMA}, file string, line_no bigint, fetched_at timestamp"
)
_REPLY_LINEAGE_SCHEMA = (
    "instrument string, day date, fetched_at timestamp, reply_id bigint, place int"
)

SCHEMAS = {
    "board": (
        "instrument string, section string, section_title string, family string, "
        "display_rank int, label string, list_field string"
    ),
    "instruments": (
        "instrument string, section string, family string, full_name string, currency string, "
        "peer_group string"
    ),
    "stored_quotes": _STORED_SCHEMA,
    "quote_store": _STORED_SCHEMA,
    "clean_store": _STORED_SCHEMA,
    "quote_loads": f"load_id bigint, loaded_at timestamp, {QUOTE_SCHEMA}",
    "landing_lines": "line_id bigint, run_id bigint, fetched_at timestamp, payload string",
    "provider_replies": (
        "reply_id bigint, instrument string, kind string, fetched_at timestamp, http_status int, "
        "body string"
    ),
    "collected_quotes": _LANDING_SCHEMA,
    "landed_quotes": _LANDING_SCHEMA,
    "filed_quotes": _LANDING_FILE_SCHEMA,
    "ledger_quotes": f"{_LANDING_FILE_SCHEMA}, run_id bigint",
    "price_history": f"{_REPLY_LINEAGE_SCHEMA}, {_double_columns_ddl(PRICE_FIELDS)}, volume double",
    "rate_series": f"{_REPLY_LINEAGE_SCHEMA}, rate double, unit_name string",
    "family_changes": (
        "run int, section string, month_start date, n_added bigint, n_changed bigint, "
        "n_removed bigint, n_rows bigint, value_sum double"
    ),
}

# Pointer file in the data directory that names the store most recently merged into.
CURRENT_STORE_FILE = "current_store.txt"

FORMATS = ("parquet", "json")

# Read subdirectories recursively, without inferring partition columns from them.
_READ_OPTIONS = {"recursiveFileLookup": "true", "timeZone": "UTC"}

# By default, a file stream ignores files modified more than a week before the newest one.
_STREAM_OPTIONS = _READ_OPTIONS | {"maxFileAge": "36500d"}


def get_table_schema(name: str) -> str:
    """Return the DDL schema of a table in ``SCHEMAS`` or of a ``wide_<section>`` table."""
    if name.startswith("wide_"):
        return f"date timestamp, {_double_columns_ddl(get_family_columns(name.removeprefix('wide_')))}"
    return SCHEMAS[name]


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.{file_format}"


def locate_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[list[str], str] | None:
    """Return a table's paths and file format, or ``None`` if it does not exist."""
    for file_format in FORMATS:
        if path := Location(spark, table_path(data_dir, name, file_format)).published():
            return [path], file_format
    if not (path := Location(spark, f"{data_dir}/{name}").published()):
        return None
    versioned_table = VersionedTable(spark, path)
    return (
        versioned_table.current_paths() if versioned_table.exists() else [path]
    ), "parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (see ``get_table_schema``)."""
    return read_files(spark, name, *_locate_or_raise(spark, data_dir, name))


def read_files(
    spark: SparkSession, name: str, paths: list[str], file_format: str
) -> DataFrame:
    """Read the given files of a table with its declared schema. ``paths`` may be empty."""
    return _load(spark.read.options(**_READ_OPTIONS), name, paths, file_format)


def resolve_quote_table(spark: SparkSession, data_dir: str) -> str:
    """Return the table name for reports: the store last merged into, else ``stored_quotes``."""
    if (pointer_file := Location(spark, f"{data_dir}/{CURRENT_STORE_FILE}")).exists():
        return pointer_file.read_text().strip()
    has_quote_store = VersionedTable(spark, f"{data_dir}/quote_store").exists()
    return "quote_store" if has_quote_store else "stored_quotes"


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all quotes from the table selected by ``resolve_quote_table``."""
    return read_table(spark, data_dir, resolve_quote_table(spark, data_dir))


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned ``stored_quotes`` for audits, falling back to a store if it is missing."""
    if locate_table(spark, data_dir, "stored_quotes"):
        return read_table(spark, data_dir, "stored_quotes")
    return read_quotes(spark, data_dir)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table found by ``locate_table`` as a file stream.

    File streams track files by path, so a row that moves to another file would be counted twice.
    Versioned tables and tables whose overwrite was interrupted are therefore rejected.
    """
    paths, file_format = _locate_or_raise(spark, data_dir, name)
    stable_paths = (table_path(data_dir, name, file_format), f"{data_dir}/{name}")
    if paths not in (
        [str(Location(spark, stable_path))] for stable_path in stable_paths
    ):
        raise ValueError(
            f"{name} in {data_dir} cannot be streamed, as its files do not stay put"
        )
    return _load(
        file_stream_reader(spark), name, file_or_folder_glob(paths[0]), file_format
    )


def file_or_folder_glob(path: str) -> str:
    """Build a glob matching a file or directory, as streams treat plain paths as directories."""
    parent, _, basename = path.rpartition("/")
    return f"{parent or '.'}/{{{basename}}}"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive stream reader that accepts files of any age and limits files per batch."""
    batch_options = {"maxFilesPerTrigger": MAX_FILES_PER_BATCH.get(spark)}
    return spark.readStream.options(**_STREAM_OPTIONS, **batch_options)


def repartition_for_parsing(
    frame: DataFrame, key: str, tasks_per_core: int = 2
) -> DataFrame:
    """Repartition across all cores before expensive parsing if the input has too few partitions."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    needs_repartition = frame.rdd.getNumPartitions() < tasks_per_core * num_cores
    return frame.repartition(num_cores, key) if needs_repartition else frame


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune it from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back."""
    spark = frame.sparkSession
    Location(spark, path).publish_folder(
        partial(frame.write.parquet, partitionBy=partition_by)
    )
    return spark.read.schema(frame.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    dfs_by_path: dict[str, DataFrame],
    partition_by: str | None = None,
) -> list[DataFrame]:
    """Run ``write_table`` concurrently for each path and its DataFrame."""
    writes = (
        partial(write_table, df, path, partition_by) for path, df in dfs_by_path.items()
    )
    return side_by_side(spark, *writes)


def _locate_or_raise(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[list[str], str]:
    if location := locate_table(spark, data_dir, name):
        return location
    paths = (table_path(data_dir, name, file_format) for file_format in FORMATS)
    raise FileNotFoundError(f"found neither {' nor '.join(paths)}")


def _load(
    reader: DataFrameReader | DataStreamReader,
    name: str,
    paths: list[str] | str,
    file_format: str,
) -> DataFrame:
    """Load a table with its declared schema.

    ``landing_lines`` also gets a ``file`` column with the source path. If one of its JSON lines is
    malformed or has no ``line_id``, the raw line is kept as the ``payload``.
    """
    if name != "landing_lines":
        return reader.load(paths, file_format, get_table_schema(name))
    file_expr = "_metadata.file_path AS file"
    if file_format == "parquet":
        return reader.load(paths, file_format, SCHEMAS[name]).selectExpr("*", file_expr)
    parsed_row = from_json(
        "value", f"{SCHEMAS[name]}, _corrupt_record string", _READ_OPTIONS
    )
    lines_df = reader.load(paths, "text").filter("trim(value) <> ''")
    return lines_df.select("value", "_metadata", parsed_row.alias("row")).selectExpr(
        "row.line_id",
        "row.run_id",
        "coalesce(row.fetched_at, _metadata.file_modification_time) AS fetched_at",
        "if(isnull(row.line_id) OR isnotnull(row._corrupt_record), value, row.payload) AS payload",
        file_expr,
    )
