"""Family table storage layout: plain Parquet, partitioned by month, bucketed and sorted by date::

    wide_stock.parquet/month=2025-06-01/*.parquet
    wide_stock.parquet/_layout.json

Partitions can be replaced individually. Their previous versions are archived outside the table,
under ``_months``.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions.utc import utc_month
from quoteloom.sources.buckets import read_bucketed, write_bucketed
from quoteloom.sources.files import SUCCESSOR_SUFFIX, Location
from quoteloom.sources.tables import empty_table, table_path

# The partition value that Spark uses for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_PREFIX = "month="
_LAYOUT_FILE = "_layout.json"

# Above this average bucket size a bucketed scan has too few tasks, so the table is shuffled instead.
_MAX_BUCKET_BYTES = 1 << 32


@dataclass(frozen=True)
class Layout:
    """A table's value columns and bucket count. ``edition`` changes on every full rewrite."""

    columns: list[str]
    buckets: int
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)

    def write(self, df: DataFrame, path: str, shares: int = 1) -> None:
        """Write some or all of a table's partitions to a new directory with ``write_bucketed``."""
        with_month_df = df.withColumn("month", utc_month("date"))
        write_bucketed(
            with_month_df,
            path,
            "date",
            self.buckets,
            partition_by="month",
            shares=shares,
        )
        Location(df.sparkSession, f"{path}/{_LAYOUT_FILE}").publish_text(
            json.dumps(asdict(self))
        )


class MonthlyTable:
    """A handle to a family table in a data directory. Tables in other layouts have no months."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, columns: Iterable[str]
    ):
        self._spark = spark
        self._schema = ", ".join(
            ["date timestamp", *(f"`{column}` double" for column in columns)]
        )
        self._aside = f"{data_dir}/_months/{name}"
        self.location = Location(spark, table_path(data_dir, name))

    def layout(self) -> Layout | None:
        """Return the stored layout, or ``None`` if this library did not write the table."""
        layout_file = Location(self._spark, f"{self._root()}/{_LAYOUT_FILE}")
        return (
            Layout(**json.loads(layout_file.read_text()))
            if layout_file.exists()
            else None
        )

    def buckets(self) -> int | None:
        """Return the bucket count that ``read_since`` uses, or ``None`` for an unbucketed read."""
        layout = self.layout()
        if layout is None or self._waiting():
            return None
        size_bytes = Location(self._spark, self._root()).size()
        return (
            layout.buckets if size_bytes <= layout.buckets * _MAX_BUCKET_BYTES else None
        )

    def months(self) -> list[str]:
        """Return the first day of each non-empty month, oldest first, with ``NULL_PARTITION`` last."""
        names = Location(self._spark, self._root()).names()
        existing_months = {
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        }
        return sorted(existing_months | self._waiting())

    def paths_of(self, months: Iterable[str]) -> list[str]:
        """Return the partition directories for a subset of ``months()``."""
        root = self._root()
        pending_months = self._waiting()
        return [
            (
                self._month(month).published()
                if month in pending_months
                else f"{root}/{_PARTITION_PREFIX}{month}"
            )
            for month in months
        ]

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read a subset of ``months()`` without listing the files of any other partition."""
        if not (paths := self.paths_of(months)):
            return empty_table(self._spark, self._schema)
        return self._spark.read.load(
            paths, "parquet", self._schema, recursiveFileLookup=True
        )

    def read_since(self, first_month: Column) -> DataFrame:
        """Read the partitions from the constant date ``first_month`` onward, bucketed if possible."""
        schema = f"{self._schema}, month date"
        if num_buckets := self.buckets():
            df = read_bucketed(self._spark, self._root(), schema, "date", num_buckets)
        elif self._waiting():
            df = self.read_months(self.months()).withColumn("month", utc_month("date"))
        else:
            df = self._spark.read.schema(schema).parquet(self._root())
        return df.filter(col("month") >= first_month).drop("month")

    def take_months(self, folder: str, dropped: Iterable[str]) -> None:
        """Commit the partitions that ``Layout.write`` staged in ``folder``, and archive ``dropped``.

        Each partition is replaced atomically. If interrupted, call this again to finish the rest.
        """
        for month in self._waiting():
            self._month(month).install_successor()
        for name in Location(self._spark, folder).names():
            if name.startswith(_PARTITION_PREFIX):
                self._month(name.removeprefix(_PARTITION_PREFIX)).adopt(
                    f"{folder}/{name}"
                )
        for month in dropped:
            self._month(month).retire()

    def _root(self) -> str:
        return self.location.published() or str(self.location)

    def _month(self, month: str) -> Location:
        return Location(
            self._spark, f"{self.location}/{_PARTITION_PREFIX}{month}", self._aside
        )

    def _waiting(self) -> set[str]:
        """Return the months whose partition replacement was interrupted."""
        names = Location(self._spark, self._aside).names()
        return {
            name[len(_PARTITION_PREFIX) : -len(SUCCESSOR_SUFFIX)]
            for name in names
            if name.endswith(SUCCESSOR_SUFFIX)
        }
