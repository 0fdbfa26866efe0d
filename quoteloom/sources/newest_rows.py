"""Read the latest rows of a plain Parquet directory that grows by appending files.

The most recently written files are probed first. Once they contain enough rows, the oldest date
among those rows is a lower bound for the result. The whole table is then read with that bound as a
pushed-down filter, so older files cost only a footer read and no row is missed, whichever file it
is in. Modification times are only a hint: if they mislead, more data is scanned, but the result is
the same.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, timestamp_micros, unix_micros

from quoteloom.operators.latest import last_n_rows_per_key
from quoteloom.sources.files import Location
from quoteloom.sources.tables import locate_table, read_table

# Number of files in each successive probe. If none is enough, the table is read without a bound.
_PROBE_SIZES = (1, 8, 64, 512)


def read_newest_rows(
    spark: SparkSession, data_dir: str, name: str, count: int
) -> DataFrame:
    """Read a superset of a table's latest ``count`` rows, including ties and all null-date rows."""
    df = read_table(spark, data_dir, name)
    for probe_df in _iter_probes(df, data_dir, name):
        latest_rows = (
            probe_df.select(_to_epoch_micros("date")).orderBy(desc("date")).take(count)
        )
        if latest_rows and len(latest_rows) == count:
            return df.filter(isnull("date") | _is_on_or_after(latest_rows[-1].date))
    return df


def read_newest_quotes(
    spark: SparkSession,
    data_dir: str,
    name: str,
    instruments: Sequence[str],
    count: int,
) -> DataFrame:
    """Read a superset of the latest ``count`` quotes, including ties, for each of a few instruments.

    Each instrument gets its own lower bound. One with too few dated quotes in the probes is read in
    full, including null dates, without affecting the bounds of the others.
    """
    df, lower_bounds = read_table(spark, data_dir, name), {}
    unresolved = list(instruments)
    for probe_df in _iter_probes(df, data_dir, name):
        dates_df = probe_df.filter(col("instrument").isin(unresolved)).select(
            "instrument", _to_epoch_micros("date")
        )
        latest_by_instrument = last_n_rows_per_key(
            dates_df, "instrument", ["date"], count
        ).groupBy("instrument")
        stats = latest_by_instrument.agg(F.min("date"), F.count("*")).collect()
        lower_bounds |= {
            instrument: min_date
            for instrument, min_date, row_count in stats
            if row_count == count
        }
        if not (
            unresolved := [
                instrument
                for instrument in unresolved
                if instrument not in lower_bounds
            ]
        ):
            break
    predicates = (
        (col("instrument") == key) & _is_on_or_after(bound)
        for key, bound in lower_bounds.items()
    )
    return df.filter(
        reduce(operator.or_, predicates, col("instrument").isin(unresolved))
    )


def _iter_probes(df: DataFrame, data_dir: str, name: str) -> Iterator[DataFrame]:
    """Yield non-null-date rows from growing sets of the latest files, up to half of all files.

    Spark applies the modification time filter to its file listing, so no other file is opened.
    """
    spark = df.sparkSession
    paths, file_format = locate_table(spark, data_dir, name)
    if (
        file_format != "parquet"
        or len(paths) != 1
        or not Location(spark, paths[0]).is_folder()
    ):
        return
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    mtimes = files_df.select(_to_epoch_micros("modificationTime")).orderBy(
        desc("modificationTime")
    )
    mtimes = [mtime for (mtime,) in mtimes.take(2 * _PROBE_SIZES[-1])]
    for num_files in _PROBE_SIZES:
        if 2 * num_files <= len(mtimes):
            is_recent_file = col(
                "_metadata.file_modification_time"
            ) > _timestamp_literal(mtimes[num_files])
            yield df.filter(is_recent_file).filter("date IS NOT NULL")


def _to_epoch_micros(column: str) -> Column:
    """Convert to epoch microseconds, which are safe to collect for any time zone or year."""
    return unix_micros(column).alias(column)


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _is_on_or_after(micros: int) -> Column:
    return col("date") >= _timestamp_literal(micros)
