"""Cleaning and data quality reports for the quote store."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import NUMBER_FIELDS
from quoteloom.operators import cleaning, quality
from quoteloom.operators.metrics import StatusCounts
from quoteloom.plans.shared_sql import VALUED_QUOTES_CTE, finite_columns_sql
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import (
    read_quotes,
    read_raw_quotes,
    read_table,
    write_table,
)


def preprocess_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the stored quotes before upload and return every quote with its status.

    Writes ``clean_quotes``, ``rejected_quotes`` and ``status_counts``. ``clean_quotes`` has all
    columns of ``stored_quotes`` and is a drop-in replacement for it.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    validated = cleaning.validate_quotes(read_raw_quotes(spark, data_dir))
    counts = StatusCounts(spark, cleaning.QUOTE_STATUSES)
    clean = write_table(
        counts.watch(cleaning.clean_quotes(validated)), f"{output_dir}/clean_quotes"
    )
    rejected = counts.watch(cleaning.rejected_quotes(validated, clean))
    quarantined = write_table(rejected, f"{output_dir}/rejected_quotes")
    write_table(counts.table(), f"{output_dir}/status_counts")
    all_quotes = clean.select(*validated.columns).union(quarantined)
    return all_quotes.select("id", "instrument", "date", *NUMBER_FIELDS, "status")


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, bad records, late arrivals and freshness per collection, before merging."""
    instruments = read_table(spark, data_dir, "instruments")
    return quality.compute_collection_health(
        read_raw_quotes(spark, data_dir), instruments
    )


def missing_weekday_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instrument's ranges of consecutive missing weekdays so they can be backfilled."""
    return quality.find_missing_weekday_runs(read_quotes(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closes far from their rolling median, such as bad ticks or misplaced decimal points."""
    return quality.detect_price_spikes(read_quotes(spark, data_dir))


PREPROCESS_QUOTES_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN date IS NULL THEN 'no_date'
                   WHEN close IS NULL AND rate IS NULL THEN 'no_value'
                   WHEN high < low OR volume < 0 THEN 'bad_range' END AS fault
    FROM (SELECT id, instrument, date, {finite_columns_sql(NUMBER_FIELDS)} FROM stored_quotes)
)
SELECT * EXCLUDE fault,
       coalesce(fault, if(id < max(id) OVER (PARTITION BY instrument, date, fault),
                          'superseded', 'clean')) AS status
FROM checked
"""

COLLECTION_HEALTH_SQL = """
SELECT instrument, count(family) > 0 AS listed, count(id) AS n,
       count(id) - count(date) AS n_undated,
       count(id) - count(*) FILTER (isfinite(coalesce(close, rate))) AS n_no_value,
       count(date) - count(DISTINCT date) AS n_repeats,
       count(*) FILTER (created_at > date + INTERVAL 48 HOURS) AS n_late, max(date) AS last_date,
       CASE WHEN n = 0 THEN 'empty'
            WHEN last_date >= (SELECT max(date) FROM stored_quotes) - INTERVAL 168 HOURS
                THEN 'fresh'
            ELSE 'stale' END AS status
FROM stored_quotes FULL JOIN instruments USING (instrument) GROUP BY instrument
"""

MISSING_WEEKDAY_RUNS_SQL = f"""
WITH {VALUED_QUOTES_CTE},
days AS (
    SELECT instrument, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day
    FROM valued GROUP BY instrument
),
weekdays AS (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY day) AS place
    FROM days WHERE isodow(day) <= 5
),
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY instrument ORDER BY day) AS run
    FROM weekdays ANTI JOIN valued USING (instrument, day)
)
SELECT instrument, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days
FROM missing GROUP BY instrument, run
"""

PRICE_SPIKES_SQL = """
SELECT id, instrument, date, close,
       quantile_disc(close, 0.5) OVER (PARTITION BY instrument ORDER BY date, id
                                       ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
FROM stored_quotes WHERE date IS NOT NULL AND isfinite(close)
QUALIFY abs(close - local_median) > 0.1::DOUBLE * abs(local_median)
"""
