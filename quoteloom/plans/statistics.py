"""Exact and approximate summary statistics for the whole quote store."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.numbers import QUOTE_VALUE
from quoteloom.operators import statistics
from quoteloom.operators.daily import select_quote_values
from quoteloom.sources.tables import read_quotes, read_table


def instrument_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per instrument."""
    return statistics.summarize(read_quotes(spark, data_dir), "instrument", QUOTE_VALUE)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's quartiles and tail quantiles, per year and overall, in one pass."""
    return statistics.estimate_quantiles(
        select_quote_values(read_quotes(spark, data_dir))
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and observation counts per section and month, with totals."""
    instruments = read_table(spark, data_dir, "instruments")
    return statistics.estimate_coverage(read_quotes(spark, data_dir), instruments)


INSTRUMENT_SUMMARY_STATISTICS_SQL = """
WITH finite AS (
    SELECT instrument,
           CASE WHEN isfinite(coalesce(close, rate)) THEN coalesce(close, rate) END AS value
    FROM stored_quotes
)
SELECT instrument, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM finite GROUP BY instrument
"""

# The exact counts that ``approx_coverage_counts`` estimates.
EXACT_COVERAGE_COUNTS_SQL = """
WITH labelled AS (
    SELECT instrument, date, coalesce(section, 'unlisted') AS own_section,
           strftime(date AT TIME ZONE 'UTC', '%Y-%m') AS month
    FROM stored_quotes LEFT JOIN instruments USING (instrument) WHERE date IS NOT NULL
)
SELECT coalesce(own_section, 'all') AS section, coalesce(month, 'all') AS period,
       count(*) AS n_quotes, count(DISTINCT instrument) AS n_instruments,
       count(DISTINCT (instrument, date)) AS n_observations
FROM labelled GROUP BY CUBE (own_section, month) HAVING n_quotes > 0
"""
