"""Rolling 12-month statistics and correlations for each family table.

Both jobs persist ``month_moments`` in their output directory. After a refresh they read only the
rewritten months and update all twelve rolling windows that contain each of them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import get_family_columns
from quoteloom.operators import moments
from quoteloom.plans.shared_sql import (
    CORRELATION_SQL,
    FAMILY_TABLES,
    SET_CURRENCY_SECTION_SQL,
    column_pairs_sql,
)
from quoteloom.session import side_by_side
from quoteloom.sources.families import family_sections, union_families
from quoteloom.sources.month_summaries import summarize_months
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import write_table

YEAR_MONTHS = 12

_KEYS = ("section", "month_start")


def rolling_year_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each family table's pairwise column correlations over a trailing 12-month window.

    Each pair uses the rows with a non-null date and two finite values, including duplicates; gaps
    are not filled. Writes ``rolling_year_correlations`` for the months in which a table has rows.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    correlations = moments.compute_correlations(
        _compute_year_moments(spark, data_dir, output_dir), _KEYS
    )
    return write_table(correlations, f"{output_dir}/rolling_year_correlations")


def rolling_year_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for each family table column over a trailing 12-month window.

    Returns the count, mean, standard deviation, min and max of the finite values in rows with a
    non-null date. Writes ``rolling_year_statistics`` for the months in which a table has rows.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    stats = moments.compute_column_statistics(
        _compute_year_moments(spark, data_dir, output_dir), _KEYS
    )
    return write_table(stats, f"{output_dir}/rolling_year_statistics")


def _compute_year_moments(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    def refresh_monthly_moments(section: str) -> DataFrame:
        summarize = partial(
            moments.monthly_moments, columns=get_family_columns(section)
        )
        path = f"{output_dir}/month_moments/{section}"
        return summarize_months(spark, data_dir, section, summarize, path)

    sections = family_sections(spark, data_dir)
    tables = side_by_side(
        spark, *(partial(refresh_monthly_moments, section) for section in sections)
    )
    monthly_moments = union_families(dict(zip(sections, tables, strict=True)))
    return moments.compute_trailing_moments(monthly_moments, YEAR_MONTHS, ["section"])


_PAIRS = " UNION ALL ".join(
    f"SELECT {section} AS section, * FROM ({column_pairs_sql(table, columns)})"
    for section, table, columns in FAMILY_TABLES
)

_YEARS = f"""{SET_CURRENCY_SECTION_SQL}
WITH pairs AS (
    SELECT *, date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS own_month
    FROM ({_PAIRS}) WHERE date IS NOT NULL
),
years AS (
    FROM pairs JOIN (SELECT DISTINCT section, own_month AS month_start FROM pairs) USING (section)
    WHERE date_diff('month', own_month, month_start) BETWEEN 0 AND {YEAR_MONTHS - 1}
)"""

ROLLING_YEAR_CORRELATIONS_SQL = f"""{_YEARS}
SELECT section, month_start, var_x, var_y, {CORRELATION_SQL} FROM years WHERE in_order GROUP BY ALL
"""

ROLLING_YEAR_STATISTICS_SQL = f"""{_YEARS}
SELECT section, month_start, var_x AS series, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value
FROM years WHERE var_x = var_y GROUP BY ALL
"""
