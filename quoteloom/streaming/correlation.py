"""Monthly correlation matrices, updated incrementally as commodity prices arrive."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import SECTION_COLUMNS
from quoteloom.functions.utc import utc_month
from quoteloom.operators.correlation import column_correlations
from quoteloom.plans.shared_sql import CORRELATION_SQL, column_pairs_sql
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import stream_table
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.runner import run_available_now


def stream_monthly_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain pairwise commodity correlations per UTC month in ``monthly_correlation``.

    The state is only a few running moments per month and pair, so each batch overwrites the table.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/monthly_correlation"
    prices_df = stream_table(spark, data_dir, "wide_commodities").filter(
        "date IS NOT NULL"
    )
    monthly_df = prices_df.withColumn("month_start", utc_month("date"))
    correlations_df = column_correlations(
        monthly_df, SECTION_COLUMNS["commodities"], ["month_start"]
    )
    table = VersionedTable(spark, path).create_if_absent(correlations_df.schema)
    run_available_now(
        correlations_df, path, table.replace, "complete", state_partitions=2
    )
    return table.read()


STREAM_MONTHLY_CORRELATION_SQL = f"""
SELECT date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month_start, var_x, var_y,
       {CORRELATION_SQL}
FROM ({column_pairs_sql("wide_commodities", SECTION_COLUMNS["commodities"])})
WHERE date IS NOT NULL AND in_order GROUP BY month_start, var_x, var_y
"""
