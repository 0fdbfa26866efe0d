"""Streaming jobs over quote loads: deduplication and alerts on large price moves."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.daily import VALUE_COLUMNS, get_daily_prices
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.trends import move_alerts
from quoteloom.plans.shared_sql import DAILY_PRICES_CTE
from quoteloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from quoteloom.sources.tables import read_quotes, stream_table
from quoteloom.sources.versioned import VersionedTable, monthly_table
from quoteloom.streaming.runner import run_available_now

ALERT_SCHEMA = (
    "load_id bigint, instrument string, date timestamp, value double, baseline_date timestamp, "
    "baseline double, change double"
)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered loads and append each one to ``unique_loads`` exactly once.

    A redelivery can arrive arbitrarily late, so the on-disk state retains every ``load_id``.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/unique_loads"
    loads_df = stream_table(spark, data_dir, "quote_loads").dropDuplicates(["load_id"])
    table = VersionedTable(spark, path).create_if_absent(loads_df.schema)
    run_available_now(loads_df, path, table.append)
    return table.read()


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each load more than 2% from the last value stored for an earlier day.

    Alerts are appended to ``move_alerts``. Redeliveries are deduplicated against that table, so
    loads without an alert need no state. Each batch shuffles only the baselines of its own
    instruments and reads only the monthly partitions in which it has alerts.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/move_alerts"
    loads_df = stream_table(spark, data_dir, "quote_loads")
    table = monthly_table(spark, path, "date").create_if_absent(ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            instruments_df = materialize(batch_df.select("instrument").distinct())
            quotes_df = read_quotes(spark, data_dir).select(*VALUE_COLUMNS)
            baselines_df = get_daily_prices(
                join_lookup(quotes_df, instruments_df, ["instrument"])
            )
            alerts_df = materialize(move_alerts(batch_df, baselines_df))
            table.append(
                alerts_df.join(table.read_beside(alerts_df), "load_id", "left_anti"),
                batch_id,
            )

    run_available_now(
        loads_df.select("load_id", "instrument", "date", "close", "rate"),
        path,
        process_batch,
    )
    return table.read()


STREAM_DROP_REDELIVERIES_SQL = "SELECT DISTINCT * FROM quote_loads"

STREAM_MOVE_ALERTS_SQL = f"""
WITH {DAILY_PRICES_CTE},
loads AS (
    SELECT DISTINCT load_id, instrument, date, coalesce(close, rate) AS value,
           CAST(date AT TIME ZONE 'UTC' AS DATE) AS day
    FROM quote_loads WHERE date IS NOT NULL AND isfinite(value) AND value > 0
)
SELECT load_id, l.instrument, l.date, l.value, d.date AS baseline_date, d.value AS baseline,
       l.value / d.value - 1 AS change
FROM loads l ASOF JOIN daily d ON l.instrument = d.instrument AND l.day > d.day
WHERE abs(change) > 0.02::DOUBLE
"""
