"""Instrument history reports: recent quotes, gap filling, point-in-time snapshots and OHLC bars."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import QUOTE_ORDER
from quoteloom.functions.numbers import QUOTE_VALUE
from quoteloom.operators import calendar
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.currencies import convert_to_krw
from quoteloom.operators.daily import get_daily_prices, get_daily_values
from quoteloom.operators.interpolation import interpolate
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import last_n_rows_per_key
from quoteloom.plans.shared_sql import DAILY_PRICES_CTE, DAILY_VALUES_CTE
from quoteloom.sources.board import read_board
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import read_quotes, read_table

DETAIL_CHART_QUOTES = 30


def last30_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 quotes per instrument for its chart, numbered from oldest to newest."""
    recent = last_n_rows_per_key(
        _read_quote_values(spark, data_dir),
        "instrument",
        QUOTE_ORDER,
        DETAIL_CHART_QUOTES,
    )
    return recent.select("instrument", "pos", "id", "date", "value")


def interpolate_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in every instrument's history by linear interpolation over row position."""
    dated_quotes = _read_quote_values(spark, data_dir).filter("date IS NOT NULL")
    chunks = Chunks.of(dated_quotes, "instrument", QUOTE_ORDER)
    return interpolate(
        dated_quotes, chunks, QUOTE_ORDER, ["value"], mark=True
    ).selectExpr("id", "instrument", "date", "pos", "value", "value_filled AS filled")


def calendar_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each instrument to a full daily calendar, filling in non-trading days."""
    return calendar.fill_calendar(get_daily_values(read_quotes(spark, data_dir)))


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the headline snapshot for every past calendar day."""
    return calendar.snapshot_history(
        read_quotes(spark, data_dir), read_board(spark, data_dir)
    )


def month_end_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time month-end values, flagging those restated by late-arriving quotes."""
    return calendar.point_in_time_month_ends(read_quotes(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price quotes into daily, weekly, monthly and yearly OHLC bars."""
    return calendar.build_ohlc_bars(read_quotes(spark, data_dir))


def policy_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse polled interest rates into validity periods, one per rate change (SCD Type 2)."""
    rate_instruments = (
        read_table(spark, data_dir, "instruments")
        .filter("family = 'rate'")
        .select("instrument")
    )
    observations = (
        read_quotes(spark, data_dir).select("instrument", "date", "id", "rate").dropna()
    )
    return calendar.build_rate_periods(
        join_lookup(observations, rate_instruments, ["instrument"])
    )


def prices_in_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each instrument's daily prices to KRW using the exchange rate as of that day."""
    prices = materialize(
        get_daily_prices(read_quotes(spark, data_dir)).drop("date", "id")
    )
    return convert_to_krw(prices, read_table(spark, data_dir, "instruments"))


def _read_quote_values(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_quotes(spark, data_dir)
    return quotes.selectExpr("id", "instrument", "date", f"{QUOTE_VALUE} AS value")


LAST30_PER_INSTRUMENT_SQL = """
WITH recent AS (
    SELECT * FROM stored_quotes
    QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY date DESC NULLS LAST, id DESC) <= 30
)
SELECT instrument,
       (row_number() OVER (PARTITION BY instrument ORDER BY date NULLS FIRST, id) - 1)::INT AS pos,
       id, date, coalesce(close, rate) AS value
FROM recent
"""

INTERPOLATE_PER_INSTRUMENT_SQL = """
WITH numbered AS (
    SELECT id, instrument, date,
           row_number() OVER (PARTITION BY instrument ORDER BY date, id) - 1 AS pos,
           CASE WHEN isfinite(coalesce(close, rate)) THEN coalesce(close, rate) END AS own
    FROM stored_quotes WHERE date IS NOT NULL
),
bounded AS (
    SELECT *, arg_max(own, pos) OVER back AS a, max(pos) FILTER (own NOT NULL) OVER back AS i,
              arg_min(own, pos) OVER ahead AS b, min(pos) FILTER (own NOT NULL) OVER ahead AS j
    FROM numbered
    WINDOW back AS (PARTITION BY instrument ORDER BY pos),
           ahead AS (PARTITION BY instrument ORDER BY pos DESC)
)
SELECT id, instrument, date, pos,
       CASE WHEN own NOT NULL THEN own
            ELSE coalesce(a + (b - a) * (pos - i) / (j - i), a) END AS value,
       own IS NULL AND a NOT NULL AS filled
FROM bounded
"""

CALENDAR_DAILY_FILL_SQL = f"""
WITH {DAILY_VALUES_CTE},
days AS (
    SELECT instrument, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day
    FROM daily GROUP BY instrument
)
SELECT d.instrument, d.day, a.day = d.day AS observed, a.value AS carried,
       CASE WHEN a.day = d.day THEN a.value
            ELSE a.value + (b.value - a.value) * (d.day - a.day) / (b.day - a.day)
       END AS interpolated
FROM days d
ASOF JOIN daily a ON d.instrument = a.instrument AND d.day >= a.day
ASOF JOIN daily b ON d.instrument = b.instrument AND d.day <= b.day
"""

SNAPSHOT_HISTORY_SQL = """
WITH closes AS (
    SELECT instrument, id, date, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN family IN ('fx', 'rate') THEN rate ELSE close END AS value
    FROM stored_quotes JOIN board USING (instrument) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument, day ORDER BY date DESC, id DESC) = 1
),
days AS (
    SELECT instrument, (SELECT min(day) FROM closes)
               + unnest((SELECT range(max(day) - min(day) + 1) FROM closes))::INT AS day
    FROM board
)
SELECT d.instrument, d.day, id, date, value, (d.day - c.day)::INT AS age_days
FROM days d ASOF LEFT JOIN closes c ON d.instrument = c.instrument AND d.day >= c.day
"""

MONTH_END_AS_KNOWN_SQL = """
WITH cutoffs AS (
    SELECT (unnest(generate_series(date_trunc('month', min(date) AT TIME ZONE 'UTC'),
                                   max(date) AT TIME ZONE 'UTC', INTERVAL 1 MONTH))
            + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS cutoff
    FROM stored_quotes
),
earlier AS (
    SELECT *, row_number() OVER (PARTITION BY instrument, cutoff ORDER BY date DESC, id DESC) AS age
    FROM stored_quotes JOIN cutoffs ON date < cutoff
)
SELECT instrument, cutoff, id, date, coalesce(close, rate) AS value, age > 1 AS restated
FROM earlier WHERE coalesce(created_at, date) < cutoff
QUALIFY age = min(age) OVER (PARTITION BY instrument, cutoff)
"""

PERIOD_BARS_SQL = """
WITH kept AS (
    SELECT * FROM stored_quotes
    WHERE date IS NOT NULL
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    QUALIFY id = max(id) OVER (PARTITION BY instrument, date)
)
SELECT instrument, grain, date_trunc(grain, date AT TIME ZONE 'UTC')::DATE AS period_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, sum(volume) FILTER (isfinite(volume)) AS volume, count(*) AS n
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM kept)
GROUP BY instrument, grain, period_start
"""

POLICY_RATE_PERIODS_SQL = """
WITH kept AS (
    SELECT instrument, date, rate FROM stored_quotes JOIN instruments USING (instrument)
    WHERE family = 'rate' AND date IS NOT NULL AND isfinite(rate)
    QUALIFY id = max(id) OVER (PARTITION BY instrument, date)
),
starts AS (
    SELECT *, lag(rate) OVER (PARTITION BY instrument ORDER BY date) AS previous,
           row_number() OVER (PARTITION BY instrument ORDER BY date DESC) AS remaining
    FROM kept QUALIFY rate IS DISTINCT FROM previous
)
SELECT instrument, date AS valid_from, lead(date) OVER periods AS valid_to, rate,
       rate - previous AS step, remaining - lead(remaining, 1, 0) OVER periods AS n
FROM starts WINDOW periods AS (PARTITION BY instrument ORDER BY date)
"""

PRICES_IN_WON_SQL = f"""
WITH {DAILY_PRICES_CTE},
priced AS (
    SELECT instrument, day, currency, value FROM daily LEFT JOIN instruments USING (instrument)
),
rates AS (FROM daily WHERE instrument IN ('USD', 'JPY', 'EUR', 'CNY'))
SELECT priced.*, if(currency = 'KRW', priced.day, rates.day) AS rate_day,
       priced.value * if(currency = 'KRW', 1, rates.value / if(currency = 'JPY', 100, 1))
           AS value_in_won
FROM priced ASOF LEFT JOIN rates ON currency = rates.instrument AND priced.day >= rates.day
"""
