"""Price trend reports: returns, moving averages, ranges, drawdowns, top movers and indices."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import events, smoothing, trends
from quoteloom.operators.daily import (
    get_daily_prices,
    daily_returns,
    get_daily_values,
    select_quote_values,
)
from quoteloom.plans.shared_sql import (
    DAILY_PRICES_CTE,
    DAILY_RETURNS_CTE,
    DAILY_VALUES_CTE,
    VALUED_QUOTES_CTE,
)
from quoteloom.sources.tables import read_quotes, read_table

POLICY_RATES = ("KOR_BASE_RATE", "US_FED_RATE")


def daily_change_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change, moving averages and rolling volatility per instrument."""
    return trends.compute_rolling_metrics(
        get_daily_prices(read_quotes(spark, data_dir))
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and a trend signal (MACD) for each daily series."""
    return smoothing.compute_exponential_trend(
        get_daily_values(read_quotes(spark, data_dir))
    )


def trailing_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's high, low and change over the year ending at its latest quote."""
    return trends.compute_trailing_range(
        select_quote_values(read_quotes(spark, data_dir))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates."""
    return trends.compute_max_drawdown(get_daily_prices(read_quotes(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per section and day."""
    prices_df = get_daily_prices(read_quotes(spark, data_dir))
    return trends.rank_top_movers(prices_df, read_table(spark, data_dir, "instruments"))


def section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight daily index, with advance and decline counts, for each section."""
    returns_df = daily_returns(read_quotes(spark, data_dir))
    return trends.compute_section_index(
        returns_df, read_table(spark, data_dir, "instruments")
    )


def rate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's raw and drift-adjusted returns after every policy rate change."""
    return events.compute_post_event_returns(read_quotes(spark, data_dir), POLICY_RATES)


DAILY_CHANGE_AND_TREND_SQL = f"""
WITH {DAILY_PRICES_CTE},
changes AS (
    SELECT instrument, day, value, value / lag(value) OVER history - 1 AS change,
           row_number() OVER history AS seen
    FROM daily WINDOW history AS (PARTITION BY instrument ORDER BY day)
)
SELECT instrument, day, value, change,
       CASE WHEN seen >= 5 THEN avg(value) OVER (history ROWS 4 PRECEDING) END AS mean_5,
       CASE WHEN seen >= 30 THEN avg(value) OVER (history ROWS 29 PRECEDING) END AS mean_30,
       CASE WHEN seen > 30 THEN stddev_samp(change) OVER (history ROWS 29 PRECEDING)
       END AS volatility_30
FROM changes WINDOW history AS (PARTITION BY instrument ORDER BY day)
"""

EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE {DAILY_VALUES_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY day) AS step FROM daily
),
smoothed(instrument, step, day, value, ema_12, ema_26, trend_signal) AS (
    SELECT instrument, step, day, value, value, value, 0::DOUBLE FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.instrument, n.step, n.day, n.value,
           ema_12 + 2 / 13 * (n.value - ema_12) AS fast,
           ema_26 + 2 / 27 * (n.value - ema_26) AS slow,
           trend_signal + 2 / 10 * (fast - slow - trend_signal)
    FROM smoothed s JOIN numbered n ON n.instrument = s.instrument AND n.step = s.step + 1
)
SELECT instrument, day, value, ema_12, ema_26, ema_12 - ema_26 AS trend, trend_signal FROM smoothed
"""

TRAILING_YEAR_RANGE_SQL = f"""
WITH {VALUED_QUOTES_CTE},
recent AS (
    SELECT * FROM valued
    QUALIFY date >= max(date) OVER (PARTITION BY instrument) - INTERVAL 8760 HOURS
)
SELECT instrument, max(date) AS last_date, count(*) AS n,
       first(value ORDER BY date, id) AS first_value, last(value ORDER BY date, id) AS last_value,
       min(value) AS low_value, max(value) AS high_value,
       first(date ORDER BY value, date DESC) AS low_date,
       last(date ORDER BY value, date) AS high_date,
       CASE WHEN first_value > 0 THEN last_value / first_value - 1 END AS change
FROM recent GROUP BY instrument
"""

MAX_DRAWDOWN_SQL = f"""
WITH {DAILY_PRICES_CTE},
falls AS (
    SELECT instrument, day, max(value) OVER (PARTITION BY instrument ORDER BY day) AS peak,
           1 - value / peak AS drawdown
    FROM daily
),
worst AS (
    SELECT instrument, drawdown, peak, CASE WHEN drawdown > 0 THEN day END AS trough_day FROM falls
    QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY drawdown DESC, day) = 1
)
SELECT instrument, drawdown, max(day) FILTER (day < trough_day AND value = peak) AS peak_day,
       trough_day, min(day) FILTER (day > trough_day AND value >= peak) AS recovery_day
FROM worst JOIN daily USING (instrument) GROUP BY instrument, drawdown, trough_day
"""

TOP_MOVERS_SQL = f"""
WITH {DAILY_PRICES_CTE},
changes AS (
    SELECT *, value / lag(value) OVER (PARTITION BY instrument ORDER BY day) - 1 AS change
    FROM daily
)
SELECT section, day, if(change > 0, 'up', 'down') AS side,
       row_number() OVER (PARTITION BY section, day, side
                          ORDER BY abs(change) DESC, instrument)::INT AS place,
       instrument, value, change
FROM changes JOIN instruments USING (instrument) WHERE change <> 0 QUALIFY place <= 5
"""

SECTION_INDEX_SQL = f"""
WITH {DAILY_RETURNS_CTE}
SELECT section, day, count(*) AS n, count(*) FILTER (log_return > 0) AS n_up,
       count(*) FILTER (log_return < 0) AS n_down, avg(log_return) AS mean_return,
       100 * exp(sum(avg(log_return)) OVER (PARTITION BY section ORDER BY day)) AS index_level
FROM returns JOIN instruments USING (instrument) GROUP BY section, day
"""

RATE_CHANGE_IMPACT_SQL = f"""
WITH {DAILY_VALUES_CTE},
changes AS (
    SELECT instrument AS policy, day AS event_day,
           value - lag(value) OVER (PARTITION BY instrument ORDER BY day) AS step
    FROM daily WHERE instrument IN {POLICY_RATES} QUALIFY step <> 0
),
prices AS (
    SELECT instrument, day, value, row_number() OVER (PARTITION BY instrument ORDER BY day) AS k
    FROM daily WHERE instrument NOT IN {POLICY_RATES} AND value > 0
),
starts AS (
    SELECT policy, event_day, step, instrument, max(k) AS k, arg_max(value, k) AS value
    FROM changes JOIN prices ON day < event_day AND day >= event_day - 7 GROUP BY ALL
)
SELECT policy, event_day, s.instrument, horizon, step, e.day AS end_day,
       ln(e.value / s.value) AS move, move - horizon * ln(s.value / b.value) / 30 AS excess
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM starts) s
JOIN prices e ON e.instrument = s.instrument AND e.k = s.k + horizon
LEFT JOIN prices b ON b.instrument = s.instrument AND b.k = s.k - 30
"""
