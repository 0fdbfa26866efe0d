"""Calendar operators for quotes: gap filling, snapshots, month ends, OHLC bars and validity periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    datediff,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
)

from quoteloom.catalog import PRICE_FIELDS
from quoteloom.functions.numbers import (
    FAMILY_VALUE,
    QUOTE_VALUE,
    finite_or_null,
    is_finite,
)
from quoteloom.functions.utc import day_start, subtract_hours, utc_day, utc_month
from quoteloom.operators.chunks import CHUNK, Chunks
from quoteloom.operators.daily import daily_window, get_latest_per_day
from quoteloom.operators.latest import newest
from quoteloom.sources.board import Board


def lookback_cutoff(df: DataFrame, days: int) -> Column:
    """Return the timestamp ``days`` before the latest date, as a literal that allows scan pruning."""
    (cutoff_micros,) = df.select(
        unix_micros(subtract_hours("max(date)", 24 * days))
    ).first()
    return timestamp_micros(lit(cutoff_micros).cast("long"))


def fill_calendar(daily_df: DataFrame) -> DataFrame:
    """Return a row for every calendar day from each instrument's first daily value to its last.

    For days that were not ``observed``, ``carried`` is the forward-filled value and
    ``interpolated`` is the linear interpolation between the surrounding observed days.
    """
    window = daily_window()
    spans = daily_df.withColumns(
        {
            "span": coalesce(datediff(lead("day").over(window), "day"), lit(1)),
            "next_value": lead("value").over(window),
        }
    )
    return spans.selectExpr("*", "explode(sequence(0, span - 1)) AS step").selectExpr(
        "instrument",
        "date_add(day, step) AS day",
        "step = 0 AS observed",
        "value AS carried",
        "if(step = 0, value, value + (next_value - value) * step / span) AS interpolated",
    )


def snapshot_history(quotes: DataFrame, board: Board) -> DataFrame:
    """Return each board instrument's latest quote as of each day's end, over the board's date range."""
    dated_df = board.keep(quotes).filter("date IS NOT NULL")
    daily_closes = get_latest_per_day(
        dated_df.select("instrument", "date", "id", "close", "rate")
    )
    all_days = dated_df.select(
        sequence(utc_day("min(date)"), utc_day("max(date)"))
    ).scalar()
    date_spine = board.frame.select(
        "instrument", "family", all_days.alias("days")
    ).select("instrument", "family", explode("days").alias("day"))
    quote = expr(f"nvl2(id, struct(id, date, {FAMILY_VALUE} AS value), NULL)")
    return (
        date_spine.join(daily_closes, ["instrument", "day"], "left")
        .withColumn("latest", last(quote, ignorenulls=True).over(daily_window()))
        .select("instrument", "day", "latest.*")
        .withColumn("age_days", datediff("day", utc_day("date")))
    )


def point_in_time_month_ends(quotes: DataFrame) -> DataFrame:
    """Return each instrument's latest quote at every month end, using only quotes ingested by then.

    ``cutoff`` is the start of the following month. A month end is ``restated`` if a late-arriving
    quote would have superseded the selected one.
    """
    dated_df = quotes.filter("date IS NOT NULL")
    last_month = dated_df.select(utc_month("max(date)")).scalar()
    candidates = dated_df.groupBy(
        "instrument",
        utc_month("date").alias("dated_in"),
        utc_month("greatest(date, created_at)").alias("known_in"),
    ).agg(expr(f"max(struct(date, id, {QUOTE_VALUE} AS value)) AS quote"))

    # In hindsight a quote is effective from the month of its date, but it is known only once ingested.
    monthly_updates = (
        candidates.selectExpr("*", "explode(array(dated_in, known_in)) AS month")
        .repartition("instrument")
        .groupBy("instrument", "month")
        .agg(
            expr("max(quote) FILTER (WHERE month = known_in) AS known"),
            expr("max(quote) AS hindsight"),
        )
    )
    running_window = Window.partitionBy("instrument").orderBy("month")
    states = monthly_updates.withColumns(
        {
            "known": F.max("known").over(running_window),
            "hindsight": F.max("hindsight").over(running_window),
            "until": least(
                add_months(lead("month").over(running_window), -1), last_month
            ),
        }
    )
    return (
        states.filter("known IS NOT NULL AND month <= until")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, month)))) AS step"
        )
        .select(
            "instrument",
            day_start("add_months(month, step + 1)").alias("cutoff"),
            "known.id",
            "known.date",
            "known.value",
            expr("known.id <> hindsight.id AS restated"),
        )
    )


def build_ohlc_bars(quotes: DataFrame) -> DataFrame:
    """Build OHLC bars for every UTC day, week (starting Monday), month and year.

    Quotes must have four finite prices and are deduplicated by instrument and date, keeping the
    highest id. Coarser bars are rolled up from the daily bars, which are shuffled once for all grains.
    """
    valid_df = quotes.filter("date IS NOT NULL")
    for field in PRICE_FIELDS:
        valid_df = valid_df.filter(is_finite(field))
    valid_df = valid_df.select(
        "instrument",
        "date",
        "id",
        *PRICE_FIELDS,
        finite_or_null("volume").alias("volume"),
    )
    deduped_df = newest(valid_df, ["date", "instrument"], ["id"])
    daily_bars = _roll_up(
        deduped_df.withColumns({"day": utc_day("date"), "n": lit(1)}), ["day"], "date"
    )
    stacked_bars = daily_bars.repartition("instrument").selectExpr(
        "*",
        """stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'),
                    'year', trunc(day, 'year')) AS (grain, period_start)""",
    )
    return _roll_up(stacked_bars, ["grain", "period_start"], "day")


def _roll_up(bars: DataFrame, period_columns: list[str], order: str) -> DataFrame:
    return bars.groupBy("instrument", *period_columns).agg(
        min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n").alias("n"),
    )


def build_rate_periods(quotes: DataFrame) -> DataFrame:
    """Build one validity period (SCD Type 2) for each run of equal rates in an instrument's quotes.

    Quotes with a finite rate are deduplicated by instrument and date, keeping the highest id.
    """
    rates = quotes.select("instrument", "date", "id", "rate")
    rates = rates.filter("date IS NOT NULL").filter(is_finite("rate"))
    chunks = Chunks.of(rates, "instrument", ["date"])
    runs = _find_runs_in_chunks(
        chunks.assign(newest(rates, ["date", "instrument"], ["id"])), chunks
    )
    return _merge_runs_across_chunks(runs)


def _find_runs_in_chunks(rates: DataFrame, chunks: Chunks) -> DataFrame:
    window = chunks.window("date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = rates.withColumns(
        {
            "previous": lag("rate").over(window),
            "place": row_number().over(window),
            "size": count("*").over(unbounded_window),
        }
    ).filter("previous IS DISTINCT FROM rate")
    return run_starts.withColumns(
        {
            "valid_to": lead("date").over(window),
            "next_place": lead("place").over(window),
        }
    ).selectExpr(
        "instrument",
        CHUNK,
        "date AS valid_from",
        "valid_to",
        "rate",
        "previous",
        "coalesce(next_place, size + 1) - place AS n",
    )


def _merge_runs_across_chunks(runs: DataFrame) -> DataFrame:
    """Merge runs that span chunk boundaries.

    Only a chunk's first and last runs can cross a boundary; the rest stay partitioned by chunk.
    """
    partition_key = expr(f"if(previous IS NULL OR valid_to IS NULL, -1, {CHUNK})")
    window = Window.partitionBy("instrument", "lane").orderBy("valid_from")
    linked_runs = runs.withColumn("lane", partition_key).withColumns(
        {
            "previous": coalesce("previous", lag("rate").over(window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    return (
        linked_runs.withColumn(
            "period", expr("count_if(previous <> rate)").over(window)
        )
        .groupBy("instrument", "lane", "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            expr("min_by(rate, valid_from) AS rate"),
            expr("min_by(rate - previous, valid_from) AS step"),
            expr("sum(n) AS n"),
        )
        .drop("lane", "period")
    )
