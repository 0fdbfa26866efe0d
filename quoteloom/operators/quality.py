"""Data quality checks for the quote store: collection health, gaps and price spikes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    isnull,
    lag,
    lead,
    reverse,
    sort_array,
    when,
)

from quoteloom.catalog import QUOTE_ORDER
from quoteloom.functions.numbers import QUOTE_VALUE, is_finite
from quoteloom.functions.utc import subtract_hours, utc_day
from quoteloom.operators.chunks import CHUNK, Chunks
from quoteloom.operators.daily import daily_window, select_quote_values
from quoteloom.sources.scratch import materialize

# Epoch for weekday indices.
_FIRST_MONDAY = "DATE '0001-01-01'"


def compute_collection_health(
    quotes: DataFrame,
    instruments: DataFrame,
    late_hours: int = 48,
    stale_hours: int = 168,
) -> DataFrame:
    """Compute row counts, issue counts and freshness per instrument that is listed or has quotes.

    A quote is late if it was stored more than ``late_hours`` after its date. A collection is stale
    if its last date is more than ``stale_hours`` behind the latest date in the store.
    """
    per_date = quotes.groupBy("instrument", "date").agg(
        count("*").alias("n"),
        count_if(is_finite(QUOTE_VALUE)).alias("n_valued"),
        count_if(col("date") < subtract_hours("created_at", late_hours)).alias(
            "n_late"
        ),
    )
    count_exprs = {
        "n": "sum(n)",
        "n_undated": "sum(if(date IS NULL, n, 0))",
        "n_no_value": "sum(n - n_valued)",
        "n_repeats": "sum(if(date IS NULL, 0, n - 1))",
        "n_late": "sum(n_late)",
    }
    per_instrument = per_date.groupBy("instrument").agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.max("date").alias("last_date"),
    )
    freshness_cutoff = quotes.select(subtract_hours("max(date)", stale_hours)).scalar()
    status = when(F.expr("n = 0"), "empty").when(
        col("last_date") >= freshness_cutoff, "fresh"
    )
    return (
        instruments.selectExpr("instrument", "true AS listed")
        .join(per_instrument, "instrument", "full")
        .fillna({"listed": False, **dict.fromkeys(count_exprs, 0)})
        .withColumn("status", status.otherwise("stale"))
    )


def find_missing_weekday_runs(quotes: DataFrame) -> DataFrame:
    """Find runs of weekdays with no finite value between each instrument's first and last day.

    Friday and Monday count as consecutive, even if there is a quote on the weekend between them.
    """
    window = daily_window()
    observed_days = (
        select_quote_values(quotes)
        .select("instrument", utc_day("date").alias("day"))
        .distinct()
    )
    is_endpoint = isnull(lag("day").over(window)) | isnull(lead("day").over(window))
    gap_bounds = observed_days.withColumn("is_end", is_endpoint).filter(
        "weekday(day) < 5 OR is_end"
    )
    return (
        gap_bounds.withColumn("next_day", lead("day").over(window))
        .filter("next_day IS NOT NULL")
        .withColumns(
            {"start": _weekday_index("day + 1"), "stop": _weekday_index("next_day")}
        )
        .filter("start < stop")
        .select(
            "instrument",
            _date_from_weekday_index("start").alias("first_day"),
            _date_from_weekday_index("stop - 1").alias("last_day"),
            F.expr("int(stop - start) AS n_days"),
        )
    )


def _weekday_index(day_sql: str) -> Column:
    days_since_epoch = f"datediff({day_sql}, {_FIRST_MONDAY})"
    return F.expr(f"{days_since_epoch} DIV 7 * 5 + least({days_since_epoch} % 7, 5)")


def _date_from_weekday_index(index_sql: str) -> Column:
    return F.expr(
        f"date_add({_FIRST_MONDAY}, int(({index_sql}) DIV 5 * 7 + ({index_sql}) % 5))"
    )


def detect_price_spikes(
    quotes: DataFrame, radius: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Return quotes whose close differs from the rolling median by over a relative ``tolerance``.

    The median covers the quote and up to ``radius`` quotes on either side; for an even count it is
    the lower of the two middle values.
    """
    closes = quotes.select("id", "instrument", "date", "close")
    closes = closes.filter("date IS NOT NULL").filter(is_finite("close"))
    chunks = Chunks.of(closes, "instrument", QUOTE_ORDER)
    candidates = materialize(_find_spike_candidates(closes, chunks, radius, tolerance))
    with_neighbours = chunks.carry(
        candidates,
        {
            "head": F.expr(
                "max(array_prepend(after, close)) FILTER (WHERE size(before) = 0)"
            ),
            "tail": F.expr(
                "max(array_prepend(before, close)) FILTER (WHERE size(after) = 0)"
            ),
        },
        {
            "far_before": flatten(
                reverse(collect_list("tail").over(chunks.earlier(radius)))
            ),
            "far_after": flatten(
                reverse(collect_list("head").over(chunks.later(radius)))
            ),
        },
    )
    neighbour_closes = (
        F.expr(f"slice({side} || coalesce(far_{side}, array()), 1, {radius})")
        for side in ("before", "after")
    )
    return (
        with_neighbours.withColumn(
            "around", sort_array(concat(array("close"), *neighbour_closes))
        )
        .selectExpr(
            *closes.columns, "around[int((size(around) - 1) DIV 2)] AS local_median"
        )
        .filter(_exceeds_tolerance_sql("local_median", tolerance))
    )


def _find_spike_candidates(
    closes: DataFrame, chunks: Chunks, radius: int, tolerance: float
) -> DataFrame:
    """Pre-filter to possible spikes, adding the closes ``before`` and ``after``, nearest first.

    The median is one of the window's values, so a quote within tolerance of all its neighbours
    cannot be a spike. Quotes near a chunk boundary are always kept, because some of their
    neighbours may be in other chunks.
    """
    window = chunks.window(*QUOTE_ORDER)
    offsets = range(1, radius + 1)
    lags = {f"before_{offset}": lag("close", offset).over(window) for offset in offsets}
    leads = {
        f"after_{offset}": lead("close", offset).over(window) for offset in offsets
    }
    any_exceeds_sql = " OR ".join(
        _exceeds_tolerance_sql(name, tolerance) for name in lags | leads
    )
    return (
        chunks.assign(closes)
        .withColumns(lags | leads)
        .filter(f"({any_exceeds_sql}) IS NOT FALSE")
        .select(
            *closes.columns,
            CHUNK,
            array_compact(array(*lags)).alias("before"),
            array_compact(array(*leads)).alias("after"),
        )
    )


def _exceeds_tolerance_sql(level: str, tolerance: float) -> str:
    return f"abs(close - {level}) > {tolerance}D * abs({level})"
