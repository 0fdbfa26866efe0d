"""Align many indicators on the union of their dates, forward-filling missing values."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    isnotnull,
    last,
    lit,
    max_by,
    nvl2,
)

from quoteloom.functions.numbers import finite_or_null
from quoteloom.operators.chunks import Chunks
from quoteloom.sources.scratch import materialize


def build_aligned_panel(
    tables: Iterable[DataFrame], indicators: Sequence[str]
) -> DataFrame:
    """Return one row per date in the wide ``tables``, with each indicator's latest finite value.

    Multiple values on one date resolve to the maximum. ``n_observed`` counts the indicators
    observed on that exact date, and ``oldest_date`` is the date of the stalest value in the row.
    The tables are unioned and aggregated rather than joined, so duplicate dates do not fan out.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, True), tables)
    max_values = (F.max(finite_or_null(name)).alias(name) for name in indicators)
    observations = materialize(
        unioned.filter("date IS NOT NULL").groupBy("date").agg(*max_values)
    )

    chunks = Chunks.of(observations, None, ["date"])
    observed_dates = {
        f"{name}_date": nvl2(name, "date", lit(None)) for name in indicators
    }
    rows = chunks.assign(observations).withColumns(observed_dates)
    chunk_aggs = {f"last_{name}": max_by(name, f"{name}_date") for name in indicators}
    chunk_aggs |= {f"last_{name}": F.max(name) for name in observed_dates}
    fill_columns = [*indicators, *observed_dates]
    prior_chunks = chunks.earlier()
    prior_values = {
        f"earlier_{name}": last(f"last_{name}", True).over(prior_chunks)
        for name in fill_columns
    }
    running_window = chunks.window("date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns(
        {
            name: last(name, ignorenulls=True).over(running_window)
            for name in fill_columns
        }
        | {"n_observed": sum(isnotnull(name).cast("int") for name in indicators)}
    )
    filled_values = {name: coalesce(name, f"earlier_{name}") for name in fill_columns}
    oldest_date = array_min(array(*observed_dates)).alias("oldest_date")
    panel = chunks.carry(rows, chunk_aggs, prior_values).withColumns(filled_values)
    return panel.select("date", *indicators, "n_observed", oldest_date)
