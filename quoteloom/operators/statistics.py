"""Summary statistics: exact (never sorting a whole series in one task) and sketch-based."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    xxhash64,
    year,
)

from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.utc import format_month, utc_day, utc_month
from quoteloom.operators.correlation import append_null_row
from quoteloom.operators.selection import Selection, detect_long_series
from quoteloom.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
ESTIMATED_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}

# KLL sketches of this size have a rank error below 0.2% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_048

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The pandas-style row labels of ``describe``, mapped to their source columns.
DESCRIBE_ROWS = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
}


def summarize(
    df: DataFrame, key: str, value: str, selection: Selection | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each key's finite values.

    ``n_missing`` counts null and non-finite values. Quartiles use linear interpolation.

    Spark's ``percentile`` holds all of a key's values in one task's memory, so it is used only for
    short series. Long series are sketched in the same pass, and a second pass selects their
    quartiles. ``df`` should therefore be a stored table.
    """
    spark = df.sparkSession
    probabilities = list(QUARTILES.values())
    selection = selection or Selection.of(spark, probabilities)
    values = df.select(key, finite_or_null(value).alias("value"))
    long_keys = detect_long_series(values, key)
    long_key_flags = broadcast(
        spark.createDataFrame(long_keys).withColumn("is_long", lit(True))
    )
    summary = materialize(
        values.join(long_key_flags, key, "left")
        .groupBy(key)
        .agg(
            expr("count(value) AS n"),
            expr("count(*) - count(value) AS n_missing"),
            expr("avg(value) AS mean"),
            expr(
                "if(min(value) = max(value) AND count(value) > 1, 0, std(value)) AS std"
            ),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            percentile(expr("if(is_long, NULL, value)"), probabilities).alias(
                "quartiles"
            ),
            selection.brackets(expr("if(is_long, value, NULL)")).alias("brackets"),
        )
    )
    if len(long_keys):
        sketches = summary.where("brackets IS NOT NULL").select(key, "n", "brackets")
        summary = summary.join(
            broadcast(selection.select(values, key, sketches)), key, "left"
        )
        summary = summary.withColumn("quartiles", coalesce("quartiles", "quantiles"))
    quartiles = (
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    moments = ("n", "n_missing", "mean", "std")
    return summary.select(key, *moments, "min_value", *quartiles, "max_value")


def describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``summarize`` to columns of a stored table, returning one row per ``statistic``."""
    values = append_null_row(table).unpivot([], list(columns), "series", "value")
    summary = summarize(values, "series", "value")
    labelled = summary.select(
        "series",
        *(
            col(name).cast("double").alias(label)
            for label, name in DESCRIBE_ROWS.items()
        ),
    )
    return (
        labelled.unpivot("series", list(DESCRIBE_ROWS), "statistic", "figure")
        .repartition(1)
        .groupBy("statistic")
        .pivot("series", list(columns))
        .agg(first("figure"))
        .sortWithinPartitions(
            array_position(lit(list(DESCRIBE_ROWS)), col("statistic"))
        )
    )


def estimate_quantiles(values: DataFrame) -> DataFrame:
    """Estimate quartiles and tail quantiles of ``value`` per instrument, by UTC year and overall.

    The overall row has the period ``all``. Each value is added to one yearly sketch. Sketches are
    merged across tasks and then across years, so no series is ever sorted.
    """
    yearly = values.groupBy("instrument", year(utc_day("date")).alias("year")).agg(
        expr("min(value) AS least"),
        expr("max(value) AS greatest"),
        expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    probabilities = lit(list(ESTIMATED_QUANTILES.values()))
    return (
        yearly.groupingSets(
            [("instrument", "year"), ("instrument",)], "instrument", "year"
        )
        .agg(
            expr("min(least) AS min_value"),
            expr("max(greatest) AS max_value"),
            expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .withColumn(
            "estimates", kll_sketch_get_quantile_double("sketch", probabilities)
        )
        .selectExpr(
            "instrument",
            "coalesce(string(year), 'all') AS period",
            "kll_sketch_get_n_double(sketch) AS n",
            "min_value",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ),
            "max_value",
        )
    )


def estimate_coverage(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count dated quotes and estimate distinct instruments and observations by section and month.

    Total rows have ``all`` as the section, the period or both. Quotes are pre-aggregated to one
    sketch per instrument and month, which avoids hot keys in the join.
    """
    monthly = (
        quotes.where("date IS NOT NULL")
        .groupBy(utc_month("date").alias("month"), "instrument")
        .agg(
            expr("count(*) AS n"),
            hll_sketch_agg(xxhash64("instrument", "date"), DISTINCT_SKETCH_BITS).alias(
                "dates"
            ),
        )
    )
    enriched = monthly.join(instruments, "instrument", "left").withColumns(
        {
            "section": expr("coalesce(section, 'unlisted')"),
            "period": format_month(col("month")),
        }
    )
    instrument_sketch = hll_sketch_agg(xxhash64("instrument"), DISTINCT_SKETCH_BITS)
    return (
        enriched.cube("section", "period")
        .agg(
            F.sum("n").alias("n_quotes"),
            hll_sketch_estimate(instrument_sketch).alias("n_instruments"),
            hll_sketch_estimate(hll_union_agg("dates")).alias("n_observations"),
        )
        .fillna("all", ["section", "period"])
    )
