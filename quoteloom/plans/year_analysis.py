"""Trailing-year analysis of currency rates and metal prices.

The two family tables are joined on date, filtered to the 365 days up to the latest currency rate,
and interpolated. Correlations, summary statistics and chart data are derived from the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from quoteloom.catalog import CURRENCIES
from quoteloom.functions.numbers import finite_or_null, min_max_scale_sql
from quoteloom.operators import charts
from quoteloom.operators.calendar import lookback_cutoff
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.correlation import correlation_cells, correlation_matrix
from quoteloom.operators.interpolation import interpolate, with_position
from quoteloom.operators.joins import colocated_join, skew_join
from quoteloom.operators.line_simplification import CANVAS_SIZE, simplify_lines
from quoteloom.operators.statistics import describe
from quoteloom.plans import shared_sql
from quoteloom.sources.families import (
    currency_section,
    read_family,
    read_newest_part,
    get_family_table,
)
from quoteloom.sources.scratch import materialize, create_scratch_folder
from quoteloom.sources.tables import write_table, write_tables

YEAR_DAYS = 365
METALS = ("gold", "silver", "copper")
SERIES = (*CURRENCIES, *METALS)

# Chart resolution: points per downsampled line, and hexagonal bins across a scatter plot.
LINE_POINTS = 200
HEXAGONS_ACROSS = 30

# Dates are not unique, so the values break ties to keep row positions deterministic.
ROW_ORDER = ("date", *SERIES)

# Scan row IDs from both sides of the join. They let even exact duplicates be split across chunks.
_PLACES = ("rate_place", "metal_place")
_FULL_ORDER = (*ROW_ORDER, *_PLACES)


def year_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis, interpolating only once, and return the correlation matrix.

    Writes ``year_interpolated``, ``year_heat_map``, ``year_correlation``, ``year_statistics``,
    ``year_lines``, ``year_scatter`` and ``year_histograms``. Also writes ``year_simplified_lines``
    and ``year_density``, which are small enough to plot regardless of input size.
    """
    prefix = f"{output_dir or create_scratch_folder(spark)}/year"
    year_df = write_table(interpolate_year(spark, data_dir), f"{prefix}_interpolated")
    cells_df = write_table(correlation_cells(year_df, SERIES), f"{prefix}_heat_map")
    matrix_df = correlation_matrix(cells_df, SERIES)
    write_tables(
        spark,
        {
            f"{prefix}_correlation": matrix_df,
            f"{prefix}_statistics": describe(year_df, SERIES),
            f"{prefix}_lines": charts.line_series(year_df, SERIES),
            f"{prefix}_scatter": charts.scatter_points(year_df, SERIES),
            f"{prefix}_histograms": charts.histograms(year_df, SERIES),
            f"{prefix}_simplified_lines": _simplify_year_lines(year_df),
            f"{prefix}_density": charts.scatter_density(
                year_df, SERIES, HEXAGONS_ACROSS
            ),
        },
    )
    return matrix_df


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency rates for the 365 days up to the latest rate, both bounds inclusive."""
    section = currency_section(spark, data_dir)
    return read_family(
        spark, data_dir, section, since=_year_start(spark, data_dir, section)
    )


def fx_commodity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trailing year's currency rates and metal prices on date, sorted by date."""
    return _read_joined_year(spark, data_dir).drop(*_PLACES).orderBy(*ROW_ORDER)


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row number, in date order, to the joined data."""
    return with_position(*_read_chunked_year(spark, data_dir), _FULL_ORDER).drop(
        *_PLACES
    )


def interpolate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the joined data by linear interpolation over row position."""
    return interpolate(*_read_chunked_year(spark, data_dir), _FULL_ORDER, SERIES).drop(
        *_PLACES
    )


def corr_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing year's pairwise correlations in long format, labelled for a heat map."""
    return correlation_cells(interpolate_year(spark, data_dir), SERIES)


def corr_matrix_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing year's Pearson correlation matrix of currency rates and metal prices."""
    return correlation_matrix(corr_long(spark, data_dir), SERIES)


def describe_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each series."""
    return describe(materialize(interpolate_year(spark, data_dir)), SERIES)


def series_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for the trailing year's currency rates."""
    return charts.line_series(interpolate_year(spark, data_dir), CURRENCIES)


def series_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for the trailing year's metal prices."""
    return charts.line_series(interpolate_year(spark, data_dir), METALS)


def series_simplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 200 points while preserving its shape."""
    return _simplify_year_lines(materialize(interpolate_year(spark, data_dir)))


def pair_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the scatter matrix, which plots every series against every other."""
    return charts.scatter_points(interpolate_year(spark, data_dir), SERIES)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scatter matrix points in hexagonal bins, 30 across each plot."""
    year_df = materialize(interpolate_year(spark, data_dir))
    return charts.scatter_density(year_df, SERIES, HEXAGONS_ACROSS)


def pair_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histograms for the diagonal of the scatter matrix."""
    return charts.histograms(materialize(interpolate_year(spark, data_dir)), SERIES)


def _simplify_year_lines(year_df: DataFrame) -> DataFrame:
    lines_df = year_df.unpivot(["pos", "date"], list(SERIES), "series", "value")
    return simplify_lines(lines_df, LINE_POINTS)


def _year_start(spark: SparkSession, data_dir: str, section: str) -> Column:
    return lookback_cutoff(read_newest_part(spark, data_dir, section), YEAR_DAYS)


def _read_joined_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trailing year's currency rates and metal prices on date.

    Duplicate dates fan out in the join, so even a few hundred rows can make a date a hot key.
    """
    fx_section = currency_section(spark, data_dir)
    start = _year_start(spark, data_dir, fx_section)
    sides = {fx_section: CURRENCIES, "commodities": METALS}
    rates_df, metals_df = (
        read_family(spark, data_dir, section, since=start).select(
            "date",
            *(finite_or_null(name).alias(name) for name in columns),
            monotonically_increasing_id().alias(row_id_col),
        )
        for (section, columns), row_id_col in zip(sides.items(), _PLACES, strict=True)
    )
    fx_buckets, metal_buckets = (
        get_family_table(spark, data_dir, name).buckets() for name in sides
    )
    if fx_buckets and fx_buckets == metal_buckets:
        return colocated_join(rates_df, metals_df, ["date"])
    return skew_join(rates_df, metals_df, ["date"], closely=True)


def _read_chunked_year(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Chunks]:
    joined_df = materialize(_read_joined_year(spark, data_dir))
    return joined_df, Chunks.of(joined_df, None, _FULL_ORDER)


_TRAILING = f"""
SELECT * FROM {shared_sql.CURRENCY_TABLE} QUALIFY date + INTERVAL 8760 HOURS >= max(date) OVER ()
"""

_JOINED = f"""
SELECT date, {shared_sql.finite_columns_sql(SERIES)}
FROM ({_TRAILING}) JOIN wide_commodities USING (date)
"""

_NUMBERED = f"""
SELECT *, row_number() OVER (ORDER BY {" NULLS FIRST, ".join(ROW_ORDER)} NULLS FIRST) - 1 AS pos
FROM ({_JOINED})
"""

TRAILING_WINDOW_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + _TRAILING

FX_COMMODITY_JOIN_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + _JOINED

ROW_POSITION_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + _NUMBERED


def _interpolated_sql(name: str) -> str:
    y0 = f"arg_max({name}, pos) OVER back"
    y1 = f"arg_min({name}, pos) OVER ahead"
    x0 = f"max(pos) FILTER ({name} NOT NULL) OVER back"
    x1 = f"min(pos) FILTER ({name} NOT NULL) OVER ahead"
    return f"coalesce({name}, {y0} + ({y1} - {y0}) * (pos - {x0}) / ({x1} - {x0}), {y0}) AS {name}"


_INTERPOLATED = f"""
SELECT date, {", ".join(map(_interpolated_sql, SERIES))}, pos FROM ({_NUMBERED})
WINDOW back AS (ORDER BY pos), ahead AS (ORDER BY pos DESC)
"""

INTERPOLATE_YEAR_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + _INTERPOLATED

_WITH_YEAR = f"{shared_sql.SET_CURRENCY_SECTION_SQL} WITH RECURSIVE filled AS MATERIALIZED ({_INTERPOLATED})"

CORR_LONG_SQL = f"{_WITH_YEAR} {shared_sql.correlation_cells_sql('filled', SERIES)}"

CORR_MATRIX_YEAR_SQL = (
    f"{_WITH_YEAR} {shared_sql.correlation_matrix_sql('filled', SERIES)}"
)

_STATISTICS = {
    "count": "count({})::DOUBLE",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "25%": "quantile_cont({}, 0.25)",
    "50%": "quantile_cont({}, 0.5)",
    "75%": "quantile_cont({}, 0.75)",
    "max": "max({})",
}

DESCRIBE_YEAR_SQL = _WITH_YEAR + " UNION ALL ".join(
    f"""SELECT '{label}' AS statistic, {aggregate.format("COLUMNS(* EXCLUDE (date, pos))")}
        FROM filled"""
    for label, aggregate in _STATISTICS.items()
)

SERIES_FX_SQL = f"{_WITH_YEAR} {shared_sql.line_series_sql('filled', CURRENCIES)}"

SERIES_COMMODITIES_SQL = f"{_WITH_YEAR} {shared_sql.line_series_sql('filled', METALS)}"

_CANVAS_PLACES = ", ".join(
    f"""floor({min_max_scale_sql(value, f"min({value}) OVER line", f"max({value}) OVER line")}
              * {CANVAS_SIZE})::HUGEINT AS {axis}"""
    for axis, value in (("x", "epoch_us(date)::DOUBLE"), ("y", "value"))
)

SERIES_SIMPLIFIED_SQL = f"""
{_WITH_YEAR},
placed AS (
    SELECT series, pos, date, value, {_CANVAS_PLACES},
           pos - min(pos) OVER line AS k, count(*) OVER line AS n
    FROM (UNPIVOT filled ON {", ".join(SERIES)} INTO NAME series VALUE value)
    WINDOW line AS (PARTITION BY series)
),
points AS MATERIALIZED (
    SELECT *, CASE WHEN n <= {LINE_POINTS} THEN k WHEN k = n - 1 THEN {LINE_POINTS - 1}
                   ELSE (k * {LINE_POINTS - 2} + n - 3) // (n - 2) END AS bucket
    FROM placed
),
ahead AS MATERIALIZED (
    SELECT series, bucket - 1 AS bucket, count(*) AS size, sum(x) AS sum_x, sum(y) AS sum_y
    FROM points GROUP BY ALL
),
kept AS (
    SELECT series, pos, date, value, bucket, x, y FROM points WHERE bucket = 0
    UNION ALL
    SELECT p.series, p.pos, p.date, p.value, p.bucket, p.x, p.y
    FROM kept a JOIN points p ON p.series = a.series AND p.bucket = a.bucket + 1
    LEFT JOIN ahead c ON c.series = p.series AND c.bucket = p.bucket
    QUALIFY row_number() OVER (PARTITION BY p.series ORDER BY
        abs((sum_x - size * a.x) * (p.y - a.y) - (sum_y - size * a.y) * (p.x - a.x)) DESC,
        p.pos) = 1
)
SELECT series, pos, date, value FROM kept
"""

PAIR_SCATTER_SQL = f"""
{_WITH_YEAR}
SELECT date, var_x, var_y, x, y FROM ({shared_sql.column_pairs_sql("filled", SERIES)})
WHERE var_x <> var_y AND x IS NOT NULL
"""

PAIR_DENSITY_SQL = f"""
{_WITH_YEAR},
ranges AS (
    SELECT series, min(value) AS low, max(value) AS high
    FROM ({shared_sql.line_series_sql("filled", SERIES)}) GROUP BY series
),
placed AS (
    SELECT var_x, var_y, a AS across, b AS up,
           {min_max_scale_sql("x", "a.low", "a.high")} * 30 AS u,
           {min_max_scale_sql("y", "b.low", "b.high")} * 17 AS v,
           floor(u + 0.5) AS u0, least(floor(u), 29) + 0.5 AS u1,
           floor(v + 0.5) AS v0, least(floor(v), 16) + 0.5 AS v1,
           (u - u0) * (u - u0) + 3 * (v - v0) * (v - v0)
               < (u - u1) * (u - u1) + 3 * (v - v1) * (v - v1) AS is_even,
           (2 * if(is_even, u0, u1))::INT AS cell_x, (2 * if(is_even, v0, v1))::INT AS cell_y
    FROM ({shared_sql.column_pairs_sql("filled", SERIES)})
    JOIN ranges a ON a.series = var_x JOIN ranges b ON b.series = var_y
    WHERE var_x <> var_y AND x IS NOT NULL
)
SELECT var_x, var_y, cell_x, cell_y, across.low + (across.high - across.low) * cell_x / 60 AS x,
       up.low + (up.high - up.low) * cell_y / 34 AS y, count(*) AS n
FROM placed GROUP BY ALL
"""

PAIR_HISTOGRAM_SQL = f"""
{_WITH_YEAR},
lines AS ({shared_sql.line_series_sql(shared_sql.with_null_row_sql("filled"), SERIES)}),
ranges AS (
    SELECT series, if(min(value) < max(value), 0, 0.5) AS margin,
           coalesce(min(value), 0.5) - margin AS low, coalesce(max(value), 0.5) + margin AS high
    FROM lines GROUP BY series
),
bins AS (
    SELECT series, bin::INT AS bin, low + bin * ((high - low) / 10) AS lower_bound,
           if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_bound
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
)
SELECT series, bin, lower_bound, upper_bound,
       count(*) FILTER (value >= lower_bound AND (value < upper_bound OR bin = 9)) AS n
FROM bins JOIN lines USING (series) GROUP BY ALL
"""
