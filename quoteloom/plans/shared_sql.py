"""SQL fragments shared by the plans' queries."""

from collections.abc import Sequence
from itertools import product

from quoteloom.catalog import CURRENCIES, SECTION_COLUMNS

# The currency table's name comes from the board, so queries that read it must look it up first.
SET_CURRENCY_SECTION_SQL = (
    "SET VARIABLE currencies = (SELECT min(section) FROM board WHERE family = 'fx');"
)
CURRENCY_SECTION = "getvariable('currencies')"
CURRENCY_TABLE = f"query_table('wide_' || {CURRENCY_SECTION})"

# One (section name as a SQL expression, table, value columns) tuple per section.
FAMILY_TABLES = (
    (CURRENCY_SECTION, CURRENCY_TABLE, CURRENCIES),
    *(
        (f"'{name}'", f"wide_{name}", columns)
        for name, columns in SECTION_COLUMNS.items()
    ),
)

LATEST_QUOTES_CTE = """
latest AS (
    SELECT * FROM stored_quotes
    QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY date DESC NULLS LAST, id DESC) = 1
)"""

VALUED_QUOTES_CTE = """
valued AS (
    SELECT instrument, date, id, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
           coalesce(close, rate) AS value
    FROM stored_quotes
    WHERE date IS NOT NULL AND isfinite(coalesce(close, rate))
)"""

DAILY_VALUES_CTE = f"""{VALUED_QUOTES_CTE},
daily AS (
    SELECT * FROM valued
    QUALIFY row_number() OVER (PARTITION BY instrument, day ORDER BY date DESC, id DESC) = 1
)"""

DAILY_PRICES_CTE = f"""{VALUED_QUOTES_CTE},
daily AS (
    SELECT * FROM valued WHERE value > 0
    QUALIFY row_number() OVER (PARTITION BY instrument, day ORDER BY date DESC, id DESC) = 1
)"""

DAILY_RETURNS_CTE = f"""{DAILY_PRICES_CTE},
returns AS (
    SELECT instrument, day,
           ln(value / lag(value) OVER (PARTITION BY instrument ORDER BY day)) AS log_return
    FROM daily
    QUALIFY log_return IS NOT NULL
)"""

# All stored quote columns, with timestamps floored to the document store's millisecond precision.
TRUNCATE_TO_MILLIS_SQL = """* REPLACE (
    date - to_microseconds((epoch_us(date) % 1000 + 1000) % 1000) AS date,
    created_at - to_microseconds((epoch_us(created_at) % 1000 + 1000) % 1000) AS created_at
)"""

# Aggregate expressions over the output of ``column_pairs_sql``.
CORRELATION_SQL = (
    "count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r"
)


def finite_columns_sql(columns: Sequence[str]) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def with_null_row_sql(table: str) -> str:
    """Build a subquery that appends an all-null row to ``table``."""
    return f"(FROM {table} UNION ALL BY NAME SELECT NULL AS date)"


def line_series_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query that unpivots ``columns`` into ``date, series, value``."""
    return " UNION ALL ".join(
        f"SELECT date, '{name}' AS series, if(isfinite({name}), {name}, NULL) AS value FROM {table}"
        for name in columns
    )


def column_pairs_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query that explodes rows by column pair; ``x, y`` are null unless both are finite."""
    return " UNION ALL ".join(
        f"""SELECT date, '{x}' AS var_x, '{y}' AS var_y, {i < j} AS in_order,
                   if(isfinite({x}) AND isfinite({y}), {x}, NULL) AS x,
                   if(isfinite({x}) AND isfinite({y}), {y}, NULL) AS y
            FROM {table}""" for (i, x), (j, y) in product(enumerate(columns), repeat=2)
    )


def correlation_cells_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query for pairwise correlations as ``var_x, var_y, n, r, label``."""
    return f"""
        SELECT var_x, var_y, {CORRELATION_SQL}, printf('%.2f', r) AS label
        FROM ({column_pairs_sql(with_null_row_sql(table), columns)}) GROUP BY var_x, var_y
    """


def correlation_matrix_sql(table: str, columns: Sequence[str]) -> str:
    """Build a query for the correlation matrix: ``variable`` plus one column per input column."""
    pivot_exprs = ", ".join(
        f"max(r) FILTER (var_y = '{name}') AS {name}" for name in columns
    )
    return f"SELECT var_x AS variable, {pivot_exprs} FROM ({correlation_cells_sql(table, columns)}) GROUP BY 1"
