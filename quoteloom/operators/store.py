"""Upsert loads into the quote store, and pivot the store into wide family tables.

A *write* is a stored quote, a load or a collected quote in the store's schema: the columns of
``stored_quotes`` plus its ``origin``. It carries every column needed to resolve conflicts, so
merging is associative and idempotent: batches may arrive out of order or be replayed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from quoteloom.catalog import NUMBER_FIELDS, QUOTE_FIELDS, QUOTE_ORDER
from quoteloom.functions.numbers import FAMILY_VALUE, finite_or_null
from quoteloom.functions.utc import JSON_TIMESTAMP_OPTIONS, day_start, utc_month
from quoteloom.operators.charts import line_series
from quoteloom.operators.cleaning import VALIDATION_ERRORS, validate_quotes
from quoteloom.operators.joins import merge
from quoteloom.operators.landing import LINE_STATUSES, check_lines, traced_lines
from quoteloom.operators.latest import latest_quotes, join_latest_quotes, newest
from quoteloom.operators.replies import REJECTION_REASONS, check_replies
from quoteloom.sources.board import Board

STORE_KEY_COLUMNS = ("instrument", "date")

# Write origins in ascending precedence, used to break ties between writes with the same timestamp.
ORIGINS = ("stored", "load", "reply", "landing")

DETAIL_FIELDS = ("type", "country", "source", "series_id")

# A candidate's status is either ``ok`` or the reason it was rejected.
CANDIDATE_STATUSES = (*LINE_STATUSES, *REJECTION_REASONS, *VALIDATION_ERRORS)


@dataclass(frozen=True)
class FeedSpec:
    """Maps the rows of a table to writes. All fields except ``origin`` are SQL expressions.

    ``number`` and ``place`` break ties between rows written at the same time. They are also used
    to generate an id for rows that have none.
    """

    origin: str
    written_at: str
    number: str | None = None
    place: str = "0"

    def id(self) -> Column:
        """Return an id of 24 hex digits, as in stored quotes, that sorts by ``number, place``."""
        if self.number is None:
            return col("id")
        unsigned_hex = f"lpad(hex({self.number} ^ shiftleft(1L, 63)), 16, '0')"
        origin_rank = ORIGINS.index(self.origin)
        return expr(
            f"'{origin_rank}' || {unsigned_hex} || lpad(hex({self.place}), 7, '0')"
        )

    def writes(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Convert all rows, even undated ones, to writes. Missing and non-finite fields are null."""

        def column_or_null(name: str, dtype: str, value: Column) -> Column:
            return (value if name in df.columns else lit(None).cast(dtype)).alias(name)

        return df.select(
            self.id().alias("id"),
            "instrument",
            (day_start("day") if "day" in df.columns else col("date")).alias("date"),
            *(
                column_or_null(name, "double", finite_or_null(name))
                for name in NUMBER_FIELDS
            ),
            *(
                column_or_null(name, "string", col(name))
                for name in ("unit_name", *DETAIL_FIELDS)
            ),
            expr(self.written_at).alias("created_at"),
            lit(self.origin).alias("origin"),
            lit(self.origin == "stored").alias("was_stored"),
            *extra_cols,
        )


STORED_FEED = FeedSpec("stored", "created_at")
REPLY_FEED = FeedSpec("reply", "fetched_at", "reply_id", "coalesce(place + 1, 0)")
LANDING_FEED = FeedSpec(
    "landing", "fetched_at", "coalesce(line_id, xxhash64(instrument, date))"
)
LANDING_FILE_FEED = FeedSpec(
    "landing", "fetched_at", "coalesce(run_id, xxhash64(file))", "line_no"
)

# The tables that can be merged into the store.
FEEDS = {
    "stored_quotes": STORED_FEED,
    "quote_store": STORED_FEED,
    "clean_store": STORED_FEED,
    "quote_loads": FeedSpec("load", "loaded_at", "load_id"),
    "price_history": REPLY_FEED,
    "rate_series": REPLY_FEED,
    "collected_quotes": LANDING_FEED,
    "landed_quotes": LANDING_FEED,
    "filed_quotes": FeedSpec("landing", "fetched_at", "xxhash64(file)", "line_no"),
    "ledger_quotes": LANDING_FILE_FEED,
}

# Unvalidated inputs: feed, parser, and SQL expressions for a parse failure's reason and raw content.
_BAD_LINE_EXPRS = ("nullif(status, 'ok')", "payload")
RAW_TABLES = {
    "stored_quotes": (
        STORED_FEED,
        lambda quotes: quotes,
        "string(NULL)",
        "string(NULL)",
    ),
    "provider_replies": (REPLY_FEED, check_replies, "reason", "text"),
    "landing_lines": (LANDING_FEED, check_lines, *_BAD_LINE_EXPRS),
    "landing": (
        LANDING_FILE_FEED,
        lambda lines: check_lines(traced_lines(lines)),
        *_BAD_LINE_EXPRS,
    ),
}


def last_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate by instrument and date, keeping the entire last write by time, origin, then id.

    ``was_stored`` is true if the stored quotes already contain that instrument and date.
    """
    ranked = writes.withColumn(
        "rank", array_position(lit(list(ORIGINS)), col("origin"))
    )
    precedence = ["created_at", "rank", "id"]
    latest = newest(
        ranked, ["date", "instrument"], precedence, was_stored=F.max("was_stored")
    )
    return latest.select(*writes.columns)


def with_merge_action(merged: DataFrame) -> DataFrame:
    """Label each row of the merged store with its merge ``action``: inserted, updated or kept."""
    action = (
        "if(origin = 'stored', 'kept', if(was_stored, 'updated', 'inserted')) AS action"
    )
    return merged.selectExpr(
        *STORE_KEY_COLUMNS, *QUOTE_FIELDS, "created_at AS written_at", action
    )


def validate_candidates(table: str, df: DataFrame) -> DataFrame:
    """Parse and validate the rows of one of the ``RAW_TABLES``, and return them as writes.

    Rejected rows have a ``reason`` and their ``content`` as text; both are null for valid rows.
    """
    feed, parse, reason, content = RAW_TABLES[table]
    error_cols = (expr(reason).alias("reason"), expr(content).alias("content"))
    validated = validate_quotes(feed.writes(parse(df), *error_cols))
    fields = struct(*STORE_KEY_COLUMNS, *QUOTE_FIELDS, *DETAIL_FIELDS, "created_at")
    quote_json = to_json(fields, JSON_TIMESTAMP_OPTIONS)
    content = when(isnotnull("reason"), col("content")).when(
        isnotnull("status"), quote_json
    )
    rejection_cols = {"content": content, "reason": coalesce("reason", "status")}
    return validated.withColumns(rejection_cols).drop("status")


def with_served_flag(merged: DataFrame, records: DataFrame) -> DataFrame:
    """Flag the rows of the merged store that are the board's headline ``records`` as ``served``."""
    served_keys = broadcast(records.selectExpr(*STORE_KEY_COLUMNS, "true AS served"))
    return merged.join(served_keys, list(STORE_KEY_COLUMNS), "left").selectExpr(
        *STORE_KEY_COLUMNS,
        *QUOTE_FIELDS,
        *DETAIL_FIELDS,
        "created_at AS written_at",
        "origin",
        "served IS NOT NULL AS served",
    )


def get_monthly_records(merged: DataFrame, board: Board) -> DataFrame:
    """Return the latest quote per board instrument and ``month``, with total and new date counts."""
    return newest(
        board.keep(merged).withColumn("month", utc_month("date")),
        ["month", "instrument"],
        QUOTE_ORDER,
        QUOTE_FIELDS,
        n_dates=expr("count(*)"),
        n_new=expr("count_if(NOT was_stored)"),
        previous_date=expr("max(date) FILTER (WHERE was_stored)"),
    )


def get_headlines_from_monthly(monthly: DataFrame, board: Board) -> DataFrame:
    """Roll up the output of ``get_monthly_records`` into headline records for the whole store."""
    totals = {"n_dates": F.sum("n_dates"), "n_new": F.sum("n_new")}
    latest = latest_quotes(monthly, **totals, previous_date=F.max("previous_date"))
    return join_latest_quotes(board.frame, latest)


def detect_revisions(quotes: DataFrame, loads: DataFrame) -> DataFrame:
    """Join stored quotes (``_x``) to loads (``_y``) on instrument and date.

    Null dates match each other. A pair is ``revised`` if any of its numeric fields differ.
    """
    pairs = merge(
        quotes.select(*STORE_KEY_COLUMNS, "id", *QUOTE_FIELDS),
        loads.select(*STORE_KEY_COLUMNS, "load_id", *QUOTE_FIELDS),
        STORE_KEY_COLUMNS,
    )
    unchanged = " AND ".join(f"{field}_x <=> {field}_y" for field in NUMBER_FIELDS)
    quote_cols = [f"{field}_{suffix}" for suffix in "xy" for field in QUOTE_FIELDS]
    return pairs.selectExpr(
        *STORE_KEY_COLUMNS,
        "id",
        "load_id",
        *quote_cols,
        f"NOT ({unchanged}) AS revised",
    )


def build_section_cells(quotes: DataFrame, board: Board) -> DataFrame:
    """Return one row per section and date, with its instruments' values in the array ``cells``.

    All sections share one shuffle, in which a row is no wider than the largest section. Among
    quotes with the same instrument and date, the highest id is kept even if its value is null.
    """

    def aggregate_cell(instruments: tuple[str | None, ...]) -> Column:
        matches_position = col("instrument").isin(
            [name for name in instruments if name is not None]
        )
        return F.max(when(matches_position, col("quote")))["value"]

    cells = array(*map(aggregate_cell, zip_longest(*board.sections.values())))
    return (
        _dated_values(quotes, board)
        .groupBy("date", "section")
        .agg(cells.alias("cells"))
    )


def cells_to_family_table(cells: DataFrame, board: Board, section: str) -> DataFrame:
    """Expand a section of ``build_section_cells`` into a date column and a column per instrument."""
    columns = (
        get("cells", index).alias(instrument.lower())
        for index, instrument in enumerate(board.sections[section])
    )
    return cells.filter(col("section") == section).select("date", *columns)


def family_table_to_cells(table: DataFrame, board: Board, section: str) -> DataFrame:
    """Convert a wide family table to section cells; the inverse of ``cells_to_family_table``."""
    padding = max(map(len, board.sections.values())) - len(board.sections[section])
    cells = array(*table.columns[1:], *[lit(None)] * padding)
    return table.select("date", lit(section).alias("section"), cells.alias("cells"))


def diff_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the differences between two ``build_section_cells`` outputs by section and month.

    A date counts as changed if any of its cells differs (null-safe), or if it had duplicate rows
    in ``before``. ``n_rows`` and ``value_sum`` describe ``after``.
    """
    old_cells = expr("if(count(*) = 1, first(cells), array()) AS former")
    joined = after.join(
        before.groupBy("date", "section").agg(old_cells), ["date", "section"], "full"
    )
    row_sum = "aggregate(cells, 0D, (total, cell) -> total + coalesce(cell, 0D))"
    return (
        joined.groupBy("section", utc_month("date").alias("month_start"))
        .agg(
            expr("count_if(former IS NULL) AS n_added"),
            expr("count_if(cells <> former) AS n_changed"),
            expr("count_if(cells IS NULL) AS n_removed"),
            expr("count(cells) AS n_rows"),
            expr(f"coalesce(sum({row_sum}), 0D) AS value_sum"),
        )
        .withColumn("differs", expr("n_added + n_changed + n_removed > 0"))
    )


def reconcile(
    quotes: DataFrame,
    board: Board,
    tables: Iterable[DataFrame],
    tolerance: float = 0.01,
) -> DataFrame:
    """Count, per instrument, the dates on which the store and the family ``tables`` agree or differ.

    Only finite values are compared. A date differs if any of its rows in the table deviates from
    the stored value by more than the relative ``tolerance``. The two sides are unioned and grouped
    instead of joined, so duplicate dates do not fan out.
    """
    values = _dated_values(quotes, board).drop("section")
    for table in tables:
        renames = {name: name.upper() for name in table.columns if name != "date"}
        cells = line_series(table.withColumnsRenamed(renames), list(renames.values()))
        cells = cells.toDF("date", "instrument", "cell")
        values = values.unionByName(cells, allowMissingColumns=True)
    comparisons = (
        values.filter("date IS NOT NULL")
        .groupBy("date", "instrument")
        .agg(
            *map(
                expr,
                ["max(quote).value AS stored", "min(cell) AS low", "max(cell) AS high"],
            )
        )
        .filter("coalesce(stored, low) IS NOT NULL")
        .withColumn(
            "difference", expr("greatest(abs(low - stored), abs(high - stored))")
        )
    )
    return comparisons.groupBy("instrument").agg(
        expr(f"count_if(difference <= {tolerance}D * abs(stored)) AS n_agreeing"),
        expr(f"count_if(difference > {tolerance}D * abs(stored)) AS n_differing"),
        expr("count_if(low IS NULL) AS n_only_in_store"),
        expr("count_if(stored IS NULL) AS n_only_in_table"),
        expr("max(difference) AS largest_difference"),
    )


def _dated_values(quotes: DataFrame, board: Board) -> DataFrame:
    """Return the board instruments' dated quotes, each as a ``quote`` struct of id and value."""
    dated = board.annotate(
        board.keep(quotes).filter("date IS NOT NULL"), "section", "family"
    )
    quote = struct("id", finite_or_null(FAMILY_VALUE).alias("value"))
    return dated.select("section", "instrument", "date", quote.alias("quote"))
