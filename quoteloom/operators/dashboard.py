"""Build the dashboard datasets: formatted items, section headers and the history export.

Items and headers are built from the output of ``snapshot.get_headline_records``. Each record
carries its own label, so a missing instrument cannot misalign subsequent labels. The record count
is bounded by the board's row count, so records are coalesced to one partition and one output file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    sort_array,
    struct,
    when,
)

from quoteloom.catalog import PRICE_FIELDS
from quoteloom.functions.formatting import format_two_decimals
from quoteloom.functions.utc import day_text
from quoteloom.sources.board import Board

# These sections list every instrument, with a placeholder for those that have no quote.
PLACEHOLDER_SECTIONS = ("grains", "commodities")
PLACEHOLDER = " -"

# This section shows a date on each item instead of in its header.
UNDATED_SECTION = "interest_rate"


def items(records_df: DataFrame) -> DataFrame:
    """Return the labelled and formatted items of all sections, in display order."""
    is_present = col("present")
    return (
        records_df.filter(is_present | col("section").isin(*PLACEHOLDER_SECTIONS))
        .select(
            "instrument",
            "section",
            "display_rank",
            "label",
            when(~is_present, PLACEHOLDER).alias("placeholder"),
            *_formatted_price_columns(),
            "volume",
            "rate",
            when(expr("present AND family = 'rate'"), day_text("date")).alias(
                "date_text"
            ),
        )
        .coalesce(1)
        .orderBy("display_rank", "instrument")
    )


def build_section_headers(records_df: DataFrame) -> DataFrame:
    """Return each section's title, date, units and no-data flag, in display order.

    The date is the first non-null item date in the section, which is not necessarily the latest.
    Units are only populated for the currency section.
    """
    sections_df = (
        records_df.coalesce(1)
        .groupBy("section")
        .agg(
            count_if("present").alias("n_present"),
            expr("bool_or(family = 'fx') AS has_currencies"),
            sort_array(
                collect_list(
                    struct(
                        "display_rank",
                        "instrument",
                        "section_title",
                        "date",
                        "unit_name",
                    )
                )
            ).alias("items"),
        )
    )
    section = col("section")
    first_date = "get(array_compact(items.date), 0)"
    units = array_distinct(array_remove("items.unit_name", ""))
    return sections_df.orderBy("items").select(
        "section",
        get("items.section_title", 0).alias("title"),
        "n_present",
        (expr("n_present = 0") & ~section.isin(*PLACEHOLDER_SECTIONS)).alias("no_data"),
        when(section != UNDATED_SECTION, day_text(first_date)).alias("date_text"),
        when(col("has_currencies"), array_join(units, ", ")).alias("units"),
    )


def format_history(quotes_df: DataFrame, board: Board) -> DataFrame:
    """Format every quote for display; instruments not on the board use their name as the label."""
    return board.annotate(quotes_df, "label").select(
        "id",
        coalesce("label", "instrument").alias("label"),
        day_text("date").alias("date_text"),
        *_formatted_price_columns(),
        "volume",
        "rate",
    )


def _formatted_price_columns() -> list[Column]:
    return [format_two_decimals(field).alias(f"{field}_text") for field in PRICE_FIELDS]
