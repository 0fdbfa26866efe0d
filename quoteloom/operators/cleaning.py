"""Validate and deduplicate stored quotes, splitting them into uploadable and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from quoteloom.catalog import NUMBER_FIELDS
from quoteloom.functions.numbers import finite_or_null
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import newest

VALIDATION_ERRORS = ("no_date", "no_value", "bad_range")
QUOTE_STATUSES = ("clean", *VALIDATION_ERRORS, "superseded")

_DEDUP_KEY = ("date", "instrument")


def validate_quotes(quotes_df: DataFrame) -> DataFrame:
    """Null out non-finite numbers and set ``status`` to the first validation error, if any.

    The errors are ``no_date``, ``no_value`` (both close and rate are null) and ``bad_range`` (high
    below low, or a negative volume). Zero and negative prices are valid.
    """
    finite_cols = {field: finite_or_null(field) for field in NUMBER_FIELDS}
    error_sql = """
        CASE WHEN date IS NULL THEN 'no_date'
             WHEN close IS NULL AND rate IS NULL THEN 'no_value'
             WHEN high < low OR volume < 0 THEN 'bad_range'
        END
    """
    return quotes_df.withColumns(finite_cols).withColumn("status", expr(error_sql))


def clean_quotes(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by instrument and date, keeping the one with the highest id.

    Each result has status ``clean``, and ``n_versions`` counts the valid quotes for its key.
    """
    valid_df = validated_df.filter("status IS NULL").drop("status")
    latest_df = newest(valid_df, _DEDUP_KEY, ["id"], n_versions=count("*"))
    return latest_df.withColumn("status", lit("clean")).select(
        *validated_df.columns, "n_versions"
    )


def rejected_quotes(validated_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the invalid quotes and the duplicates ``superseded`` by a clean quote.

    ``clean_df`` should be materialized. Only its few rows that had duplicates are joined.
    """
    duplicate_keys_df = clean_df.filter("n_versions > 1").selectExpr(
        *_DEDUP_KEY, "id AS winner"
    )
    superseded_df = (
        join_lookup(
            validated_df.filter("status IS NULL"), duplicate_keys_df, _DEDUP_KEY
        )
        .filter("id < winner")
        .withColumn("status", lit("superseded"))
    )
    return validated_df.filter("status IS NOT NULL").union(
        superseded_df.select(*validated_df.columns)
    )
