"""Expressions for handling missing or non-finite numbers and selecting a quote's value."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from quoteloom.catalog import FAMILY_FIELDS

# A quote's value: QUOTE_VALUE if the family is unknown, FAMILY_VALUE given a ``family`` column.
QUOTE_VALUE = "coalesce(close, rate)"
FAMILY_VALUE = "if(family IN ('fx', 'rate'), rate, close)"


def is_finite(number: str) -> Column:
    """Check that the number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(f"abs({number}) < double('Infinity')")


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), expr(number))


def min_max_scale_sql(number: str, low: str, high: str) -> str:
    """Build SQL that scales a number from [``low``, ``high``] to [0, 1], or 0.5 for equal bounds.

    Operands are halved first so that subtracting very large values does not overflow.
    """
    scaled = f"({number} / 2 - {low} / 2) / ({high} / 2 - {low} / 2)"
    return f"if({low} / 2 < {high} / 2, {scaled}, 0 * {number} + 0.5)"


def mask_field_by_family(field: str) -> Column:
    """Return a quote field, or null if the row's ``family`` does not expose it."""
    families = ", ".join(
        f"'{name}'" for name, fields in FAMILY_FIELDS.items() if field in fields
    )
    return expr(f"if(family IN ({families}), {field}, NULL)")
