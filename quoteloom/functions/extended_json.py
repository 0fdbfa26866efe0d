"""Parse canonical, relaxed or legacy Extended JSON, and serialize to the canonical format.

Parsers take a VARIANT, which preserves the input's structure, and return null for missing or
malformed values. Serializers return a value to pass to ``to_json`` and propagate nulls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    struct,
    timestamp_micros,
    to_json,
    to_variant_object,
    try_multiply,
    try_variant_get,
    unix_millis,
    when,
)

from quoteloom.functions.parsing import parse_decimal, parse_instant, parse_integer

_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def get_json_field(document: Column, name: str, data_type: str = "variant") -> Column:
    """Extract a field from a JSON object and cast it to ``data_type``."""
    return try_variant_get(document, f"$['{name}']", data_type)


def is_present(value: Column) -> Column:
    """Check that the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Cast to string. Non-string values are returned as their JSON text."""
    return value.try_cast("string")


def parse_id(value: Column) -> Column:
    """Extract the hex string from ``{"$oid": ...}``, or cast any other id to string."""
    return coalesce(get_json_field(value, "$oid", "string"), as_text(value))


def number_text(value: Column) -> Column:
    """The text in ``$numberDouble`` or ``$numberDecimal``, or else the value's own JSON."""
    return coalesce(_extract_number(value, "Double", "Decimal"), to_json(value))


def as_number(value: Column, text: Column) -> Column:
    """A bare number, or one in ``$numberDouble``, ``$numberDecimal``, ``$numberLong`` or the like.

    A bare string or truth value is no number, though a plain cast would take it for one. ``text``
    is the value's ``number_text``. It is used several times, so it should be a column of its own.
    """
    float_text = _extract_number(value, "Double", "Decimal")
    return coalesce(
        parse_decimal(text),
        parse_integer(_extract_number(value, "Long", "Int")).cast("double"),
        when(float_text.isin(*_NON_FINITE_LITERALS), float_text).cast("double"),
    )


def instant_text(value: Column) -> Column:
    """Extract the string in ``{"$date": {"$numberLong": ...}}``, or else the JSON of ``$date``."""
    date = get_json_field(value, "$date")
    return coalesce(_extract_number(date, "Long"), to_json(date))


def as_instant(value: Column, text: Column) -> Column:
    """Parse ``{"$date": ...}`` from an ISO 8601 string or epoch milliseconds (wrapped or plain).

    ``text`` is the value's ``instant_text`` and should be projected as a separate column.
    """
    from_millis = timestamp_micros(try_multiply(parse_integer(text), lit(1_000)))
    return coalesce(from_millis, parse_instant(as_text(get_json_field(value, "$date"))))


def to_canonical_id(identifier: Column) -> Column:
    """Wrap a 24-digit hex id as ``{"$oid": ...}``. Any other id remains a string."""
    is_object_id = identifier.rlike(r"\A[0-9a-fA-F]{24}\z")
    object_id = to_variant_object(struct(identifier.alias("$oid")))
    return when(is_object_id, object_id).otherwise(identifier.cast("variant"))


def to_canonical_number(number: Column) -> Column:
    """``{"$numberDouble": ...}``, which keeps NaN, the infinities and every digit."""
    return _wrap_in_struct("$numberDouble", number.cast("string"))


def to_canonical_timestamp(timestamp: Column) -> Column:
    """Wrap a timestamp as ``{"$date": {"$numberLong": ...}}``, floored to epoch milliseconds."""
    return _wrap_in_struct(
        "$date", _wrap_in_struct("$numberLong", unix_millis(timestamp).cast("string"))
    )


def _extract_number(value: Column, *suffixes: str) -> Column:
    return coalesce(
        *(get_json_field(value, f"$number{suffix}", "string") for suffix in suffixes)
    )


def _wrap_in_struct(key: str, value: Column) -> Column:
    return when(value.isNotNull(), struct(value.alias(key)))
