"""Parse and serialize the document store's export format: one Extended JSON line per quote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quoteloom.catalog import NUMBER_FIELDS
from quoteloom.functions import extended_json
from quoteloom.operators.store import DETAIL_FIELDS

DOCUMENT_STATUSES = ("ok", "malformed", "bad_value")

# The parser for each ``stored_quotes`` column after the id.
_FIELD_PARSERS = {
    "instrument": extended_json.as_text,
    "date": extended_json.as_instant,
    **dict.fromkeys(NUMBER_FIELDS, extended_json.as_number),
    **dict.fromkeys(("unit_name", *DETAIL_FIELDS), extended_json.as_text),
    "created_at": extended_json.as_instant,
}

# These parsers also take the value as text, which is extracted once in an earlier projection.
_FIELD_FORMATTERS = {
    extended_json.as_number: extended_json.number_text,
    extended_json.as_instant: extended_json.instant_text,
}

QUOTE_COLUMNS = ("id", *_FIELD_PARSERS)


def serialize_documents(quotes_df: DataFrame) -> DataFrame:
    """Serialize quotes to ``collection, line``. The JSON omits the instrument and null fields."""
    document = struct(
        extended_json.to_canonical_id(col("id")).alias("_id"),
        extended_json.to_canonical_timestamp(col("date")).alias("date"),
        *(
            extended_json.to_canonical_number(col(name)).alias(name)
            for name in NUMBER_FIELDS
        ),
        "unit_name",
        *DETAIL_FIELDS,
        extended_json.to_canonical_timestamp(col("created_at")).alias("created_at"),
    )
    line = to_json(document, {"ignoreNullFields": "true"})
    return quotes_df.select(col("instrument").alias("collection"), line.alias("line"))


def validate_documents(lines_df: DataFrame) -> DataFrame:
    """Parse ``file, collection, line`` rows into stored quote columns and a validation ``status``.

    The status is ``malformed`` if the line is not exactly one JSON object or has a duplicate key,
    ``bad_value`` if a timestamp or number cannot be parsed, and ``ok`` otherwise. Values may use
    any representation, and unknown keys are ignored. A missing instrument defaults to the
    collection name. The raw ``line`` is kept only for invalid rows.
    """
    # The parser ignores trailing content, so detect it by appending a sentinel no line can forge.
    sentinel = xxhash64("line")
    wrapped_json = try_parse_json(
        concat(lit("["), "line", lit(","), sentinel, lit("]"))
    )
    is_object = col("line").rlike(r"\A\s*\{")
    is_single_value = try_variant_get("sealed", "$[1]", "long") == sentinel
    document = when(
        is_object & is_single_value, try_variant_get("sealed", "$[0]", "variant")
    )

    raw_cols = {
        name: extended_json.get_json_field(col("document"), name)
        for name in ("_id", *_FIELD_PARSERS)
    }
    text_cols, parsed_cols = {}, {}
    for name, parser in _FIELD_PARSERS.items():
        value = col(f"given_{name}")
        if parser in _FIELD_FORMATTERS:
            text_cols[f"text_{name}"] = _FIELD_FORMATTERS[parser](value)
            parsed_cols[name] = parser(value, col(f"text_{name}"))
        else:
            parsed_cols[name] = parser(value)
    parse_errors = (
        extended_json.is_present(col(f"given_{name}")) & isnull(name)
        for name in _FIELD_PARSERS
    )
    status = when(isnull("document"), "malformed").when(
        greatest(*parse_errors), "bad_value"
    )
    return (
        lines_df.withColumn("sealed", wrapped_json)
        .withColumn("document", document)
        .withColumns({f"given_{name}": value for name, value in raw_cols.items()})
        .withColumns(text_cols)
        .withColumns(parsed_cols | {"id": extended_json.parse_id(col("given__id"))})
        .withColumn("status", status.otherwise("ok"))
        .withColumn("instrument", coalesce("instrument", "collection"))
        .selectExpr(
            "file", "if(status = 'ok', NULL, line) AS line", "status", *QUOTE_COLUMNS
        )
    )
