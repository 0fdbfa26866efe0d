"""Shared definitions of quote fields, record families and dashboard sections."""

PRICE_FIELDS = ("close", "open", "high", "low")
NUMBER_FIELDS = (*PRICE_FIELDS, "volume", "rate")
QUOTE_FIELDS = (*NUMBER_FIELDS, "unit_name")

# Sort key for an instrument's quotes: date (nulls first), with the unique id as a tiebreaker.
QUOTE_ORDER = ("date", "id")

# Quote fields exposed by each record family.
FAMILY_FIELDS = {
    "ohlcv": (*PRICE_FIELDS, "volume"),
    "ohlc": PRICE_FIELDS,
    "fx": ("rate", "unit_name"),
    "rate": ("rate",),
}

# Value columns of the wide currency family table. Its section name is defined by the board.
CURRENCIES = ("usd", "jpy", "eur", "cny")

# Value columns of the family tables for all other sections.
SECTION_COLUMNS = {
    "stock": ("sp500", "dow_jones", "nasdaq", "kospi", "kosdaq"),
    "grains": ("rice", "wheat", "corn", "coffee", "sugar"),
    "commodities": ("gold", "silver", "copper", "crude_oil", "brent_oil"),
    "commodities_index": ("dxy", "vix"),
    "interest_rate": ("kor_base_rate", "us_fed_rate"),
}

# All indicators, in display order.
INDICATORS = (
    *CURRENCIES,
    *(name for names in SECTION_COLUMNS.values() for name in names),
)


def get_family_columns(section: str) -> tuple[str, ...]:
    """Return the value columns of a section's family table."""
    return SECTION_COLUMNS.get(section, CURRENCIES)
