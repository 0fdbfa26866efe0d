"""Price formatting that matches the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's formatters either round a double's shortest decimal representation or round half to even.
# The dashboard rounds the exact binary value, so cents are computed with integer arithmetic: the
# fraction is split into two 30-bit halves, each of which can be multiplied by 100 without overflow.
_CENTS_SQL = """(
    floor({size}) * 100 + shiftright(
        floor(({size} - floor({size})) * pow(2, 30)) * 100
            + shiftright(floor(({size} - floor({size})) * pow(2, 60)) % shiftleft(1, 30) * 100, 30)
            + shiftleft(1, 29),
        30)
)"""
_REGULAR_FORMAT_SQL = (
    f"concat({_CENTS_SQL} DIV 100, '.', lpad({_CENTS_SQL} % 100, 2, '0'))"
)

# A double >= 2^53 is an integer m * 2^e with up to 309 digits. The digits are computed by doubling
# m e times in 18 limbs of 18 digits; a limb carries if and only if it is at least half the base.
_EXPONENT_SQL = "(int(log2({size})) - 53)"
_LARGE_FORMAT_SQL = """
    aggregate(
        array_repeat(2, {exponent}),
        array_append(array_repeat(0L, 17), bigint({size} / pow(2, greatest({exponent}, 0)))),
        (limbs, two) -> transform(limbs, (limb, i) ->
            limb * two % 1000000000000000000 + if(get(limbs, i + 1) >= 500000000000000000, 1, 0)),
        limbs -> trim(LEADING '0' FROM array_join(transform(limbs, n -> lpad(n, 18, '0')), ''))
    ) || '.00'
"""


def format_two_decimals(col_name: str) -> Column:
    """Format a double column with two decimal places and no thousands separators or exponent.

    Rounds the exact binary value, with ties away from zero: 1.005 becomes ``1.00``, 0.125 becomes
    ``0.13`` and -0.001 becomes ``-0.00``. Nulls are preserved; non-finite values are formatted as
    ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    magnitude = f"abs(`{col_name}`)"
    large_sql = _LARGE_FORMAT_SQL.format(
        size=magnitude, exponent=_EXPONENT_SQL.format(size=magnitude)
    )
    return expr(f"""
        if(`{col_name}` < 0, '-', '') || CASE
            WHEN {magnitude} < pow(2, 53) THEN {_REGULAR_FORMAT_SQL.format(size=magnitude)}
            WHEN {magnitude} < double('Infinity') THEN {large_sql}
            ELSE string({magnitude})
        END
    """)
