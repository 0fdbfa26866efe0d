"""Bivariate aggregates that return null for constant input instead of an error or rounding noise.

Both columns must be null in the same rows. Constant columns are detected by comparing min and max,
because a variance merged from partial aggregates may not be exactly zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def pearson_corr(x: str, y: str) -> Column:
    """Compute the Pearson correlation, clamped to [-1, 1].

    Spark's built-in ``corr`` fails on constant columns in ANSI mode.
    """
    r = f"try_divide(covar_pop(`{x}`, `{y}`), stddev_pop(`{x}`) * stddev_pop(`{y}`))"
    return expr(
        f"if({_is_non_constant_sql(x)} AND {_is_non_constant_sql(y)}, sign({r}) * least(abs({r}), 1), NULL)"
    )


def slope(x: str, y: str) -> Column:
    """Compute the slope of the least-squares regression of ``y`` on ``x``, with an intercept."""
    return expr(
        f"if({_is_non_constant_sql(x)}, try_divide(covar_pop(`{x}`, `{y}`), var_pop(`{x}`)), NULL)"
    )


def _is_non_constant_sql(col_name: str) -> str:
    return f"min(`{col_name}`) < max(`{col_name}`)"
