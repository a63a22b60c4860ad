"""Arithmetic on amounts that never raises and never yields null, NaN or infinity.

Arguments are column names or SQL expressions. Each function is applied to many columns at once,
and one parsed expression is much cheaper to build than a tree of Column calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, excluding it too."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite_or_zero_sql(value: str) -> str:
    """Return SQL that casts `value` to double, replacing null, NaN and infinity with 0."""
    return f"if({is_finite_sql(value)}, double({value}), 0D)"


def signed_log(amount: str) -> Column:
    """Compute sign(x) * ln(1 + |x|), which reduces skew and keeps losses negative."""
    finite_sql = finite_or_zero_sql(amount)
    return expr(f"signum({finite_sql}) * log1p(abs({finite_sql}))")


def percent_of(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if undefined."""
    return expr(finite_or_zero_sql(f"try_divide({numerator}, {denominator}) * 100"))


def percent_growth(amount: str, previous: str) -> Column:
    """Return the percentage change from `previous` (-10 to 5 gives -150), or 0 if undefined."""
    return expr(finite_or_zero_sql(f"(try_divide({amount}, {previous}) - 1) * 100"))
