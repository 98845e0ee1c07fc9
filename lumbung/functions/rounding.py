"""Exact half-up rounding of ratios and means.

Rounding a double, or a decimal quotient Spark has already rounded to six
places, can land on the wrong side of a tie.  These helpers work on exact
integers instead: for a non-negative ratio n / d,

    round_half_up(n / d, k) = floor((2 * n * 10^k + d) / (2 * d)) / 10^k

Integer floor division is done on DECIMAL(38,0) values as (a - pmod(a, b)) / b,
which is exact.  Negative ratios round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0, b > 0, both exact integers."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def ratio_half_up(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """round_half_up((num / 10^num_scale) / den, digits) as a double; NULL when den is NULL or 0.

    ``num`` is an integer column, or a decimal column whose scale is ``num_scale``;
    ``den`` is a non-negative integer column.
    """
    n = (num * F.lit(10**num_scale)).cast(_INT) if num_scale else num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(2 * 10**digits) + d * F.lit(10**num_scale)
    b = d * F.lit(2 * 10**num_scale)
    q = _floor_div(a, F.when(b > 0, b))
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(10**digits)))


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 x part / whole, half-up to ``digits`` places."""
    return ratio_half_up(part * F.lit(100), whole, digits)


def guarded_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 x part / max(whole, 1), half-up to ``digits`` places."""
    return ratio_half_up(part * F.lit(100), F.greatest(whole, F.lit(1)), digits)


def mean_half_up(value_sum: Column, value_count: Column, digits: int, scale: int) -> Column:
    """Exact mean of a decimal column of scale ``scale`` from its sum and count, half-up."""
    return ratio_half_up(value_sum, value_count, digits, num_scale=scale)


def decimal_half_up(value: Column, digits: int) -> Column:
    """Half-up rounding of an exact decimal value, as a double."""
    return F.round(value, digits).cast("double")


def double_half_up(value: Column, digits: int) -> Column:
    """Half-up rounding of a double (used for correlation and fit outputs)."""
    return F.round(value, digits)


def ratio_half_up_sql(num: str, den: str, digits: int, num_scale: int = 0) -> str:
    """The same exact half-up rounding as ``ratio_half_up``, as a SQL expression (HUGEINT arithmetic)."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**digits} + {d} * {10**num_scale}) // (2 * {d} * {10**num_scale}))"
    return f"(CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END AS DOUBLE) / {10**digits})"


def guarded_percent_sql(part: str, whole: str, digits: int = 2) -> str:
    return ratio_half_up_sql(f"100 * ({part})", f"greatest({whole}, 1)", digits)


def percent_half_up_sql(part: str, whole: str, digits: int = 2) -> str:
    return ratio_half_up_sql(f"100 * ({part})", whole, digits)


def ratio_half_up_decimal(num: Column, den: Column, digits: int, num_scale: int = 0, precision: int = 38) -> Column:
    """``ratio_half_up`` as an exact DECIMAL(precision, digits) instead of a double."""
    n = (num * F.lit(10**num_scale)).cast(_INT) if num_scale else num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(2 * 10**digits) + d * F.lit(10**num_scale)
    b = d * F.lit(2 * 10**num_scale)
    q = _floor_div(a, F.when(b > 0, b))
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / F.lit(10**digits)).cast(f"decimal({precision},{digits})")
