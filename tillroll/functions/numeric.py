"""Numeric expressions with the analyses' rounding and division rules.

* Integer division truncates toward zero (``-7 / 2`` is ``-3``).
* An integer average is the truncated mean.
* Ratios are computed in double and rounded to two places, halves away from
  zero. A zero or NULL divisor gives NULL instead of failing the job, so one
  bad product cannot stop a report over millions of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` truncated toward zero as a long; NULL when ``b`` is 0 or NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a.cast("long"), b.cast("long")))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean ``total / count`` truncated toward zero; NULL for no values."""
    return int_div(total, count)


def round2(x: Column | str) -> Column:
    """Round a double to two places, halves away from zero.

    The value is first read as a decimal with eight places, so a product
    like ``488.12499999999994`` that stands for ``488.125`` rounds up as its
    decimal reading says. Magnitudes beyond the decimal's range are rounded
    as doubles.
    """
    x = _col(x).cast("double")
    exact = F.round(x.try_cast("decimal(28,8)"), 2).cast("double")
    return F.when(F.abs(x) < 1e18, exact).otherwise(F.round(x, 2))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` in double; NULL if the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent_change(value: Column | str, base: Column | str) -> Column:
    """``(value - base) / base * 100`` rounded to two places; NULL on a 0 base."""
    v, b = _col(value).cast("double"), _col(base).cast("double")
    return round2(ratio(v - b, b) * 100.0)


def percent_of(value: Column | str, total: Column | str) -> Column:
    """``value / total * 100`` rounded to two places; NULL on a 0 total."""
    return round2(ratio(value, total) * 100.0)


def per_unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Line price per unit, NULL for a zero or missing quantity or amount."""
    return ratio(amount, F.nullif(_col(quantity), F.lit(0)))
