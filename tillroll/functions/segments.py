"""Segment rules used by the analyses.

Each rule is an ordered list of (label, condition) pairs: the first true
condition wins and anything else, including NULL inputs, gets the default
label. The default lists reproduce the established reports exactly, quirks
included, and are documented on each function:

* cost and age bands exclude both of their edges, so a cost of exactly 100
  or an age of exactly 30 falls through to the last band;
* ``regular`` customers are low spenders with *fewer* than 12 months of
  history, and long-standing low spenders are ``new``;
* products selling under 10,000 are ``mid_performer`` and those between
  10,000 and 50,000 are ``low_performer``.

Callers who want other bands pass their own rule list to :func:`classify`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Callable[..., Column]]


def classify(rules: Sequence[Rule], default: str, *inputs: Column) -> Column:
    """First label whose condition holds for ``inputs``; else ``default``."""
    expr = None
    for label, cond in rules:
        c = cond(*inputs)
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


#: Unit-cost bands; both edges excluded, the rest (100, 500, 1000, NULL, more) is 'above 1000'.
COST_RULES: list[Rule] = [
    ("below 100", lambda c: c < 100),
    ("100-500", lambda c: (c > 100) & (c < 500)),
    ("500-1000", lambda c: (c > 500) & (c < 1000)),
]
COST_DEFAULT = "above 1000"

#: Age bands in calendar-year differences; 20, 30, 40 and NULL fall to 'senior_citizen'.
AGE_RULES: list[Rule] = [
    ("minor", lambda a: a < 20),
    ("young", lambda a: (a > 20) & (a < 30)),
    ("middle_aged", lambda a: (a > 30) & (a < 40)),
    ("aged", lambda a: (a > 40) & (a < 50)),
]
AGE_DEFAULT = "senior_citizen"

#: Customer types from total spend and months between first and last order.
CUSTOMER_RULES: list[Rule] = [
    ("vip", lambda spend, months: (spend >= 5000) & (months >= 12)),
    ("regular", lambda spend, months: (spend < 5000) & (months < 12)),
]
CUSTOMER_DEFAULT = "new"

#: Product segments from total sales; NULL sales fall to 'low_performer'.
PRODUCT_RULES: list[Rule] = [
    ("best_performer", lambda sales: sales > 50000),
    ("mid_performer", lambda sales: sales < 10000),
]
PRODUCT_DEFAULT = "low_performer"


def cost_range(cost: Column) -> Column:
    """Unit-cost band of ``cost`` (see :data:`COST_RULES`)."""
    return classify(COST_RULES, COST_DEFAULT, cost)


def age_group(age: Column) -> Column:
    """Age band of ``age`` (see :data:`AGE_RULES`)."""
    return classify(AGE_RULES, AGE_DEFAULT, age)


def customer_type(spend: Column, months: Column) -> Column:
    """``vip``, ``regular`` or ``new`` (see :data:`CUSTOMER_RULES`)."""
    return classify(CUSTOMER_RULES, CUSTOMER_DEFAULT, spend, months)


def product_segment(sales: Column) -> Column:
    """Performance segment of a product's sales (see :data:`PRODUCT_RULES`)."""
    return classify(PRODUCT_RULES, PRODUCT_DEFAULT, sales)


def versus_average(pct: Column) -> Column:
    """``above_average`` when the rounded change is positive, else ``below_average``."""
    return F.when(pct > 0, F.lit("above_average")).otherwise(F.lit("below_average"))


def versus_previous(pct: Column) -> Column:
    """``above_past_sale``, ``below_past_sale``, or ``initial_year`` for 0 or NULL."""
    return (F.when(pct > 0, F.lit("above_past_sale"))
            .when(pct < 0, F.lit("below_past_sale"))
            .otherwise(F.lit("initial_year")))
