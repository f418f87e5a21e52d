"""Date expressions.

The analyses count calendar boundaries, not elapsed time: from 31 January to
1 February is one month, and someone born on 31 December 1994 is 20 in any
day of 2014. Spark's ``months_between``, ``datediff`` and ``timestampdiff``
measure elapsed time instead, so they are not used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date used for ages and recency when the caller gives none.
DEFAULT_AS_OF = dt.date(2025, 1, 15)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str | None = None) -> Column:
    """The reporting date as a literal; today's date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def month_start(d: Column | str) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(_col(d), "month")


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` text of ``d``."""
    return F.date_format(_col(d), "yyyy-MM")


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (negative if reversed)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def year_boundaries(start: Column | str, end: Column | str) -> Column:
    """Year boundaries crossed from ``start`` to ``end``; used as an age."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")
