"""Text expressions.

Concatenation treats NULL as empty text, and a number becomes text with at
most six significant digits and no trailing zeros, the way a float prints in
the source reports: ``50``, ``15.3``, ``-16.67``, ``12345.7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(*parts: Column | str) -> Column:
    """Concatenate, reading NULL parts as empty text; never NULL."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def join_names(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with NULL parts empty, so two NULLs give ``' '``."""
    return concat_text(first, F.lit(" "), last)


def short_number(x: Column | str) -> Column:
    """``x`` with six significant digits, trailing zeros and point removed.

    Large or tiny magnitudes use exponent form (``1.23457e+06``). NULL stays
    NULL.
    """
    g = F.format_string("%.6g", _col(x).cast("double"))
    # Drop zeros after the last significant fractional digit, then a bare point.
    g = F.regexp_replace(g, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    g = F.regexp_replace(g, r"\.(e|$)", "$1")
    return F.when(_col(x).isNotNull(), g)


def percent_text(x: Column | str, suffix: str = "%") -> Column:
    """:func:`short_number` of ``x`` followed by ``suffix``; NULL prints only the suffix."""
    return concat_text(short_number(x), F.lit(suffix))
