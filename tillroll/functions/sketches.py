"""Approximate distinct counts from mergeable sketches.

``approx_distinct`` builds an Apache DataSketches HLL sketch per group
(``hll_sketch_agg``) and reads its estimate. Small sets are kept as exact
lists of hashed coupons, and only large ones switch to registers, where the
relative standard error is about ``1.04 / sqrt(2 ** lg_k)``: 0.8% at the
default ``lg_k`` of 14. A group's sketch never exceeds ``2 ** lg_k`` bytes,
so the shuffle carries one bounded sketch per group and task instead of every
distinct value. NULLs are not counted, and an empty set estimates 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Log2 of the number of sketch registers.
DEFAULT_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
