"""Joining order lines to a dimension.

Every analysis keeps all order lines: a line whose key has no dimension row
gets NULL attributes, and a key listed twice repeats its lines once per
dimension row. That is a left equi-join from the facts.

How the join runs matters more than anything else at scale, because the fact
table is the only large input. The product dimension has a fixed size and the
customer dimension grows with the business, so neither is assumed small:

* The dimension is broadcast only after a count proves that it has at most
  ``max_rows`` rows (``tillroll.join.broadcastMaxRows``, default 500,000).
  Every task counts its own part and sends one number. With a
  broadcast, the fact scan, filter, join and partial aggregation run in one
  pipelined stage with no shuffle of the fact table.
* A larger dimension is joined with a shuffle. One guest account can hold
  a large share of all lines, and its key would pile up in one task, so every
  analysis that joins the customer dimension (which grows with the business)
  first folds lines to one row per key, or per key and month. The reports
  switch to per-key rollups when the probe fails. Only the product
  dimension, which has a fixed size of a few thousand listings, meets
  raw lines. If it ever outgrew the bound, adaptive execution's skew-join
  handling (enabled by :func:`tillroll.session.build_session`) would split
  oversized partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Session setting that bounds the rows of a broadcast dimension.
BROADCAST_ROWS_CONF = "tillroll.join.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_row_limit(df: DataFrame) -> int:
    """The broadcast row bound configured on ``df``'s session."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` provably has at most ``max_rows`` rows.

    The count reads no column of a stored table, only its row counts.
    """
    limit = broadcast_row_limit(dim) if max_rows is None else max_rows
    if limit <= 0:
        return False
    return dim.count() <= limit


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   columns: Sequence[str] = (), *, dim_key_as: str | None = None,
                   how: str = "left", max_rows: int | None = None) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on ``facts[fact_key] == dim[dim_key]``.

    Only ``columns`` of the dimension are kept, plus its key renamed to
    ``dim_key_as`` when that is given (so both the fact's and the
    dimension's key can be grouped on). NULL keys never match.
    """
    keep = [F.col(dim_key).alias("__dim_key")]
    if dim_key_as:
        keep.append(F.col(dim_key).alias(dim_key_as))
    keep += [F.col(c) for c in columns if c != dim_key_as]
    side = dim.select(keep)
    if fits_broadcast(side.select("__dim_key"), max_rows):
        side = F.broadcast(side)
    joined = facts.join(side, facts[fact_key] == side["__dim_key"], how)
    return joined.drop("__dim_key")


def dimension_keys(dim: DataFrame, key: str, alias: str = "__key") -> DataFrame:
    """Distinct non-NULL keys of ``dim`` as one column ``alias``."""
    return dim.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
