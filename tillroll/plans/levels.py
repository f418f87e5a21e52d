"""Dates on which a category's daily sales moved to a new lasting level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import join_dimension

FIRST_DAY = dt.date(2019, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)


def level_starts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Positions at which the levels of a series begin, the first one being 0.

    The series is cut where the squared differences between ranks and their level's mean
    rank are smallest, with ``penalty * ln(n) * variance`` added for each cut. Every level
    has at least ``shortest`` values, and a series that is too short to cut is one level.
    Ranks make the result independent of scale and of single very high days. Of equally good
    divisions, one with the fewest cuts is taken.
    """
    n = len(values)
    # Twice the rank, less its mean: whole numbers, so that sums over a level are exact.
    _, group, count = np.unique(values, return_inverse=True, return_counts=True)
    ranks = (2 * np.cumsum(count) - count - n)[group]
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (ranks, ranks * ranks))
    per_cut = penalty * np.log(n) * squares[-1] / n
    cost, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -per_cut, -1
    for end in range(min(shortest, n), n + 1):
        starts = np.arange(max(end - shortest, 0) + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + within + per_cut
        equal = np.flatnonzero(total <= total.min() + 1e-12 * squares[-1])
        best = equal[np.argmin(cuts[equal])]
        cost[end], cuts[end], start[end] = total[best], cuts[best] + 1, best
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def sales_level_changes(sales: DataFrame, products: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                        shortest: int = 90, penalty: float = 3.0) -> DataFrame:
    """Each category's levels of daily sales: ``category, level_start, level_end, avg_daily_sales``.

    Days without sales count as 0, and lines without a product row form the NULL category.
    See :func:`level_starts` for where a level ends. Lines are summed per category and day in
    Spark first. A category is then one row for each day of the span, whatever its sales.
    """
    lines = sales.where(F.col("order_date").between(F.lit(first_day), F.lit(last_day)))
    daily = (join_dimension(lines, products, "product_key", "product_key", ["category"])
             .groupBy("category", "order_date").agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales"))
             .withColumn("day", F.date_diff("order_date", F.lit(first_day))))
    length = (last_day - first_day).days + 1

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(length, np.int64)
        values[days["day"]] = days["sales"]
        starts = level_starts(values, shortest, penalty)
        ends = [*starts[1:], length]
        return pd.DataFrame({
            "category": days["category"].iloc[0],
            "level_start": [first_day + dt.timedelta(s) for s in starts],
            "level_end": [first_day + dt.timedelta(e - 1) for e in ends],
            "avg_daily_sales": [values[s:e].sum() / (e - s) for s, e in zip(starts, ends, strict=True)]})

    return daily.select("category", "day", "sales").groupBy("category").applyInPandas(
        levels, "category string, level_start date, level_end date, avg_daily_sales double")
