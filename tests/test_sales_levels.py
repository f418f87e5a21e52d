"""Levels of daily sales against a search through every division."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.plans.levels import level_starts, sales_level_changes


def _cost(values: list[int], starts: list[int], penalty: float) -> float:
    ranks = pd.Series(values).rank().to_numpy()
    parts = np.split(ranks, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + (len(parts) - 1) * penalty * math.log(len(ranks)) * ranks.var()


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(-3, 6), min_size=1, max_size=12), st.integers(1, 4), st.sampled_from([0.1, 0.5, 3.0]))
def test_no_division_is_better(values, shortest, penalty):
    n = len(values)
    divisions = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)
                 if min(np.diff([0, *cuts, n])) >= shortest or not cuts]
    costs = [_cost(values, d, penalty) for d in divisions]
    got = level_starts(np.array(values), shortest, penalty)
    assert got in divisions
    assert _cost(values, got, penalty) == pytest.approx(min(costs), abs=1e-9)
    assert len(got) == min(len(d) for d, c in zip(divisions, costs, strict=True) if c <= min(costs) + 1e-9)


def test_levels_cover_the_span_and_start_where_sales_change(spark):
    first, last = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
    rows = [(1, first + dt.timedelta(d), (100 if d < 200 else 300) + d % 7) for d in range(365)]
    rows += [(2, dt.date(2023, 5, 1), 365), (9, dt.date(2023, 5, 1), None), (1, dt.date(2024, 1, 1), 10**6), (1, None, 10**6)]
    sales = spark.createDataFrame(rows, "product_key long, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Tents"), (2, "Ropes"), (2, "Ropes"), (3, "Boots")], "product_key long, category string")
    got = sales_level_changes(sales, products, first, last).collect()
    change = dt.date(2023, 7, 20)
    assert {(r.category, r.level_start, r.level_end) for r in got} == {
        ("Tents", first, change - dt.timedelta(1)), ("Tents", change, last), ("Ropes", first, last), (None, first, last)}
    means = {(r.category, r.level_start): r.avg_daily_sales for r in got}
    assert means["Ropes", first] == 2 and means[None, first] == 0
    assert means["Tents", first] == sum(100 + d % 7 for d in range(200)) / 200
