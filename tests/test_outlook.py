"""Forecast, recommendations, return scores and basket rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.plans.baskets import basket_rules
from tillroll.plans.buyers import CUTOFF, customer_return_scores, product_recommendations
from tillroll.plans.forecast import sales_forecast
from tillroll.schemas import SALES
from tillroll.sources.star import read_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, f"{data_dir}/sf0.01")


def test_forecast_beats_last_year_and_ignores_the_backtest_year(star):
    rows = sales_forecast(star.fact_sales, star.dim_products).collect()
    found = {(r.category, r.year_month): r for r in rows}
    assert len(found) == len(rows) == 24 * len({r.category for r in rows})
    assert all(r.forecast_sales is not None and (r.actual_sales is None) == (r.year_month >= "2025") for r in rows)

    earlier = star.fact_sales.where("order_date < '2024-01-01'")
    actual = {(r.category, r.ym): r.s or 0 for r in earlier.join(star.dim_products, "product_key", "left").groupBy(
        "category", F.date_format("order_date", "yyyy-MM").alias("ym")).agg(F.sum("sales_amount").alias("s")).collect()}
    past = [r for r in rows if r.year_month < "2025"]
    last_year = sum(abs(actual.get((r.category, "2023" + r.year_month[4:]), 0) - r.actual_sales) for r in past)
    assert sum(abs(r.forecast_sales - r.actual_sales) for r in past) < last_year
    for r in sales_forecast(earlier, star.dim_products).where("year_month < '2025'").collect():
        assert r.forecast_sales == pytest.approx(found[r.category, r.year_month].forecast_sales)


def test_recommendations_are_new_products_that_sell(star):
    rows = product_recommendations(star.fact_sales).collect()
    lines = star.fact_sales.select("customer_key", "product_key", "order_date").dropna().collect()
    before, later = defaultdict(set), defaultdict(set)
    for r in lines:
        (before if r.order_date < CUTOFF else later)[r.customer_key].add(r.product_key)
    sold = set().union(*before.values())
    per_customer = defaultdict(dict)
    for r in rows:
        per_customer[r.customer_key][r.rank] = r
        assert r.product_key in sold - before[r.customer_key]
        assert r.bought_later == (r.product_key in later[r.customer_key])
    for customer, owned in before.items():
        ranks = per_customer[customer]
        assert sorted(ranks) == list(range(1, min(5, len(sold - owned)) + 1))
        assert len({r.product_key for r in ranks.values()}) == len(ranks)
        assert all(ranks[k].score >= ranks[k + 1].score for k in ranks if k + 1 in ranks)
    possible = sum(len(sold - owned) for owned in before.values())
    by_chance = sum(len((later[c] & sold) - owned) for c, owned in before.items()) / possible
    assert sum(r.bought_later for r in rows) / len(rows) >= 3 * by_chance


def test_return_scores_rank_and_match_the_share(star):
    rows = customer_return_scores(star.fact_sales).collect()
    yes, no = [r.score for r in rows if r.returned], [r.score for r in rows if not r.returned]
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
    assert better >= 0.65 and all(0 <= r.score <= 1 for r in rows)
    assert abs(sum(r.score for r in rows) / len(rows) - len(yes) / len(rows)) <= 0.1
    unseen = customer_return_scores(star.fact_sales.where(F.col("order_date") < F.lit(CUTOFF))).collect()
    assert {(r.customer_key, r.score) for r in unseen} == {(r.customer_key, r.score) for r in rows}
    assert not any(r.returned for r in unseen)


def sales_lines(spark, orders):
    """Made-up order lines: (order number, product)."""
    day = dt.date(2024, 1, 2)
    return spark.createDataFrame([(o, p, 1, day, day, day, 5, 1, 5) for o, p in orders], SALES)


def test_rules_match_every_set_of_every_order(spark):
    baskets = [{1, 2, 3}, {1, 2, 3}, {1, 2}, {2, 3, 4}, {4}, {1, 2, 3, 4}, {5, 6}, {2}, {5}, {1, 5}]
    lines = [(f"o{i}", p) for i, b in enumerate(baskets) for p in b] + [("o0", 1), (None, 1), ("o1", None)]
    counts = Counter(c for b in baskets for k in range(1, 5) for c in combinations(sorted(b), k))
    expected = {}
    for items, n in counts.items():
        for last in items:
            left = tuple(i for i in items if i != last)
            if left and n / 10 >= 0.2 and n / counts[left] >= 0.5:
                expected[left, last] = (n, pytest.approx(n / counts[left]), pytest.approx(n / counts[left] * 10 / counts[(last,)]))
    got = {(tuple(r.antecedent), r.consequent): (r.orders, r.confidence, r.lift)
           for r in basket_rules(sales_lines(spark, lines), 0.2, 0.5).collect()}
    assert got == expected and any(len(left) > 1 for left, _ in got)


def test_no_sales_give_no_rows(spark, star):
    none = sales_lines(spark, [])
    assert sales_forecast(none, star.dim_products).count() == 0
    assert product_recommendations(none).count() == customer_return_scores(none).count() == 0
    assert basket_rules(none).count() == 0
