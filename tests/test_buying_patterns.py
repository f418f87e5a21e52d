"""Sequences, joint purchases and groups of buyers against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll import jobs
from tillroll.plans.clusters import MEASURES, buying_habits, customer_clusters
from tillroll.plans.network import central_products
from tillroll.plans.sequences import purchase_sequences
from tillroll.sources.star import read_table

SALES = "order_number string, product_key long, customer_key long, order_date date, sales_amount int"


def _table(data_dir: str, tables: str) -> str:
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    return folder


def _made_up_sales(customers: int = 30) -> list[tuple]:
    rng, start = random.Random(3), dt.date(2024, 1, 1)
    rows = [(f"o{rng.randrange(90)}", rng.randrange(5), c, start + dt.timedelta(rng.randrange(9)), 5)
            for c in range(customers) for _ in range(rng.randrange(1, 12))]
    return rows + rows[:20] + [("o1", None, 1, start, 5), (None, 1, None, start, 5), ("o2", 1, 1, None, 5)]


def _follows(days: dict, products: tuple) -> bool:
    after = dt.date.min
    for product in products:
        later = [day for day, items in days.items() if day > after and product in items]
        if not later:
            return False
        after = min(later)
    return True


def test_sequences_are_those_found_by_trying_all(spark):
    rows, bought = _made_up_sales(), defaultdict(lambda: defaultdict(set))
    for _, product, customer, day, _ in rows:
        if None not in (product, customer, day):
            bought[customer][day].add(product)
    buyers = {products: sum(_follows(days, products) for days in bought.values())
              for length in range(1, 6) for products in itertools.product(range(5), repeat=length)}
    assert max(n for products, n in buyers.items() if len(products) == 5) < 6
    expected = {(p, n, n / len(bought), n / buyers[p[:-1]]) for p, n in buyers.items() if len(p) > 1 and n >= 6}
    got = purchase_sequences(spark.createDataFrame(rows, SALES), min_support=0.2).collect()
    assert {(tuple(r.products), r.buyers, r.support, r.next_share) for r in got} == expected
    assert len(got) == len(expected) > 10


def _solved(orders: dict[str, set[int]]) -> dict[int, tuple[int, float]]:
    products = sorted(set().union(*orders.values()))
    at = {p: i for i, p in enumerate(products)}
    weight = np.zeros((len(at), len(at)))
    for items in orders.values():
        for a, b in itertools.permutations(items, 2):
            weight[at[a], at[b]] += 1
    total = weight.sum(axis=1, keepdims=True)
    passed = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(at))
    scores = np.linalg.solve(np.eye(len(at)) - 0.85 * passed.T, np.full(len(at), 0.15 / len(at)))
    return {p: (int((weight[i] > 0).sum()), scores[i]) for p, i in at.items()}


def _orders(rows) -> dict[str, set[int]]:
    orders = defaultdict(set)
    for number, product in rows:
        if number is not None and product is not None:
            orders[number].add(product)
    return orders


def _check_scores(got, expected) -> None:
    assert {r.product_key: r.partners for r in got} == {p: n for p, (n, _) in expected.items()}
    assert len(got) == len(expected)
    for r in got:
        assert r.centrality == pytest.approx(expected[r.product_key][1], rel=1e-3)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_central_products_solve_the_equations(spark, data_dir, tables):
    folder = _table(data_dir, tables)
    rows = read_table(spark, folder, "fact_sales").select("order_number", "product_key").collect()
    _check_scores(jobs.central_products(spark, folder).collect(), _solved(_orders(rows)))


@pytest.mark.parametrize("orders", [
    {"a": [*range(1, 30)], "b": [2, 33], "c": [40, 50], "d": [60], "e": [70], "f": [1, 2]},  # parts that nothing links
    {"a": [1], "b": [2], "c": [1]},
    {},
])
def test_scores_of_networks_in_parts(spark, orders):
    rows = [(number, p, 1, None, 1) for number, items in orders.items() for p in items] + [(None, 9, 1, None, 1)]
    expected = _solved(_orders((r[0], r[1]) for r in rows)) if orders else {}
    _check_scores(central_products(spark.createDataFrame(rows, SALES)).collect(), expected)


def test_clusters_are_as_good_as_plain_k_means(spark, data_dir):
    sales = read_table(spark, _table(data_dir, "sf0.001"), "fact_sales")
    habits = buying_habits(sales).toPandas().set_index("customer_key")
    x = habits[list(MEASURES)].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    got = customer_clusters(sales).toPandas().set_index("customer_key").loc[habits.index]
    means = np.stack([x[got.cluster == c].mean(axis=0) for c in range(1, 6)])
    distances = np.linalg.norm(x[:, None] - means, axis=2)
    assert np.allclose(got.distance, distances[np.arange(len(x)), got.cluster - 1])
    assert (got.distance > distances.min(axis=1) + 1e-9).mean() <= 0.001
    assert habits.total_sales.groupby(got.cluster).mean().is_monotonic_decreasing

    def plain(rng) -> float:
        centres = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(100):
            nearest = np.linalg.norm(x[:, None] - centres, axis=2).argmin(axis=1)
            centres = np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(5)])
        return (np.linalg.norm(x[:, None] - centres, axis=2).min(axis=1) ** 2).sum()

    assert (got.distance ** 2).sum() <= 1.05 * min(plain(np.random.default_rng(seed)) for seed in range(20))


def test_few_buyers_form_few_clusters(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", 1, 1, day, 10), ("b", 1, 2, day, 10), ("c", 1, 3, day, 500), ("d", 1, 4, day, None), ("e", 1, None, day, 1)]
    got = customer_clusters(spark.createDataFrame(rows, SALES)).collect()
    assert {r.customer_key: (r.cluster, round(r.distance, 9)) for r in got} == {1: (2, 0), 2: (2, 0), 3: (1, 0), 4: (3, 0)}
    assert customer_clusters(spark.createDataFrame([], SALES)).collect() == []
