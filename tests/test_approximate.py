"""Approximate distinct counts stay within 5% of the exact counts, and 0 stays 0."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.sources.star import read_star


def within(approx: int, exact: int) -> bool:
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_counts_against_exact(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    t = read_star(spark, folder)
    dated = t.fact_sales.where(F.col("order_date").isNotNull())

    exact = {r.year_month: r.total_customers for r in jobs.sales_trend(spark, folder).collect()}
    for r in jobs.approx_sales_trend(spark, folder).collect():
        assert within(r.approx_customers, exact[r.year_month])

    per_product = {r.product_key: r for r in dated.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("o"), F.count_distinct("customer_key").alias("c"),
        F.sum("sales_amount").alias("s")).collect()}
    reach = jobs.approx_product_reach(spark, folder).collect()
    assert len(reach) == len(per_product)
    for r in reach:
        e = per_product[r.product_key]
        assert r.total_sales == e.s
        assert within(r.approx_orders, e.o) and within(r.approx_customers, e.c)

    lines = dated.join(t.dim_products.select("product_key", "category"), "product_key", "left")
    per_cat = {(r.y, r.category): r for r in lines.groupBy(F.year("order_date").alias("y"), "category")
               .agg(F.count_distinct("customer_key").alias("c"), F.sum("sales_amount").alias("s"))
               .collect()}
    buyers = jobs.approx_category_buyers(spark, folder).collect()
    assert len(buyers) == len(per_cat)
    for r in buyers:
        e = per_cat[(r.order_year, r.category)]
        assert r.total_sales == e.s and within(r.approx_customers, e.c)
