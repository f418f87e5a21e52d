"""Percentiles of order value against exact ones, on the test tables and made-up orders."""

from __future__ import annotations

import os

import duckdb
import pytest

from tillroll import jobs

ORDERS = """
WITH o AS (SELECT customer_key, min(order_date) AS d, sum(sales_amount) AS value FROM fact_sales
           WHERE order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY order_number, customer_key
           HAVING sum(sales_amount) IS NOT NULL),
c AS (SELECT DISTINCT customer_key, country FROM dim_customers)
SELECT unnest([strftime(d, '%Y-%m'), strftime(d, '%Y'), 'all']) AS period, country, value
FROM o LEFT JOIN c USING (customer_key)"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_percentiles_are_within_one_percent_of_the_ranks(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    con = duckdb.connect()
    for t in ("fact_sales", "dim_customers"):
        con.execute(f"CREATE VIEW {t} AS FROM '{folder}/{t}.parquet'")
    values = {}
    for period, country, value in con.execute(ORDERS).fetchall():
        values.setdefault((period, country), []).append(value)
    got = jobs.order_value_percentiles(spark, folder).collect()
    assert {(r.period, r.country): r.orders for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        own = values[r.period, r.country]
        for share, found in ((0.5, r.median_value), (0.9, r.p90_value)):
            assert found in own
            assert sum(v < found for v in own) <= (share + 0.01) * len(own)
            assert sum(v <= found for v in own) >= (share - 0.01) * len(own)
