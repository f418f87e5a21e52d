"""Edge cases: large sums, negative amounts, exact thresholds, repeated keys, orphans.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tests.golden import AS_OF
from tillroll.plans import contribution, performance, reports, segmentation, trends
from tillroll.schemas import CUSTOMERS, PRODUCTS, SALES

D = dt.date.fromisoformat


def sales(spark, rows):
    """Order lines from (order, product, customer, date, amount, quantity) tuples."""
    full = [(o, p, c, D(d) if d else None, None, None, a, q, None) for o, p, c, d, a, q in rows]
    return spark.createDataFrame(full, SALES)


def customers(spark, rows):
    full = [(k, None, n, f, l, country, None, None, D(b) if b else None, None)
            for k, n, f, l, country, b in rows]
    return spark.createDataFrame(full, CUSTOMERS)


def products(spark, rows):
    full = [(k, None, None, n, None, c, s, None, cost, None, None) for k, n, c, s, cost in rows]
    return spark.createDataFrame(full, PRODUCTS)


def test_sums_widen_beyond_32_bits(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", 2_000_000_000, 1),
                      ("SO2", 1, 1, "2020-01-02", 2_000_000_000, 1)])
    assert trends.sales_trend(s).collect()[0].sales == 4_000_000_000
    assert trends.running_sales(s).collect()[0].running_total_sales == 4_000_000_000


def test_negative_sales_truncate_toward_zero(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", -3, 1), ("SO2", 1, 1, "2020-01-05", -4, 1)])
    c = customers(spark, [(1, "C1", "A", "B", "X", "1990-01-01")])
    r = reports.customer_report(s, c, AS_OF).collect()[0]
    assert (r.total_sales, r.total_orders, r.aov, r.amo) == (-7, 2, -3, -7)


def test_exact_segment_thresholds(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", 50_000, 1), ("SO2", 2, 1, "2020-01-01", 50_001, 1),
                      ("SO3", 3, 1, "2020-01-01", 10_000, 1), ("SO4", 4, 1, "2020-01-01", 9_999, 1)])
    p = products(spark, [(k, f"P{k}", "Cat", "Sub", 10) for k in (1, 2, 3, 4)])
    seg = {r.product_key: r.product_segment for r in reports.product_report(s, p, AS_OF).collect()}
    assert seg == {1: "low_performer", 2: "best_performer", 3: "low_performer", 4: "mid_performer"}


def test_repeated_dimension_row_doubles_sums_not_distinct_counts(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", 100, 2), ("SO2", 1, 1, "2020-03-01", 50, 1)])
    row = (1, "C1", "Ada", "Lee", "France", "1990-01-01")
    c = customers(spark, [row, row])
    r = reports.customer_report(s, c, AS_OF).collect()
    assert len(r) == 1
    assert (r[0].total_sales, r[0].total_quantity, r[0].total_orders, r[0].total_products) == (300, 6, 2, 1)
    by_country = contribution.country_contribution(s, c).collect()
    assert [(x.country, x.total_sales, x.total_customers) for x in by_country] == [("France", 300, 1)]


def test_two_versions_of_a_customer_give_two_report_rows(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", 100, 2)])
    c = customers(spark, [(1, "C1", "Ada", "Lee", "France", "1990-01-01"),
                          (1, "C1", "Ada", "Lee-Moss", "Spain", "1990-01-01")])
    names = sorted(r.full_name for r in reports.customer_report(s, c, AS_OF).collect())
    assert names == ["Ada Lee", "Ada Lee-Moss"]
    countries = {r.country: r.total_sales for r in contribution.country_contribution(s, c).collect()}
    assert countries == {"France": 100, "Spain": 100}


def test_all_orphan_sales_give_one_segment_with_no_customers(spark):
    s = sales(spark, [("SO1", 1, 98, "2020-01-01", 10, 1), ("SO2", 1, 99, "2020-02-01", 10, 1)])
    c = customers(spark, [(1, "C1", "A", "B", "X", "1990-01-01")])
    assert [tuple(r) for r in segmentation.customer_segments(s, c).collect()] == [("regular", 0)]
    report = reports.customer_report(s, c, AS_OF).collect()
    assert len(report) == 1 and report[0].customer_key is None and report[0].full_name == " "
    assert report[0].total_orders == 2


def test_unchanged_year_is_initial_and_zero_base_gives_no_percent(spark):
    s = sales(spark, [("SO1", 1, 1, "2019-05-01", 100, 1), ("SO2", 1, 1, "2020-05-01", 100, 1),
                      ("SO3", 2, 1, "2019-05-01", 0, 1), ("SO4", 2, 1, "2020-05-01", 10, 1)])
    p = products(spark, [(1, "Alpha", "C", "S", 1), (2, "Beta", "C", "S", 1)])
    got = {(r.product_name, r.years): (r.cmp_ts_ps, r.category_cmp_ts_ps)
           for r in performance.product_performance(s, p).collect()}
    assert got[("Alpha", 2020)] == ("0%", "initial_year")
    assert got[("Beta", 2020)] == ("%", "initial_year")


def test_gap_months_are_skipped_not_zero(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-15", 10, 1), ("SO2", 1, 1, "2020-04-15", 30, 1)])
    rows = [tuple(r) for r in trends.two_month_sales(s).collect()]
    assert rows == [("2020-01", 10, None, None), ("2020-04", 30, 10, 40)]
    yoy = [tuple(r) for r in trends.yoy_monthly_sales(s).collect()]
    assert yoy == [("2020-01", 10, None, None), ("2020-04", 30, None, None)]


def test_all_null_amounts_give_null_totals(spark):
    s = sales(spark, [("SO1", 1, 1, "2020-01-01", None, None)])
    r = trends.sales_trend(s).collect()[0]
    assert (r.sales, r.total_customers, r.total_quantity) == (None, 1, None)
