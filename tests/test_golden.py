"""The nine core analyses on the golden star schema, values and order."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.golden import AS_OF, star
from tillroll.plans import contribution, performance, reports, segmentation, trends

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def t(spark):
    return star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_trend(t):
    assert rows(trends.sales_trend(t.fact_sales)) == [
        ("2011-12", 10, 1, 1), ("2012-01", 2540, 2, 2), ("2013-01", 2510, 2, 5),
        ("2013-02", 35, 2, 1), ("2013-04", 60016, 4, 207)]


def test_two_month_sales(t):
    assert rows(trends.two_month_sales(t.fact_sales)) == [
        ("2011-12", 10, None, None), ("2012-01", 2540, 10, 2550), ("2013-01", 2510, 2540, 5050),
        ("2013-02", 35, 2510, 2545), ("2013-04", 60016, 35, 60051)]


def test_running_sales(t):
    assert sorted(rows(trends.running_sales(t.fact_sales))) == [
        (D("2011-12-01"), 10, 10), (D("2012-01-01"), 2540, 2550), (D("2013-01-01"), 2510, 5060),
        (D("2013-02-01"), 35, 5095), (D("2013-04-01"), 60016, 65111)]


def test_product_performance(t):
    assert rows(performance.product_performance(t.fact_sales, t.dim_products)) == [
        (2013, None, 15, 15, None, "0%", "%", "below_average", "initial_year"),
        (2012, "Alpha", 2500, 2500, None, "0%", "%", "below_average", "initial_year"),
        (2013, "Alpha", 2500, 2500, 2500, "0%", "0%", "below_average", "initial_year"),
        (2013, "Beta", 50001, 50001, None, "0%", "%", "below_average", "initial_year"),
        (2011, "Delta", 10, 12, None, "-16.67%", "%", "below_average", "initial_year"),
        (2013, "Delta", 15, 12, 10, "25%", "50%", "above_average", "above_past_sale"),
        (2012, "Echo", 40, 35, None, "14.29%", "%", "above_average", "initial_year"),
        (2013, "Echo", 30, 35, 40, "-14.29%", "-25%", "below_average", "below_past_sale"),
        (2013, "Gamma", 10000, 10000, None, "0%", "%", "below_average", "initial_year")]


def test_category_contribution(t):
    assert rows(contribution.category_contribution(t.fact_sales, t.dim_products)) == [
        ("Tools", 55701, "84.64 %"), ("Parts", 10070, "15.3 %"), (None, 40, "0.06 %")]


def test_cost_segments(t):
    got = rows(segmentation.cost_segments(t.dim_products))
    assert got[0] == ("above 1000", 4)
    assert sorted(got[1:]) == [("100-500", 1), ("500-1000", 1), ("below 100", 1)]


def test_customer_segments(t):
    assert sorted(rows(segmentation.customer_segments(t.fact_sales, t.dim_customers))) == [
        ("new", 4), ("regular", 2), ("vip", 1)]


def test_customer_report(t):
    got = sorted(rows(reports.customer_report(t.fact_sales, t.dim_customers, AS_OF)),
                 key=lambda r: (r[0] is not None, r[0] or 0))
    assert got == [
        (None, None, " ", None, "senior_citizen", "regular", 2, D("2013-04-03"), 9, 15, 2, 7, 15, 2, 0),
        (1, "C1", "Ada Stone", 20, "senior_citizen", "vip", 2, D("2013-01-01"), 12, 5000, 3, 2500, 416, 1, 12),
        (2, "C2", "Bo ", 19, "minor", "regular", 2, D("2013-02-01"), 11, 15, 3, 7, 15, 1, 1),
        (3, "C3", "Cy Reed", 25, "young", "new", 2, D("2013-02-10"), 11, 40, 2, 20, 2, 2, 14),
        (4, "C4", "Di Park", 35, "middle_aged", "new", 1, D("2013-04-01"), 9, 50001, 201, 50001, 50001, 1, 0),
        (5, "C5", "Eli Moss", 45, "aged", "new", 1, D("2013-04-20"), 9, 10000, 4, 10000, 10000, 1, 0),
        (6, "C6", "Fay Lund", None, "senior_citizen", "regular", 0, D("2012-01-05"), 24, 40, 1, 0, 40, 1, 0)]


def test_product_report(t):
    got = sorted(rows(reports.product_report(t.fact_sales, t.dim_products, AS_OF)),
                 key=lambda r: (r[0] is not None, r[0] or 0))
    assert got == [
        (None, None, None, None, None, D("2013-04-03"), 9, "mid_performer", 0, 2, 15, 2, 2, 7.5, 7, 15),
        (1, "Alpha", "Tools", "Hand", 99, D("2013-01-01"), 12, "mid_performer", 12, 2, 5000, 3, 1, 1875.0, 2500, 416),
        (2, "Beta", "Tools", "Power", 100, D("2013-04-01"), 9, "best_performer", 0, 1, 50001, 201, 1, 125.5, 50001, 50001),
        (3, "Gamma", "Parts", "Bolts", 101, D("2013-04-20"), 9, "low_performer", 0, 1, 10000, 4, 1, 2500.0, 10000, 10000),
        (4, "Delta", None, None, 500, D("2013-02-01"), 11, "mid_performer", 14, 3, 25, 4, 2, 6.67, 8, 1),
        (5, "Echo", "Parts", "Nuts", 501, D("2013-02-10"), 11, "mid_performer", 0, 1, 30, 1, 1, 30.0, 30, 30),
        (6, "Echo", "Parts", "Nuts", 1000, D("2012-01-05"), 24, "mid_performer", 0, 0, 40, 1, 1, 40.0, 0, 40)]


def test_result_schemas(t):
    s, c, p = t.fact_sales, t.dim_customers, t.dim_products
    assert reports.customer_report(s, c, AS_OF).dtypes == [
        ("customer_key", "bigint"), ("customer_number", "string"), ("full_name", "string"),
        ("age", "int"), ("age_group", "string"), ("type_of_customer", "string"),
        ("total_orders", "bigint"), ("last_order_date", "date"), ("recency", "int"),
        ("total_sales", "bigint"), ("total_quantity", "bigint"), ("aov", "bigint"),
        ("amo", "bigint"), ("total_products", "bigint"), ("life_span", "int")]
    assert [d for _, d in reports.product_report(s, p, AS_OF).dtypes] == [
        "bigint", "string", "string", "string", "int", "date", "int", "string", "int",
        "bigint", "bigint", "bigint", "bigint", "double", "bigint", "bigint"]
    assert trends.running_sales(s).dtypes == [
        ("year_month", "date"), ("total_sales", "bigint"), ("running_total_sales", "bigint")]


def test_empty_tables_give_no_rows(spark, t):
    empty = t.fact_sales.limit(0)
    assert trends.sales_trend(empty).count() == 0
    assert reports.customer_report(empty, t.dim_customers, AS_OF).count() == 0
    assert contribution.category_contribution(empty, t.dim_products).count() == 0
