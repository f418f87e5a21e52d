"""Reports of past reporting dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tillroll.plans.history import report_history
from tillroll.sources.published import read_current
from tillroll.sources.star import read_star

EARLY, LATE = dt.date(2020, 12, 31), dt.date(2023, 6, 30)


def test_each_date_knows_only_the_sales_up_to_it(spark, data_dir, scratch):
    star = read_star(spark, f"{data_dir}/sf0.001")
    before_all = dt.date(2018, 12, 31)
    rows = report_history(spark, star, scratch, [LATE, before_all, EARLY, EARLY]).collect()
    assert {r.as_of for r in rows} == {EARLY, LATE}
    assert len({(r.as_of, r.report, r.label) for r in rows}) == len(rows)
    assert min(r.avg_recency for r in rows) >= 0

    for date in (EARLY, LATE):
        joined = (star.fact_sales.where(F.col("order_date") <= F.lit(date))
                  .join(star.dim_products, "product_key", "left"))
        sold = sum(r.total_sales for r in rows if (r.as_of, r.report) == (date, "product_report"))
        assert sold == joined.agg(F.sum("sales_amount")).first()[0]
        members = sum(r.members for r in rows if (r.as_of, r.report) == (date, "customer_report"))
        assert members == read_current(spark, scratch, f"customer_report_{date}").count()

    known = replace(star, fact_sales=star.fact_sales.where(F.col("order_date") <= F.lit(EARLY)))
    again = report_history(spark, known, scratch, [EARLY]).collect()
    assert sorted(again) == sorted(r for r in rows if r.as_of == EARLY)


def test_a_date_that_runs_again_is_replaced(spark, data_dir, scratch):
    star = read_star(spark, f"{data_dir}/sf0.001")
    report_history(spark, star, scratch, [EARLY])
    none = replace(star, fact_sales=star.fact_sales.limit(0))
    assert report_history(spark, none, scratch, [EARLY]).count() == 0
    assert read_current(spark, scratch, f"product_report_{EARLY}").count() == 0


def test_no_date_is_an_error(spark, data_dir, scratch):
    with pytest.raises(ValueError):
        report_history(spark, read_star(spark, f"{data_dir}/sf0.001"), scratch, [])
