"""Properties over generated order lines: totals agree across analyses."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.plans import contribution, reports, trends
from tillroll.schemas import PRODUCTS, SALES

line = st.tuples(
    st.sampled_from(["SO1", "SO2", "SO3", None]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([10, 11, None]),
    st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2024, 12, 31))),
    st.integers(-100, 10_000),
    st.integers(0, 255),
)


def frame(spark, rows):
    full = [(o, p, c, d, None, None, a, q, None) for o, p, c, d, a, q in rows]
    return spark.createDataFrame(full, SALES)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=0, max_size=30))
def test_totals_agree(spark, rows):
    sales = frame(spark, rows)
    products = spark.createDataFrame([(1, None, None, "A", None, "X", None, None, 5, None, None),
                                      (1, None, None, "A", None, "X", None, None, 5, None, None),
                                      (2, None, None, "B", None, "Y", None, None, 7, None, None)],
                                     PRODUCTS)
    dated_total = sum(a for _, _, _, d, a, _ in rows if d is not None)
    running = trends.running_sales(sales).orderBy("year_month").collect()
    assert (running[-1].running_total_sales if running else 0) == dated_total
    trend = trends.sales_trend(sales).collect()
    assert sum(r.sales for r in trend) == dated_total
    report_total = sum(r.total_sales or 0 for r in reports.product_report(sales, products).collect())
    doubled = sum(a for _, p, _, d, a, _ in rows if d is not None and p == 1)
    assert report_total == dated_total + doubled
    shares = contribution.category_contribution(sales, products).collect()
    assert sum(r.total_sales for r in shares) == sum(a for *_, a, _ in rows) + sum(
        a for _, p, _, _, a, _ in rows if p == 1)
