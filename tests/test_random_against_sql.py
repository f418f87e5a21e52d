"""Random small star schemas: the trickiest analyses agree with their SQL.

Hypothesis generates order lines and dimensions with NULL keys, keys missing
from a dimension, dimension keys listed twice (identical or not), NULL and
negative amounts and undated lines; all of it is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.plans import (
    contribution,
    cube,
    performance,
    quality,
    reports,
    retention,
    segmentation,
    trends,
)
from tillroll.schemas import CUSTOMERS, PRODUCTS, SALES

KEYS = st.one_of(st.none(), st.integers(1, 6))
DATES = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2024, 12, 31)))

line = st.tuples(st.sampled_from(["SO1", "SO2", "SO3", "SO4", None]), KEYS, KEYS, DATES,
                 st.one_of(st.none(), st.integers(-50, 6000)), st.one_of(st.none(), st.integers(0, 5)))
customer = st.tuples(st.integers(1, 5), st.sampled_from(["C1", "C2", None]),
                     st.sampled_from(["Ada", None]), st.sampled_from(["Lee", "O'Neil", None]),
                     st.sampled_from(["France", "n/a", None]),
                     st.one_of(st.none(), st.dates(dt.date(1950, 1, 1), dt.date(2010, 1, 1))))
product = st.tuples(st.integers(1, 5), st.sampled_from(["Alpha", "Beta", None]),
                    st.sampled_from(["Bikes", "bikes", None]), st.sampled_from(["Road", None]),
                    st.one_of(st.none(), st.sampled_from([0, 99, 100, 500, 501, 1000, 2000])))


def tables(spark, lines, customers, products):
    sales = [(o, p, c, d, None, None, a, q, None) for o, p, c, d, a, q in lines]
    custs = [(k, None, n, f, l, country, None, None, b, None) for k, n, f, l, country, b in customers]
    prods = [(k, None, None, n, None, c, s, None, cost, None, None) for k, n, c, s, cost in products]
    return (spark.createDataFrame(sales, SALES), spark.createDataFrame(custs, CUSTOMERS),
            spark.createDataFrame(prods, PRODUCTS))


def duck(s, c, p):
    con = duckdb.connect()
    for name, df in (("fact_sales", s), ("dim_customers", c), ("dim_products", p)):
        arrow = pa.Table.from_pylist([r.asDict() for r in df.collect()],
                                     schema=_arrow(df.schema))
        con.register(name, arrow)
    return con


def _arrow(schema):
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
             "smallint": pa.int16(), "date": pa.date32()}
    return pa.schema([pa.field(f.name, types[f.dataType.simpleString()]) for f in schema.fields])


def norm(rows):
    out = [tuple(round(float(v), 6) if isinstance(v, (float, decimal.Decimal)) else v for v in r)
           for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, max_size=25), st.lists(customer, max_size=7), st.lists(product, max_size=7))
def test_random_tables_agree_with_sql(spark, lines, customers, products):
    s, c, p = tables(spark, lines, customers, products)
    con = duck(s, c, p)
    checks = [
        (segmentation.customer_segments(s, c), segmentation.CUSTOMER_SEGMENTS_SQL),
        (contribution.category_contribution(s, p), contribution.CATEGORY_CONTRIBUTION_SQL),
        (contribution.country_contribution(s, c), contribution.COUNTRY_CONTRIBUTION_SQL),
        (quality.orphan_sales_summary(s, c, p), quality.ORPHAN_SALES_SUMMARY_SQL),
        (segmentation.age_group_category_sales(s, c, p), segmentation.AGE_GROUP_CATEGORY_SALES_SQL),
        (segmentation.vip_qualification_month(s), segmentation.VIP_QUALIFICATION_MONTH_SQL),
        (performance.category_performance(s, p), performance.CATEGORY_PERFORMANCE_SQL),
        (performance.customer_yearly_performance(s), performance.CUSTOMER_YEARLY_PERFORMANCE_SQL),
        (trends.sales_trend(s), trends.SALES_TREND_SQL),
        (trends.yoy_monthly_sales(s), trends.YOY_MONTHLY_SALES_SQL),
        (trends.monthly_sales_by_country(s, c), trends.MONTHLY_SALES_BY_COUNTRY_SQL),
        (retention.cohort_retention(s), retention.COHORT_RETENTION_SQL),
        (reports.order_summary(s), reports.ORDER_SUMMARY_SQL),
        (quality.duplicate_dimension_keys(c, p), quality.DUPLICATE_DIMENSION_KEYS_SQL),
    ]
    for df, sql in checks:
        assert norm(df.collect()) == norm(con.execute(sql).fetchall()), sql[:60]


def test_cube_of_odd_lines_agrees_with_sql(spark):
    """NULL and unknown keys, repeated lines and listings, an order of two buyers; made up for the test."""
    may, june = dt.date(2021, 5, 3), dt.date(2021, 6, 9)
    lines = [("SO1", 1, 1, may, 10, 1), ("SO1", 1, 1, may, 10, 1), ("SO1", 2, 2, june, 7, None), ("SO2", None, 1, june, None, 2),
             (None, 1, 1, may, 5, 1), ("SO3", 9, None, may, 8, 1), ("SO4", 2, 9, may, 4, 1), ("SO5", 1, 1, None, 6, 1)]
    customers = [(1, "C1", None, None, "France", None), (1, "C1", None, None, "Peru", None), (2, "C2", None, None, None, None)]
    products = [(1, "Alpha", "Bikes", None, 1), (1, "Alpha", "Bikes", None, 1), (2, "Beta", None, None, 1)]
    star = tables(spark, lines, customers, products)
    assert norm(cube.sales_cube(*star).collect()) == norm(duck(*star).execute(cube.SALES_CUBE_SQL).fetchall())
    assert cube.sales_cube(star[0].limit(0), *star[1:]).collect() == []
