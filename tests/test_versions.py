"""Histories of customers and products. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import duckdb

from tests.landing_rows import GOOD_CUSTOMER, GOOD_SALES, delivery, frame, lines
from tillroll.plans.versions import DIMENSION_VERSIONS_SQL, load_history
from tillroll.sources.published import current_versions, read_current
from tillroll.sources.star import read_landing


def test_any_order_of_deliveries_agrees_with_sql(spark, data_dir, scratch):
    landing = read_landing(spark, f"{data_dir}/sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landing_lines AS FROM '{data_dir}/sf0.001/landing_lines.parquet'")
    expected = sorted(map(repr, con.execute(DIMENSION_VERSIONS_SQL).fetchall()))
    newest = landing.agg({"batch_id": "max"}).first()[0]
    load_history(spark, landing.where(f"batch_id = {newest}"), scratch)
    got = load_history(spark, landing, scratch)
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected
    before = current_versions(spark, f"{scratch}/history")
    assert sorted(repr(tuple(r)) for r in load_history(spark, landing, scratch).collect()) == expected
    assert current_versions(spark, f"{scratch}/history") == before


def test_a_sale_counts_for_the_version_of_its_day(spark, scratch):
    ordered = next(dt.date.fromisoformat(f) for f in GOOD_SALES.split(",") if f.count("-") == 2)
    at = dt.datetime.combine(ordered, dt.time(9))
    day = dt.timedelta(1)
    moved, back = GOOD_CUSTOMER.replace("France", "Spain"), GOOD_CUSTOMER
    rows = delivery(1, at - 9 * day, [GOOD_SALES, GOOD_SALES, "broken"])
    for batch, when, text in ((2, at - 5 * day, back), (3, at, moved), (4, at + day, back)):
        rows += lines(batch, when, {"dim_customers": ["header", "broken", text]})
    got = load_history(spark, frame(spark, rows), scratch).where("dimension = 'dim_customers'").orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.batch_id, r.sales_lines, r.total_sales) for r in got] == [
        (1, at - 9 * day, at, 1, 0, None), (2, at, at + day, 3, 2, 600), (3, at + day, None, 4, 0, None)]
    kept = read_current(spark, f"{scratch}/history", "dim_customers").orderBy("version").collect()
    assert [r.country for r in kept] == ["France", "Spain", "France"]


def test_nothing_delivered_gives_no_versions(spark, scratch):
    assert load_history(spark, frame(spark, []), scratch).count() == 0
