"""Physical plans: pushed-down filters, pruned scans, no Python, checked broadcasts.

Also checks that the shuffle-join path taken for a dimension too large to
broadcast gives the same results as the broadcast path.
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests.golden import AS_OF, star
from tillroll import jobs
from tillroll.operators.joins import BROADCAST_ROWS_CONF
from tillroll.plans import contribution, reports, segmentation, trends


def plan(df) -> str:
    """The physical plan text that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small_folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_date_filter_reaches_the_scan_and_unused_columns_are_pruned(spark, small_folder):
    p = plan(jobs.sales_trend(spark, small_folder))
    assert "PushedFilters: [IsNotNull(order_date)]" in p
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,sales_amount:int,quantity:smallint>" in p


def test_no_python_and_no_cross_join_in_any_batch_job(spark, small_folder):
    stateful = ("stream_", "warehouse_", "silver_", "analytics_")
    names = [n for n in dir(jobs) if not n.startswith(("_", *stateful))
             and getattr(getattr(jobs, n), "__module__", None) == jobs.__name__]
    assert len(names) >= 50
    for name in names:
        p = plan(getattr(jobs, name)(spark, small_folder))
        assert "Python" not in p and "ArrowEval" not in p, name
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p, name


def test_small_dimension_is_broadcast(spark, small_folder):
    assert "BroadcastHashJoin" in plan(jobs.product_report(spark, small_folder))


def test_large_dimension_is_joined_with_a_shuffle_and_gives_the_same_result(spark):
    t = star(spark)
    s, c, p = t.fact_sales, t.dim_customers, t.dim_products
    queries = [lambda: reports.customer_report(s, c, AS_OF), lambda: reports.product_report(s, p, AS_OF),
               lambda: contribution.country_contribution(s, c),
               lambda: segmentation.customer_segments(s, c),
               lambda: trends.monthly_sales_by_country(s, c)]
    broadcast = [sorted(map(str, q().collect())) for q in queries]
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(queries[0]())
        shuffled = [sorted(map(str, q().collect())) for q in queries]
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_windows_run_on_aggregates_not_lines(spark, small_folder):
    p = plan(jobs.two_month_sales(spark, small_folder))
    window_at = p.index("Window")
    assert "HashAggregate" in p[window_at:]


def test_broadcast_probe_is_bounded(spark):
    from tillroll.operators import fits_broadcast

    ten = spark.range(10)
    assert fits_broadcast(ten, max_rows=10)
    assert not fits_broadcast(ten, max_rows=9)
    assert not fits_broadcast(ten, max_rows=0)
    assert fits_broadcast(ten.limit(0), max_rows=1)


def test_spread_only_widens_narrow_inputs(spark):
    from tillroll.operators import spread

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == slots
    wide = spark.range(100).repartition(slots)
    assert spread(wide).rdd.getNumPartitions() == slots
    assert spread(wide) is wide
