"""Work and memory of jobs that have to stay in proportion on very large sales tables."""

import datetime as dt
import os

import pytest

from tillroll import streaming
from tillroll.operators import partitions
from tillroll.plans import baskets, cube, history, quality, reports, segmentation
from tillroll.schemas import CUSTOMERS, PRODUCTS, SALES
from tillroll.sources.star import StarTables


@pytest.fixture()
def star(spark):
    day = dt.date(2021, 1, 1)
    lines = [(f"SO{i // 2}", i % 7, i % 5, day + dt.timedelta(i * 9), day, day, 10 + i, 1 + i % 3, 10) for i in range(120)]
    return StarTables(spark.createDataFrame(lines, SALES), spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([], PRODUCTS))


@pytest.mark.parametrize("job", [
    lambda t: reports.product_report(t.fact_sales, t.dim_products),
    lambda t: reports.customer_report(t.fact_sales, t.dim_customers),
    lambda t: reports.category_report(t.fact_sales, t.dim_products),
    lambda t: reports.order_summary(t.fact_sales),
    lambda t: quality.duplicate_sales_lines(t.fact_sales),
    lambda t: segmentation.age_group_category_sales(t.fact_sales, t.dim_customers, t.dim_products),
], ids=["product_report", "customer_report", "category_report", "order_summary", "duplicate_sales_lines",
        "age_group_category_sales"])
def test_a_task_groups_a_bounded_number_of_rows(star, monkeypatch, job):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    plan = job(star)._jdf.queryExecution().optimizedPlan().toString()
    assert ", 12" in "".join(line for line in plan.splitlines() if "RepartitionByExpression" in line)


def test_order_summary_does_not_repeat_lines_to_count_them(star):
    assert "Expand" not in reports.order_summary(star.fact_sales)._jdf.queryExecution().optimizedPlan().toString()


def test_reports_of_several_dates_read_the_lines_once(spark, star, scratch, monkeypatch):
    probes, keys = [], reports.dimension_keys
    monkeypatch.setattr(reports, "dimension_keys", lambda *x: probes.append(x) or keys(*x))
    history.report_history(spark, star, scratch, [dt.date(y, 12, 31) for y in (2021, 2022, 2023)])
    assert len(probes) == 2


def test_the_cube_joins_lines_once(star):
    plan = cube.sales_cube(star.fact_sales, star.dim_customers, star.dim_products)._jdf.queryExecution().optimizedPlan()
    assert "Join" not in plan.toString()


def test_only_products_of_frequent_pairs_are_searched(spark):
    orders = spark.createDataFrame([([1, 2, 3],), ([1, 2],), ([1, 4],), ([3],)], "items array<long>")
    found = baskets._in_frequent_pairs(orders, 2).collect()
    assert sorted(sorted(r["items"]) for r in found) == [[], [1], [1, 2], [1, 2]]


@pytest.mark.parametrize("report, dim, pairs", [(streaming.product_report, "dim_products", ("orders", "buyers")),
                                                (streaming.customer_report, "dim_customers", ("orders", "products"))])
def test_live_reports_keep_no_state_for_each_pair(spark, star, scratch, report, dim, pairs):
    star.fact_sales.write.parquet(f"{scratch}/sales")
    report(getattr(star, dim)).run(spark, f"{scratch}/sales", f"{scratch}/live")
    assert all(os.path.exists(f"{scratch}/live/checkpoint-{name}/offsets") for name in pairs)
    assert not any(os.path.exists(f"{scratch}/live/checkpoint-{name}/state") for name in pairs)


def test_lines_are_folded_to_keys_before_they_meet_the_dimension(spark, star):
    customers = spark.createDataFrame([(k,) + (None,) * 9 for k in (1, 1, 7, None)], CUSTOMERS)
    plan = reports.unknown_keys(star.fact_sales, customers, "customer_key")
    assert "Join" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r[0] for r in plan.collect()) == [0, 2, 3, 4]


def test_the_live_customer_report_keeps_no_state_for_each_customer(spark, star, scratch):
    star.fact_sales.write.parquet(f"{scratch}/sales")
    streaming.customer_report(star.dim_customers).run(spark, f"{scratch}/sales", f"{scratch}/live")
    checkpoints = [name for name in os.listdir(f"{scratch}/live") if name.startswith("checkpoint")]
    assert len(checkpoints) == 3
    assert not any(os.path.exists(f"{scratch}/live/{name}/state") for name in checkpoints)
