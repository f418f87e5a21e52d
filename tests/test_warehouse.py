"""Full refresh, the middle layer and published batch runs."""

from __future__ import annotations

import datetime as dt

from tests.golden import AS_OF, star
from tests.landing_rows import GOOD_SALES, delivery, frame
from tillroll.plans import warehouse
from tillroll.sources.published import current_versions

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def test_refresh_takes_newest_clean_delivery_and_is_repeatable(spark, scratch):
    rows = (delivery(1, T0, sales=[GOOD_SALES, GOOD_SALES])
            + delivery(2, T0 + dt.timedelta(days=2), sales=[GOOD_SALES, "broken"])
            + delivery(3, T0 + dt.timedelta(days=1), sales=[GOOD_SALES]))
    out = warehouse.full_refresh(spark, frame(spark, rows), scratch)
    assert sorted(map(tuple, out.collect())) == [
        ("dim_customers", 3, 1), ("dim_products", 3, 1), ("fact_sales", 3, 1)]
    first = current_versions(spark, scratch)
    again = warehouse.full_refresh(spark, frame(spark, rows), scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    assert current_versions(spark, scratch) == first
    tables = warehouse.read_warehouse(spark, scratch)
    assert tables.fact_sales.count() == 1
    assert tables.dim_customers.columns[0] == "customer_key"


def test_repeated_lines_are_all_loaded(spark, scratch):
    rows = delivery(1, T0, sales=[GOOD_SALES, GOOD_SALES])
    out = {r.table_name: r.rows_loaded for r in warehouse.full_refresh(spark, frame(spark, rows), scratch).collect()}
    assert out["fact_sales"] == 2


def test_no_loadable_delivery_keeps_earlier_tables(spark, scratch):
    warehouse.full_refresh(spark, frame(spark, delivery(1, T0)), scratch)
    before = current_versions(spark, scratch)
    broken = delivery(2, T0 + dt.timedelta(days=1), sales=["broken"])
    assert warehouse.full_refresh(spark, frame(spark, broken), scratch).count() == 0
    assert current_versions(spark, scratch) == before


def test_silver_keeps_newest_dimension_versions(spark, scratch):
    newer = [(b, f, n, r, line.replace("Married", "Single") if "dim_customers" in f else line)
             for b, f, n, r, line in delivery(2, T0 + dt.timedelta(days=1))]
    rows = delivery(1, T0) + newer
    sizes = {r.table_name: r.rows_written for r in warehouse.build_silver(spark, frame(spark, rows), scratch).collect()}
    assert sizes == {"customers": 1, "products": 1, "sales": 2, "rejected_lines": 0}
    customers = warehouse.read_current(spark, scratch, "customers").collect()
    assert customers[0].marital_status == "Single" and customers[0].batch_id == 2
    before = current_versions(spark, scratch)
    warehouse.build_silver(spark, frame(spark, rows), scratch)
    assert current_versions(spark, scratch) == before
    warehouse.build_silver(spark, frame(spark, rows + delivery(3, T0 + dt.timedelta(days=2))), scratch)
    assert current_versions(spark, scratch) != before


def test_batch_run_publishes_each_analysis(spark, scratch):
    t = star(spark)
    out = {r.analysis: r.result_rows for r in warehouse.run_analyses(spark, t, scratch, AS_OF).collect()}
    assert out["sales_trend"] == 5 and out["customer_report"] == 7 and out["cost_segments"] == 4
    assert set(out) == set(warehouse.ANALYSES)
    published = warehouse.published_result(spark, scratch, "customer_report")
    assert published.count() == 7
    warehouse.run_analyses(spark, t, scratch, AS_OF)
    assert warehouse.published_result(spark, scratch, "sales_trend").count() == 5


def test_failed_publish_leaves_earlier_tables(spark, scratch):
    from pyspark.sql import functions as F

    from tillroll.sources.published import publish, read_current

    good = spark.range(3).withColumnRenamed("id", "x")
    publish(spark, scratch, {"a": good, "b": good}, "v1")
    before = current_versions(spark, scratch)
    failing = spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    try:
        publish(spark, scratch, {"a": good.withColumn("x", F.col("x") + 10), "b": failing}, "v2")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert current_versions(spark, scratch) == before
    assert sorted(r.x for r in read_current(spark, scratch, "a").collect()) == [0, 1, 2]


def test_empty_warehouse_then_refresh(spark, scratch):
    warehouse.full_refresh(spark, frame(spark, delivery(1, T0)), scratch)
    warehouse.empty_warehouse(spark, scratch)
    tables = warehouse.read_warehouse(spark, scratch)
    assert tables.fact_sales.count() == 0 and tables.dim_products.count() == 0
    assert tables.dim_customers.schema.fieldNames()[:2] == ["customer_key", "customer_id"]
    warehouse.full_refresh(spark, frame(spark, delivery(2, T0 + dt.timedelta(days=1))), scratch)
    assert warehouse.read_warehouse(spark, scratch).fact_sales.count() == 1


def test_changed_delivery_is_loaded_again(spark, scratch):
    first = delivery(1, T0)
    more = first + [(b, f, n + 1, r, line) for b, f, n, r, line in first if f.endswith("fact_sales.csv") and n > 1]
    loaded = lambda rows: {r.table_name: r.rows_loaded for r in warehouse.full_refresh(spark, frame(spark, rows), scratch).collect()}
    before = loaded(first)["fact_sales"]
    assert loaded(more)["fact_sales"] == 2 * before == warehouse.read_warehouse(spark, scratch).fact_sales.count()
    version = current_versions(spark, scratch)
    assert loaded(more)["fact_sales"] == 2 * before and current_versions(spark, scratch) == version


def test_ingest_starts_without_sales_and_takes_old_files(spark, tmp_path):
    import os

    from tillroll.streaming.ingest import ingest_sales_files

    rows, source, root = delivery(1, T0), tmp_path / "source", str(tmp_path / "out")
    frame(spark, [r for r in rows if "dim_" in r[1]]).write.parquet(str(source))
    assert ingest_sales_files(spark, str(source), root).count() == 0
    known = set(source.iterdir())
    sales = [r for r in rows if "fact_" in r[1]]
    frame(spark, sales).coalesce(1).write.mode("append").parquet(str(source))
    for path in set(source.iterdir()) - known:
        os.utime(path, (1.6e9, 1.6e9))
    assert ingest_sales_files(spark, str(source), root).count() == len(sales) - 1


def test_unknown_keys_spread_over_tasks_give_the_same_report(spark):
    from tillroll.plans import reports

    t = star(spark)
    report = lambda: sorted(map(str, reports.customer_report(t.fact_sales, t.dim_customers, AS_OF).collect()))
    small = report()
    spark.conf.set("tillroll.join.broadcastMaxRows", "0")
    try:
        assert report() == small
    finally:
        spark.conf.unset("tillroll.join.broadcastMaxRows")


def test_simultaneous_writers_all_publish_and_sets_stay_whole(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from tillroll.sources.published import publish, read_current

    root = str(tmp_path)

    def write(i: int) -> None:
        rows = spark.createDataFrame([(i,)], "writer int")
        publish(spark, root, {"a": rows, "b": rows, f"own_{i}": rows}, f"v{i}")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(12)))
    versions = current_versions(spark, root)
    assert {t for t in versions if t.startswith("own_")} == {f"own_{i}" for i in range(12)}
    assert versions["a"][0] == versions["b"][0]
    assert read_current(spark, root, "a").first() == read_current(spark, root, "b").first()


def test_the_newest_clean_delivery_is_found_behind_broken_ones(spark):
    day = dt.timedelta(days=1)
    rows = [line for batch in range(1, 9) for line in delivery(batch, T0 + min(batch, 3) * day, ["broken"] if batch > 3 else [GOOD_SALES])]
    assert warehouse.choose_delivery(frame(spark, rows)) == 3
    assert warehouse.choose_delivery(frame(spark, [r for r in rows if r[0] > 3])) is None
