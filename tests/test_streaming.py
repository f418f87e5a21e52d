"""Live reports and continuous ingest: equal to batch, late lines, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.golden import AS_OF, CUSTOMER_ROWS, SALES_ROWS, star
from tests.landing_rows import GOOD_SALES, delivery
from tillroll import streaming
from tillroll.plans import contribution, reports, trends
from tillroll.schemas import CUSTOMERS, LANDING_LINES, SALES
from tillroll.sources import landing

ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(),
         "date": pa.date32(), "timestamp_ntz": pa.timestamp("us")}


def write_piece(folder: str, name: str, schema, rows) -> None:
    fields = [pa.field(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, fields)],
                                 schema=pa.schema(fields))
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=_key) == sorted(map(tuple, b.collect()), key=_key)


@pytest.fixture()
def golden(spark):
    return star(spark)


@pytest.fixture(scope="module")
def golden_rows():
    return CUSTOMER_ROWS


def live_reports(t):
    return {
        "sales_trend": (streaming.SALES_TREND, trends.sales_trend(t.fact_sales)),
        "running_sales": (streaming.RUNNING_SALES, trends.running_sales(t.fact_sales)),
        "category_contribution": (streaming.category_contribution(t.dim_products),
                                  contribution.category_contribution(t.fact_sales, t.dim_products)),
        "customer_report": (streaming.customer_report(t.dim_customers, AS_OF),
                            reports.customer_report(t.fact_sales, t.dim_customers, AS_OF)),
        "product_report": (streaming.product_report(t.dim_products, AS_OF),
                           reports.product_report(t.fact_sales, t.dim_products, AS_OF)),
    }


def test_live_reports_equal_batch_after_late_lines_and_restart(spark, scratch, golden):
    source = os.path.join(scratch, "sales")
    # The newest lines arrive first; older (late) lines arrive in a later file.
    newest_first = sorted(SALES_ROWS, key=lambda r: (r[3] is None, r[3]), reverse=True)
    write_piece(source, "part-1.parquet", SALES, newest_first[:5])
    write_piece(source, "part-2.parquet", SALES, newest_first[5:9])
    for name, (live, _) in live_reports(golden).items():
        live.run(spark, source, os.path.join(scratch, name), max_files_per_trigger=1)
    write_piece(source, "part-3.parquet", SALES, newest_first[9:])
    for name, (live, batch) in live_reports(golden).items():
        got = live.run(spark, source, os.path.join(scratch, name), max_files_per_trigger=1)
        assert same(got, batch), name
        again = live.run(spark, source, os.path.join(scratch, name))
        assert same(again, batch), name


def test_replayed_micro_batch_changes_nothing(spark, scratch, golden):
    root = os.path.join(scratch, "fold")
    fold = streaming.IncrementalFold(root, streaming.RUNNING_SALES.parts)
    fold(golden.fact_sales, 0)
    fold(golden.fact_sales, 0)
    part = fold.current_parts(spark, golden.fact_sales.limit(0))["monthly"]
    assert sorted(r.sales_amount for r in part.collect()) == [10, 35, 2510, 2540, 60016]


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    source = os.path.join(scratch, "landing")
    t0 = dt.datetime(2024, 1, 1)
    second = delivery(2, t0 + dt.timedelta(days=1), sales=[GOOD_SALES, "broken", GOOD_SALES])
    first = delivery(1, t0)
    # The later delivery arrives first, and the earlier one in two pieces.
    write_piece(source, "a.parquet", LANDING_LINES, second)
    root = os.path.join(scratch, "ingest")
    streaming.ingest_sales_files(spark, source, root)
    write_piece(source, "b.parquet", LANDING_LINES, first[:3])
    write_piece(source, "c.parquet", LANDING_LINES, first[3:])
    got = streaming.ingest_sales_files(spark, source, root, max_files_per_trigger=1)
    again = streaming.ingest_sales_files(spark, source, root)
    expected = landing.load_file_rows(spark.createDataFrame(first + second, LANDING_LINES),
                                      "fact_sales")
    assert same(got, expected) and same(again, expected)
    assert got.count() == 3
    bad = streaming.rejected(spark, root).collect()
    assert [(r.line_no, r.line, r.reason) for r in bad] == [(3, "broken", "field_count")]


def test_live_reports_without_broadcast_equal_batch(spark, scratch, golden):
    from tillroll.operators.joins import BROADCAST_ROWS_CONF

    source = os.path.join(scratch, "sales")
    write_piece(source, "part-1.parquet", SALES, SALES_ROWS[:7])
    write_piece(source, "part-2.parquet", SALES, SALES_ROWS[7:])
    expected = {n: batch for n, (_, batch) in live_reports(golden).items()
                if n in ("customer_report", "product_report")}
    expected = {n: sorted(map(str, df.collect())) for n, df in expected.items()}
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, (live, _) in live_reports(golden).items():
            if name in expected:
                got = live.run(spark, source, os.path.join(scratch, name), max_files_per_trigger=1)
                assert sorted(map(str, got.collect())) == expected[name], name
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_change_log_keeps_latest_totals_and_ignores_replays(spark, scratch):
    from pyspark.sql import functions as F

    from tillroll.streaming.fold import ChangeLog, KeyedTotals

    totals = KeyedTotals("customer_key", lambda: [F.sum("sales_amount").alias("sales")],
                         lambda lines: lines)
    path = os.path.join(scratch, "changes")
    empty = spark.createDataFrame([], SALES)
    assert totals.current(spark, path, empty).count() == 0
    log = ChangeLog(path, "customer_key", snapshot_every=2)
    first = spark.createDataFrame([(1, 10), (2, 5)], "customer_key long, sales long")
    log(first, 0)
    log(first, 0)
    log(spark.createDataFrame([(1, 25)], "customer_key long, sales long"), 1)
    got = sorted(tuple(r) for r in totals.current(spark, path, empty).collect())
    assert got == [(1, 25), (2, 5)]
    # Epoch 2 also publishes a snapshot; epoch 3 comes after it.
    log(spark.createDataFrame([(3, 7)], "customer_key long, sales long"), 2)
    log(spark.createDataFrame([(2, 6)], "customer_key long, sales long"), 3)
    got = sorted(tuple(r) for r in totals.current(spark, path, empty).collect())
    assert got == [(1, 25), (2, 6), (3, 7)]


def test_batch_totals_survive_merging_and_replays(spark, scratch):
    totals = streaming.fold.BatchTotals(scratch, streaming.SALES_TREND.parts["monthly"], together=2)
    day = dt.date(2024, 1, 5)
    for batch_id in range(5):
        line = ("SO1", 1, 1, day, day, day, 10 ** batch_id, 1, 1)
        totals(spark.createDataFrame([line], SALES), batch_id)
        totals(spark.createDataFrame([line], SALES), batch_id)
        rows = totals.current(spark, spark.createDataFrame([], SALES)).collect()
        assert sum(r.sales for r in rows) == int("1" * (batch_id + 1))
        assert len(rows) <= 3


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(
    st.sampled_from(["SO1", "SO2", "SO3", None]), st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2022, 12, 31))),
    st.one_of(st.none(), st.integers(-20, 6000)), st.one_of(st.none(), st.integers(0, 5))),
    min_size=1, max_size=20), st.integers(1, 3))
def test_random_arrivals_equal_batch(spark, tmp_path_factory, golden_rows, lines, pieces):
    # The order lines are generated, made up for the test.
    scratch = str(tmp_path_factory.mktemp("arrivals"))
    full = [(o, p, c, d, None, None, a, q, None) for o, p, c, d, a, q in lines]
    source = os.path.join(scratch, "sales")
    for i in range(pieces):
        write_piece(source, f"part-{i}.parquet", SALES, full[i::pieces])
    sales = spark.createDataFrame(full, SALES)
    customers = spark.createDataFrame(golden_rows, CUSTOMERS)
    for name, live, batch in (
            ("trend", streaming.SALES_TREND, trends.sales_trend(sales)),
            ("customers", streaming.customer_report(customers, AS_OF),
             reports.customer_report(sales, customers, AS_OF))):
        got = live.run(spark, source, os.path.join(scratch, name), max_files_per_trigger=1)
        assert same(got, batch), name
