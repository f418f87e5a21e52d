"""Loading deliveries through the middle layer, and loading real CSV files.

All lines are made up for the tests, broken ones included.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from tests.landing_rows import GOOD_CUSTOMER, GOOD_PRODUCT, GOOD_SALES, delivery, frame, lines
from tillroll.plans.loading import LOADED_SALES_SQL, load_csv_files, load_deliveries, quarantined_lines
from tillroll.schemas import STAR_SCHEMAS
from tillroll.sources.csv_files import read_csv_lines
from tillroll.sources.landing import quarantine
from tillroll.sources.published import read_current
from tillroll.sources.star import read_landing


def rows(df):
    return sorted(map(str, df.collect()))


def test_all_at_once_newest_first_or_twice_agree_with_sql(spark, data_dir, scratch):
    landing = read_landing(spark, f"{data_dir}/sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landing_lines AS FROM '{data_dir}/sf0.001/landing_lines.parquet'")
    expected = sorted(map(repr, con.execute(LOADED_SALES_SQL).fetchall()))
    once = load_deliveries(spark, landing, f"{scratch}/once")
    assert sorted(repr(tuple(r)) for r in once.collect()) == expected
    newest = landing.agg({"batch_id": "max"}).first()[0]
    load_deliveries(spark, landing.where(f"batch_id = {newest}"), f"{scratch}/steps")
    load_deliveries(spark, landing, f"{scratch}/steps")
    again = load_deliveries(spark, landing, f"{scratch}/steps")
    assert sorted(repr(tuple(r)) for r in again.collect()) == expected
    assert (rows(quarantined_lines(spark, f"{scratch}/steps").select("file_name", "line_no", "line", "reason"))
            == rows(quarantine(landing).select("file_name", "line_no", "line", "reason")))


def test_pieces_of_a_delivery_add_only_their_new_lines(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    whole = delivery(1, day, [GOOD_SALES, GOOD_SALES, "broken"])
    newer = lines(2, day + dt.timedelta(1), {"dim_customers": ["header", GOOD_CUSTOMER.replace("France", "")]})
    assert load_deliveries(spark, frame(spark, whole[-2:]), scratch).count() == 1
    assert load_deliveries(spark, frame(spark, newer), scratch).first().country is None
    found = load_deliveries(spark, frame(spark, whole + newer), scratch).collect()
    assert sorted(r.line_no for r in found) == [2, 3]
    assert {(r.customer_number, r.country, r.category) for r in found} == {("CU0000000001", None, "Bikes ")}
    assert quarantined_lines(spark, scratch).count() == 1


def test_a_line_sent_again_with_another_text_is_set_aside(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    other = GOOD_SALES.replace("300", "999")
    for sales in ([GOOD_SALES], [other, GOOD_SALES], [other, GOOD_SALES]):
        found = load_deliveries(spark, frame(spark, delivery(1, day, sales)), scratch)
    assert sorted((r.line_no, r.sales_amount) for r in found.collect()) == [(2, 300), (3, 300)]
    assert [(r.line_no, r.line, r.reason) for r in quarantined_lines(spark, scratch).collect()] == [(2, other, "changed_line")]


def test_nothing_delivered_gives_no_sales(spark, scratch):
    assert load_deliveries(spark, frame(spark, []), scratch).count() == 0


def test_csv_lines_keep_every_byte_and_number(spark, tmp_path):
    files = {
        "a +b%20/dim_customers.csv": "﻿head\r\n" + GOOD_CUSTOMER + "\n\n\"x\" , y\n",
        "dim_products.csv": "head\n" + "\n".join([GOOD_PRODUCT] * 40),
        "c/fact_sales.csv": "\n\r\n" + (GOOD_SALES + "\n") * 30 + "é,\n",
        "c/empty/fact_sales.csv": "",
        "c/other.csv": "not read\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(tmp_path / "in" / name), exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    expected = {(name, i, line) for name, text in files.items() if "other" not in name
                for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (before, "500"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = read_csv_lines(spark, str(tmp_path / "in")).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len(got) == len(expected) and {(r.file_name, r.line_no, r.line) for r in got} == expected
    for _ in range(2):  # loading again leaves the same tables
        out = load_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        assert {(r.file_name, r.line_no, r.line) for r in out} == expected
        assert all((r.status == "header") == (r.line_no == 1) for r in out)
        sizes = {t: read_current(spark, str(tmp_path / "out"), t).count() for t in [*STAR_SCHEMAS, "rejected_lines"]}
        assert sizes == {"dim_customers": 1, "dim_products": 40, "fact_sales": 30, "rejected_lines": 4}
