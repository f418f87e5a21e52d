"""Typed load of delivered CSV lines: positions, NULLs, ranges, reasons."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.landing_rows import (
    GOOD_SALES,
    SALES_HEADER,
    delivery,
    frame,
    lines,
)
from tillroll.sources import landing

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def sales_rows(spark, body):
    df = frame(spark, lines(1, T0, {"fact_sales": [SALES_HEADER] + body}))
    return df


def test_header_is_skipped_and_fields_map_by_position(spark):
    got = landing.load_file_rows(frame(spark, delivery(1, T0)), "dim_customers").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.customer_key, r.customer_id, r.last_name, r.birthdate, r.create_date) == (
        1, 11, "O'Neil", dt.date(1980, 2, 29), dt.date(2020, 1, 1))


def test_text_is_kept_byte_for_byte(spark):
    r = landing.load_file_rows(frame(spark, delivery(1, T0)), "dim_products").collect()[0]
    assert r.product_name == '"Alpha" / Beta'
    assert r.category == "Bikes "
    assert r.product_line == "n/a"
    assert r.cost == 100


def test_empty_fields_are_null_and_quantity_255_loads(spark):
    body = ["SO2,,,,,,,255,\r", GOOD_SALES]
    got = landing.load_file_rows(sales_rows(spark, body), "fact_sales").orderBy("line_no").collect()
    assert [r.line_no for r in got] == [2, 3]
    first = got[0]
    assert first.order_number == "SO2" and first.product_key is None and first.quantity == 255
    assert first.order_date is None and first.price is None


# Deliberately broken lines, made up for the test.
@pytest.mark.parametrize("line,reason", [
    ("SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,256,1", "bad_integer"),
    ("SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,-1,1", "bad_integer"),
    ("SO1,7,1,2020-01-05,2020-01-08,2020-01-17,2147483648,1,1", "bad_integer"),
    ("SO1,7x,1,2020-01-05,2020-01-08,2020-01-17,300,1,1", "bad_integer"),
    ("SO1, 7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1", "bad_integer"),
    ("SO1,+7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1", "bad_integer"),
    ("SO1,99999999999999999999,1,2020-01-05,2020-01-08,2020-01-17,300,1,1", "bad_integer"),
    ("SO1,7,1,2021-02-29,2020-01-08,2020-01-17,300,1,1", "bad_date"),
    ("SO1,7,1,2020/01/05,2020-01-08,2020-01-17,300,1,1", "bad_date"),
    ("SO1,7,1,2020-1-5,2020-01-08,2020-01-17,300,1,1", "bad_date"),
    ("S" * 51 + ",7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1", "too_long"),
    ("SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,1", "field_count"),
    ("SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1,", "field_count"),
    ("", "field_count"),
    ("SO1,bad,1,2020-99-05,2020-01-08,2020-01-17,300,1,1", "bad_integer"),
    ("SO1,7,1,2020-99-05,2020-01-08,2020-01-17,x,1,1", "bad_date"),
])
def test_bad_lines_are_quarantined_with_first_reason(spark, line, reason):
    df = sales_rows(spark, [line, GOOD_SALES])
    bad = landing.quarantine(df).collect()
    assert [(b.line_no, b.line, b.reason) for b in bad] == [(2, line, reason)]
    assert landing.load_file_rows(df, "fact_sales").count() == 1


def test_fifty_characters_load_and_only_one_carriage_return_is_removed(spark):
    name = "é" * 50
    ok = f"{name},7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1\r"
    two_cr = "SO1,7,1,2020-01-05,2020-01-08,2020-01-17,300,1,1\r\r"
    df = sales_rows(spark, [ok, two_cr])
    assert [r.order_number for r in landing.load_file_rows(df, "fact_sales").collect()] == [name]
    assert [r.reason for r in landing.quarantine(df).collect()] == ["bad_integer"]


def test_loads_and_quarantine_cover_every_data_line(spark):
    body = [GOOD_SALES, "x", GOOD_SALES, "SO1,1,1,2020-01-01,,,1,999,1"]
    df = sales_rows(spark, body)
    loaded = landing.load_file_rows(df, "fact_sales").count()
    rejected = landing.quarantine(df).count()
    assert (loaded, rejected) == (2, 2)


def test_file_validation_marks_whole_deliveries(spark):
    rows = (delivery(1, T0)
            + delivery(2, T0 + dt.timedelta(days=1), sales=[GOOD_SALES, "broken"])
            + lines(3, T0, {"fact_sales": [SALES_HEADER, GOOD_SALES]}))
    v = {r.file_name: r for r in landing.file_validation(frame(spark, rows)).collect()}
    assert v["drop-000001/fact_sales.csv"].delivery_loadable is True
    assert v["drop-000001/dim_customers.csv"].data_lines == 1
    b2 = v["drop-000002/fact_sales.csv"]
    assert (b2.data_lines, b2.valid_lines, b2.invalid_lines, b2.delivery_loadable) == (2, 1, 1, False)
    assert v["drop-000002/dim_products.csv"].delivery_loadable is False
    assert v["drop-000003/fact_sales.csv"].delivery_loadable is False
