"""The live dashboard after every piece of the deliveries. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import duckdb

from tests.landing_rows import GOOD_CUSTOMER, GOOD_PRODUCT, GOOD_SALES, delivery, frame, lines
from tillroll.streaming.dashboard import STREAM_SALES_DASHBOARD_SQL, sales_dashboard


def test_every_piece_gives_the_result_of_all_lines_so_far(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    second = GOOD_SALES.replace("SO1", "SO2").replace("300", "50")
    first = delivery(1, day(1), [GOOD_SALES, second, "broken"])
    pieces = [
        first[-3:],  # sales before their customers and products
        first[:-3],
        lines(2, day(2), {"dim_customers": ["h", GOOD_CUSTOMER.replace("France", "Spain")], "fact_sales": ["h", second]}),
        lines(3, day(3), {"dim_products": ["h", GOOD_PRODUCT.replace("Bikes ", "")]}),
    ]
    source, seen, countries = f"{tmp_path}/in", [], []
    for piece in pieces:
        frame(spark, piece).coalesce(1).write.mode("append").parquet(source)
        seen += piece
        con = duckdb.connect()
        con.execute("CREATE TABLE landing_lines (batch_id BIGINT, file_name VARCHAR, line_no INT, received_at TIMESTAMP, line VARCHAR)")
        con.executemany("INSERT INTO landing_lines VALUES (?, ?, ?, ?, ?)", seen)
        expected = sorted(map(repr, con.execute(STREAM_SALES_DASHBOARD_SQL).fetchall()))
        for _ in range(2):  # starting again without anything new changes nothing
            got = sales_dashboard(spark, source, f"{tmp_path}/out").collect()
            assert sorted(repr(tuple(r)) for r in got) == expected
        countries.append({(r.country, r.category) for r in got})
    assert countries == [{(None, None)}, {("France", "Bikes ")}, {("Spain", "Bikes ")}, {("Spain", None)}]
