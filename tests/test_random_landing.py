"""Random delivered lines: the typed load and its reasons agree with their SQL.

Every line here is generated, made up for the test, and many are broken on
purpose.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.schemas import LANDING_LINES
from tillroll.sources import landing

INTEGER = st.one_of(st.integers(-300, 300).map(str), st.sampled_from(
    ["", "7x", " 7", "+7", "007", "-0", "2147483648", "-2147483649", "9223372036854775808",
     "99999999999999999999", "1.5", "１"]))
DATE = st.one_of(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)).map(str), st.sampled_from(
    ["", "2021-02-29", "2020-02-29", "2020-13-01", "2020-04-31", "2020/01/05", "2020-1-5",
     "20200105", "2020-01-05 ", "x"]))
TEXT = st.one_of(st.text(alphabet="abcXYZ é'\"/-", max_size=8), st.sampled_from(
    ["", "n/a", "A" * 50, "B" * 51, "é" * 50, "é" * 51, "\"q\""]))


@st.composite
def sales_line(draw):
    fields = [draw(TEXT), draw(INTEGER), draw(INTEGER), draw(DATE), draw(DATE), draw(DATE),
              draw(INTEGER), draw(INTEGER), draw(INTEGER)]
    change = draw(st.sampled_from(["none"] * 6 + ["drop", "add"]))
    if change == "drop":
        fields = fields[:-1]
    elif change == "add":
        fields = fields + [draw(TEXT)]
    return ",".join(fields) + draw(st.sampled_from(["", "", "\r", "\r\r"]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sales_line(), min_size=1, max_size=30))
def test_random_sales_lines_agree_with_sql(spark, lines):
    received = dt.datetime(2024, 1, 1)
    rows = [(1, "drop-000001/fact_sales.csv", 1, received, "header")]
    rows += [(1, "drop-000001/fact_sales.csv", i + 2, received, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, LANDING_LINES)
    con = duckdb.connect()
    con.register("landing_lines", pa.Table.from_pylist(
        [dict(zip(LANDING_LINES.fieldNames(), r)) for r in rows],
        schema=pa.schema([("batch_id", pa.int64()), ("file_name", pa.string()),
                          ("line_no", pa.int32()), ("received_at", pa.timestamp("us")),
                          ("line", pa.string())])))
    loaded = sorted(map(tuple, landing.load_file_rows(df, "fact_sales").collect()))
    assert loaded == sorted(con.execute(landing.LOAD_SALES_FILE_SQL).fetchall())
    bad = sorted(map(tuple, landing.quarantine(df).collect()))
    assert bad == sorted(con.execute(landing.QUARANTINE_BAD_LINES_SQL).fetchall())
    assert len(loaded) + len(bad) == len(lines)
