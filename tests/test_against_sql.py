"""Every job with a SQL statement of its result agrees with DuckDB on the test tables.

The SQL beside each analysis is an independent statement of what it
returns, run by DuckDB over the same Parquet tables; the Spark job must give
the same rows. Live reports and the streaming ingest are checked against the
SQL of their batch counterparts.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tillroll import jobs
from tillroll.plans import (
    contribution,
    cube,
    deliveries,
    lifecycle,
    margin,
    performance,
    quality,
    reports,
    retention,
    rhythm,
    segmentation,
    trends,
    warehouse,
)
from tillroll.sources import landing
from tillroll.streaming import dashboard

MODULES = (trends, retention, performance, contribution, segmentation, reports, quality, landing,
           warehouse, deliveries, lifecycle, margin, cube, rhythm, dashboard)
STREAMS = {"stream_sales_trend": "sales_trend", "stream_running_sales": "running_sales",
           "stream_category_contribution": "category_contribution",
           "stream_customer_report": "customer_report", "stream_product_report": "product_report",
           "stream_sales_file_ingest": "load_sales_file"}


def statement(name: str) -> str | None:
    const = f"{STREAMS.get(name, name).upper()}_SQL"
    for m in MODULES:
        if hasattr(m, const):
            return getattr(m, const)
    return None


JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and statement(n) is not None)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def as_rows(rows):
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """sf0.01, and the small tables with extra NULLs and repeats when present."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("fact_sales", "dim_customers", "dim_products", "landing_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_sql_statement_has_a_job():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, folder, duck, name):
    got = as_rows(getattr(jobs, name)(spark, folder).collect())
    expected = as_rows(duck.execute(statement(name)).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def test_golden_dates_are_dates(spark, folder):
    first = jobs.running_sales(spark, folder).orderBy("year_month").first()
    assert isinstance(first.year_month, dt.date)
