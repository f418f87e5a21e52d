"""The command line runs a job into a new Parquet folder."""

from __future__ import annotations

import os

import pytest

from tillroll import jobs
from tillroll.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "customer_report" in names and "stream_sales_trend" in names
    assert len(names) >= 60


def test_main_writes_a_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "trend")
    main(["sales_trend", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    assert spark.range(1).count() == 1


def test_reporting_date_reaches_the_job(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "report")
    main(["category_report", folder, out, "--as-of", "2026-01-15"])
    later = {r.category: r.recency for r in spark.read.parquet(out).collect()}
    usual = {r.category: r.recency for r in jobs.category_report(spark, folder).collect()}
    assert later == {category: months + 12 for category, months in usual.items()}
    with pytest.raises(SystemExit):
        main(["sales_trend", folder, str(tmp_path / "none"), "--as-of", "2026-01-15"])
