"""Structured Streaming: continuous ingest and live reports."""

from tillroll.streaming.dashboard import sales_dashboard
from tillroll.streaming.fold import IncrementalFold, Part
from tillroll.streaming.ingest import ingest_sales_files, ingested, rejected
from tillroll.streaming.live import (
    RUNNING_SALES,
    SALES_TREND,
    LiveReport,
    category_contribution,
    customer_report,
    product_report,
)
from tillroll.streaming.sources import run_until_caught_up, start_catching_up, table_stream, wait_for

__all__ = ["IncrementalFold", "LiveReport", "Part", "RUNNING_SALES", "SALES_TREND",
           "category_contribution", "customer_report", "ingest_sales_files", "ingested",
           "product_report", "rejected", "run_until_caught_up", "sales_dashboard", "start_catching_up", "table_stream",
           "wait_for"]
