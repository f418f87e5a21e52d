"""Reports kept current while order lines keep arriving.

Each report reads the sales lines as a stream and folds every micro-batch
into parts (see :mod:`tillroll.streaming.fold`); the dimensions are read
whole when the report is produced. Lines are never dropped as late: an
order dated months ago simply updates its month, customer or product. After
all input is processed a report equals its batch counterpart over the whole
tables, and a stop and restart resumes from the recorded progress.

The parts of each report, and why they are enough:

* sales trend: sales and units per month, plus the distinct (month, customer
  key) pairs as a pair set, which give each month's distinct buyers;
* running sales: sales per month;
* category contribution: sales per product key, dated or not;
* customer report: sales, units, first and last date per customer key, kept
  as totals of each micro-batch, plus the distinct (customer key, order) and
  (customer key, product) pairs, kept as pair sets;
* product report: sales, units, first and last date, and the sum and count
  of per-unit prices per product key, plus the distinct (product key, order)
  and (product key, buyer) pairs, kept as pair sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import DEFAULT_AS_OF, month_label, month_start, per_unit_price
from tillroll.plans import contribution, reports, trends
from tillroll.schemas import SALES
from tillroll.streaming.fold import BatchTotals, IncrementalFold, Part
from tillroll.streaming.sources import start_catching_up, table_stream, wait_for


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull())


@dataclass(frozen=True)
class LiveReport:
    """A report over streamed sales lines: its parts and how to finish them.

    ``parts`` are folded per micro-batch (:class:`IncrementalFold`); they
    hold one row per month or product, so rewriting them each batch stays
    cheap. ``batch_totals`` hold one row per customer, a number that grows with
    the business, so each micro-batch only adds its own (:class:`BatchTotals`).
    ``pair_sets`` project lines onto pairs whose distinct values are counted, such as
    the (customer, order) pairs of dated lines, which grow with all history. They are
    appended to Parquet through the exactly-once file sink, so a micro-batch costs what
    it brings, not what came before. Nearly every line brings a new pair, so repeats are
    left to the report, which has to bring equal values together anyway.
    """

    parts: dict[str, Part]
    finish: Callable[[SparkSession, dict[str, DataFrame]], DataFrame]
    pair_sets: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    batch_totals: dict[str, Part] = field(default_factory=dict)

    def run(self, spark: SparkSession, source: str, root: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
        """Process all input available at ``source``; return the current report."""
        running = []
        if self.parts:
            fold = IncrementalFold(f"{root}/state", self.parts)
            stream = table_stream(spark, source, SALES, max_files_per_trigger)
            running.append(start_catching_up(stream.writeStream.foreachBatch(fold),
                                             f"{root}/checkpoint"))
        for name, part in self.batch_totals.items():
            stream = table_stream(spark, source, SALES, max_files_per_trigger)
            writer = stream.writeStream.foreachBatch(BatchTotals(f"{root}/batches/{name}", part))
            running.append(start_catching_up(writer, f"{root}/checkpoint-batches-{name}"))
        for name, project in self.pair_sets.items():
            pairs = project(table_stream(spark, source, SALES, max_files_per_trigger))
            writer = pairs.writeStream.format("parquet").option("path", f"{root}/pairs/{name}")
            running.append(start_catching_up(writer, f"{root}/checkpoint-{name}"))
        wait_for(*running)
        return self.current(spark, root)

    def current(self, spark: SparkSession, root: str) -> DataFrame:
        """The report as of the last processed micro-batch."""
        fold = IncrementalFold(f"{root}/state", self.parts)
        empty = spark.createDataFrame([], SALES)
        parts = fold.current_parts(spark, empty)
        for name, project in self.pair_sets.items():
            parts[name] = _read_or_empty(spark, f"{root}/pairs/{name}", project(empty))
        for name, part in self.batch_totals.items():
            parts[name] = BatchTotals(f"{root}/batches/{name}", part).current(spark, empty)
        return self.finish(spark, parts)


def _read_or_empty(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """Rows written to ``path`` by a file sink; ``empty`` before its first batch."""
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except Exception as err:  # no batch has been committed yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return empty
        raise


# Sales trend and running sales ---------------------------------------------

def _monthly_totals(lines: DataFrame) -> DataFrame:
    return (_dated(lines).groupBy(month_start("order_date").alias("m"))
            .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("total_quantity")))


def _monthly_buyers(lines: DataFrame) -> DataFrame:
    return (_dated(lines).where(F.col("customer_key").isNotNull())
            .select(month_start("order_date").alias("m"), "customer_key"))


def _sales_trend(spark: SparkSession, p: dict[str, DataFrame]) -> DataFrame:
    buyers = p["buyers"].groupBy("m").agg(F.count_distinct("customer_key").alias("total_customers"))
    return (p["monthly"].join(buyers, "m", "left")
            .orderBy("m")
            .select(month_label("m").alias("year_month"), "sales",
                    F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
                    "total_quantity"))


SALES_TREND = LiveReport(
    parts={"monthly": Part(_monthly_totals, ("m",),
                           {"sales": "sum", "total_quantity": "sum"})},
    pair_sets={"buyers": _monthly_buyers},
    finish=_sales_trend)


def _monthly(lines: DataFrame) -> DataFrame:
    return (_dated(lines).groupBy(month_start("order_date").alias("order_date"))
            .agg(F.sum("sales_amount").alias("sales_amount")))


RUNNING_SALES = LiveReport(
    parts={"monthly": Part(_monthly, ("order_date",), {"sales_amount": "sum"})},
    finish=lambda spark, p: trends.running_sales(p["monthly"]))


# Category contribution ------------------------------------------------------

def _per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_key").agg(F.sum("sales_amount").alias("sales_amount"),
                                            F.sum("quantity").alias("quantity"))


def category_contribution(products: DataFrame) -> LiveReport:
    """Live category contribution against the ``products`` dimension."""
    return LiveReport(
        parts={"per_product": Part(_per_product, ("product_key",),
                                   {"sales_amount": "sum", "quantity": "sum"})},
        finish=lambda spark, p: contribution.category_contribution(p["per_product"], products))


# Customer report --------------------------------------------------------------

def _pairs(key: str, other: str) -> Callable[[DataFrame], DataFrame]:
    """Projection of dated lines onto (``key``, ``other``) where ``other`` is known."""
    def project(lines: DataFrame) -> DataFrame:
        return _dated(lines).where(F.col(other).isNotNull()).select(key, other)
    return project


def _customer_totals(lines: DataFrame) -> DataFrame:
    return (_dated(lines).groupBy("customer_key")
            .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")))


def customer_report(customers: DataFrame,
                    as_of: dt.date | str | None = DEFAULT_AS_OF) -> LiveReport:
    """Live customer report against the ``customers`` dimension."""

    def finish(spark: SparkSession, p: dict[str, DataFrame]) -> DataFrame:
        measures = [("total_sales", F.sum("sales_amount"), "sum"),
                    ("total_quantity", F.sum("quantity"), "sum"),
                    ("first_order_date", F.min("first_date"), "min"),
                    ("last_order_date", F.max("last_date"), "max")]
        totals = reports.rolled_up_totals(
            p["totals"], customers, "customer_key",
            lambda r, d: reports.with_customer_group(r, d, as_of), reports.CUSTOMER_GROUP, measures,
            reports.CUSTOMER_DISTINCT, {"total_orders": p["orders"], "total_products": p["products"]})
        return reports.finish_customer_report(totals, as_of)

    return LiveReport(
        parts={},
        batch_totals={"totals": Part(_customer_totals, ("customer_key",),
                                     {"sales_amount": "sum", "quantity": "sum", "first_date": "min",
                                      "last_date": "max"})},
        pair_sets={"orders": _pairs("customer_key", "order_number"),
                   "products": _pairs("customer_key", "product_key")},
        finish=finish)


# Product report ---------------------------------------------------------------

def _product_totals(lines: DataFrame) -> DataFrame:
    unit = per_unit_price("sales_amount", "quantity")
    return (_dated(lines).groupBy("product_key")
            .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.sum(unit).alias("unit_sum"), F.count(unit).alias("unit_count")))


def product_report(products: DataFrame,
                   as_of: dt.date | str | None = DEFAULT_AS_OF) -> LiveReport:
    """Live product report against the ``products`` dimension."""

    def finish(spark: SparkSession, p: dict[str, DataFrame]) -> DataFrame:
        measures = [("first_order_date", F.min("first_date"), "min"),
                    ("last_order_date", F.max("last_date"), "max"),
                    ("total_sales", F.sum("sales_amount"), "sum"),
                    ("total_quantity", F.sum("quantity"), "sum"),
                    ("unit_sum", F.sum("unit_sum"), "sum"),
                    ("unit_count", F.sum("unit_count"), "sum")]
        totals = reports.rolled_up_totals(
            p["totals"], products, "product_key", reports.with_product_group, reports.PRODUCT_GROUP,
            measures, reports.PRODUCT_DISTINCT, {"total_orders": p["orders"], "total_customers": p["buyers"]})
        return reports.finish_product_report(totals, as_of)

    return LiveReport(
        parts={"totals": Part(_product_totals, ("product_key",),
                              {"sales_amount": "sum", "quantity": "sum", "first_date": "min",
                               "last_date": "max", "unit_sum": "sum", "unit_count": "sum"})},
        pair_sets={"orders": _pairs("product_key", "order_number"),
                   "buyers": _pairs("product_key", "customer_key")},
        finish=finish)
