"""The customer and product reports as they stood on past reporting dates.

A report of one date shows today's types and segments. To see how they develop,
both reports are made again for each of several dates, from the order lines
dated up to that day, and kept as published tables.

The lines are read once for all dates: they are totalled per customer or product and
period between reporting dates, and each report adds up the periods before its date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.sources.published import current_versions, publish, read_current
from tillroll.sources.star import StarTables

#: The last day of each year that the sales cover.
YEAR_ENDS = tuple(dt.date(year, 12, 31) for year in range(2019, 2025))


def report_history(spark: SparkSession, star: StarTables, root: str,
                   reporting_dates: Iterable[dt.date] = YEAR_ENDS) -> DataFrame:
    """Publish both reports for every date; return members, sales and recency per label.

    The reports are tables ``customer_report_<date>`` and ``product_report_<date>``
    under ``root``. A date that is run again gets new tables in place of the old
    ones. The customer dimension and the product dimension are used as they are.
    """
    dates = sorted(set(reporting_dates))
    if not dates:
        raise ValueError("name at least one reporting date")
    # A line's period is the first reporting date that includes it.
    period = F.lit(None).cast("date")
    for date in reversed(dates):
        period = F.when(F.col("order_date") <= F.lit(date), F.lit(date)).otherwise(period)
    known = star.fact_sales.where(F.col("order_date") <= F.lit(dates[-1])).withColumn("period", period)
    customers, products = star.dim_customers, star.dim_products
    of_customers = (reports.customer_measures(), reports.CUSTOMER_DISTINCT)
    of_products = (reports.product_measures(), reports.PRODUCT_DISTINCT)
    by_customer = reports.key_totals(known, customers, "customer_key", *of_customers, ["period"]).checkpoint()
    by_product = reports.key_totals(known, products, "product_key", *of_products, ["period"]).checkpoint()
    tables = {}
    for date in dates:
        until = F.col("period") <= F.lit(date)
        per_customer = reports.merged_totals(by_customer.where(until), ["customer_key"], *of_customers)
        per_product = reports.merged_totals(by_product.where(until), ["product_key"], *of_products)
        tables[f"customer_report_{date}"] = reports.finish_customer_report(reports.group_totals(
            per_customer, customers, lambda rows, dim, date=date: reports.with_customer_group(rows, dim, date),
            reports.CUSTOMER_GROUP, *of_customers), date)
        tables[f"product_report_{date}"] = reports.finish_product_report(reports.group_totals(
            per_product, products, reports.with_product_group, reports.PRODUCT_GROUP, *of_products), date)
    publish(spark, root, tables, uuid.uuid4().hex)

    versions, out = current_versions(spark, root), None
    for date in dates:
        for report, label in (("customer_report", "type_of_customer"), ("product_report", "product_segment")):
            part = (read_current(spark, root, f"{report}_{date}", versions)
                    .groupBy(F.lit(date).alias("as_of"), F.lit(report).alias("report"), F.col(label).alias("label"))
                    .agg(F.count(F.lit(1)).alias("members"), F.sum("total_sales").alias("total_sales"),
                         F.avg("recency").alias("avg_recency")))
            out = part if out is None else out.unionByName(part)
    return out
