"""Listings and customers over time.

For products: when each listing started selling and whether buyers kept
ordering an old listing after the product was relisted. For customers: how
long after creation they first ordered and how long ago they last did.

A product is relisted under a new key with the same product number (a new
cost, a later start date). For each listing the next listing of the same
product number is found with a window over the product dimension, which has
one row per listing and is small; sales are then folded per listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import DEFAULT_AS_OF, as_of_date, month_boundaries


def listings(products: DataFrame) -> DataFrame:
    """Product rows with ``next_start_date``: the start of the product number's next listing.

    Listings without a product number, or with no later start date, have
    none. Listings that start the same day are not successors of each other.
    """
    # A range frame needs a numeric order: days since the epoch.
    later = (Window.partitionBy("product_number").orderBy(F.unix_date("start_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    return products.withColumn(
        "next_start_date",
        F.when(F.col("product_number").isNotNull() & F.col("start_date").isNotNull(),
               F.min("start_date").over(later)))


def product_lifecycle(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per listing: first and last sale, months from listing to first sale, and
    the sales dated on or after the product's next listing started.

    Every listing appears, sold or not; lines whose key has no listing are
    left out. A key listed twice contributes its lines once per row.
    """
    rows = listings(products).select(
        "product_key", "product_number", "product_name", "start_date", "next_start_date")
    # (product, day) pairs are bounded by products times days, whatever the
    # number of lines, so they can meet every listing, sold or not.
    per_key_day = (sales.where(F.col("order_date").isNotNull())
                   .groupBy("product_key", "order_date")
                   .agg(F.sum("sales_amount").alias("sales")))
    joined = rows.join(per_key_day, "product_key", "left")
    after = F.col("order_date") >= F.col("next_start_date")
    return (joined.groupBy("product_key", "product_number", "product_name", "start_date",
                           "next_start_date")
            .agg(F.min("order_date").alias("first_sale_date"),
                 F.max("order_date").alias("last_sale_date"),
                 F.sum("sales").alias("total_sales"),
                 F.sum(F.when(after, F.col("sales"))).alias("sales_after_relisting"))
            .withColumn("months_to_first_sale",
                        month_boundaries("start_date", "first_sale_date")))


PRODUCT_LIFECYCLE_SQL = """
WITH l AS (
  SELECT p.product_key, p.product_number, p.product_name, p.start_date,
         (SELECT min(q.start_date) FROM dim_products q
          WHERE q.product_number = p.product_number AND q.start_date > p.start_date) AS next_start_date
  FROM dim_products p)
SELECT l.product_key, l.product_number, l.product_name, l.start_date, l.next_start_date,
       min(s.order_date) AS first_sale_date, max(s.order_date) AS last_sale_date,
       CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(s.sales_amount) FILTER (WHERE s.order_date >= l.next_start_date) AS BIGINT)
         AS sales_after_relisting,
       CAST(date_diff('month', l.start_date, min(s.order_date)) AS INTEGER) AS months_to_first_sale
FROM l LEFT JOIN fact_sales s ON s.product_key = l.product_key AND s.order_date IS NOT NULL
GROUP BY l.product_key, l.product_number, l.product_name, l.start_date, l.next_start_date
"""


def customer_lifecycle(sales: DataFrame, customers: DataFrame,
                       as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Per customer version: its first and last order against its creation date.

    ``months_to_first_order`` counts month boundaries from ``create_date`` to
    the first dated order, and ``recency`` from the last order to ``as_of``.
    Every customer row appears, bought or not. Lines are folded per
    customer key before the join, so the join pairs two tables with one row
    per key, whatever the number of lines.
    """
    per_key = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"),
                    F.count_distinct("order_number").alias("total_orders"),
                    F.sum("sales_amount").alias("total_sales")))
    joined = customers.select("customer_key", "customer_number", "create_date").join(
        per_key, "customer_key", "left")
    return joined.select(
        "customer_key", "customer_number", "create_date", "first_order_date", "last_order_date",
        month_boundaries("create_date", "first_order_date").alias("months_to_first_order"),
        month_boundaries("last_order_date", as_of_date(as_of)).alias("recency"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "total_sales")


CUSTOMER_LIFECYCLE_SQL = """
WITH k AS (
  SELECT customer_key, min(order_date) AS f, max(order_date) AS l,
         count(DISTINCT order_number) AS o, CAST(sum(sales_amount) AS BIGINT) AS s
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1)
SELECT c.customer_key, c.customer_number, c.create_date, k.f AS first_order_date,
       k.l AS last_order_date,
       CAST(date_diff('month', c.create_date, k.f) AS INTEGER) AS months_to_first_order,
       CAST(date_diff('month', k.l, DATE '2025-01-15') AS INTEGER) AS recency,
       coalesce(k.o, 0) AS total_orders, k.s AS total_sales
FROM dim_customers c LEFT JOIN k ON c.customer_key = k.customer_key
"""
