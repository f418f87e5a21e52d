"""Change over time: monthly and yearly sales trends and running totals.

All trends drop undated lines and count every other line, repeated lines and
lines whose keys have no dimension row included. Lines are grouped on the
first day of their month (a date, cheap to hash) and the ``yyyy-MM`` label is
formatted only on the aggregated rows.

Windows in this module run over aggregated months, at most twelve rows per
year of history, so an unpartitioned window (one task) is harmless there;
no window ever runs over raw order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_label, month_start, per_unit_price, percent_change, round2
from tillroll.functions.sketches import DEFAULT_LG_K, approx_distinct
from tillroll.operators import join_dimension


def dated_lines(sales: DataFrame) -> DataFrame:
    """Order lines that have an order date."""
    return sales.where(F.col("order_date").isNotNull())


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Per month start ``m``: ``total_sales`` of the dated lines."""
    return (dated_lines(sales)
            .groupBy(month_start("order_date").alias("m"))
            .agg(F.sum("sales_amount").alias("total_sales")))


def sales_trend(sales: DataFrame) -> DataFrame:
    """Monthly sales, distinct buying customers and units, by month."""
    monthly = (dated_lines(sales)
               .groupBy(month_start("order_date").alias("m"))
               .agg(F.sum("sales_amount").alias("sales"),
                    F.count_distinct("customer_key").alias("total_customers"),
                    F.sum("quantity").alias("total_quantity")))
    return monthly.orderBy("m").select(
        month_label("m").alias("year_month"), "sales", "total_customers", "total_quantity")


SALES_TREND_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(sum(sales_amount) AS BIGINT) AS sales,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def approx_sales_trend(sales: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Like :func:`sales_trend`, with a sketch estimate of distinct buyers.

    The sketch has a bounded size per month, so the distinct count shuffles
    per-task sketches rather than customer keys (see
    :mod:`tillroll.functions.sketches`).
    """
    monthly = (dated_lines(sales)
               .groupBy(month_start("order_date").alias("m"))
               .agg(F.sum("sales_amount").alias("sales"),
                    approx_distinct("customer_key", lg_k).alias("approx_customers"),
                    F.sum("quantity").alias("total_quantity")))
    return monthly.orderBy("m").select(
        month_label("m").alias("year_month"), "sales", "approx_customers", "total_quantity")


def two_month_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales, the previous selling month's sales and the two-month sum.

    The previous month is the nearest earlier month with dated lines; gaps
    are skipped, not read as zero. ``cumulative_sales`` is this month plus
    that one, NULL on the first month: it is not a running total.
    """
    w = Window.orderBy("m")
    out = (monthly_totals(sales)
           .withColumn("last_month_sale", F.lag("total_sales").over(w))
           .withColumn("cumulative_sales", F.col("total_sales") + F.col("last_month_sale")))
    return out.orderBy("m").select(
        month_label("m").alias("year_month"), "total_sales", "last_month_sale", "cumulative_sales")


TWO_MONTH_SALES_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT year_month, total_sales,
       lag(total_sales) OVER (ORDER BY year_month) AS last_month_sale,
       total_sales + lag(total_sales) OVER (ORDER BY year_month) AS cumulative_sales
FROM m ORDER BY year_month
"""


def running_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales and the all-time running total up to each month."""
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly_totals(sales)
            .select(F.col("m").alias("year_month"), "total_sales",
                    F.sum("total_sales").over(w).alias("running_total_sales")))


RUNNING_SALES_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT year_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY year_month) AS BIGINT) AS running_total_sales
FROM m
"""


def running_sales_by_year(sales: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    w = (Window.partitionBy(F.year("m")).orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly_totals(sales)
            .select(F.col("m").alias("year_month"), "total_sales",
                    F.sum("total_sales").over(w).alias("year_to_date_sales")))


RUNNING_SALES_BY_YEAR_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT year_month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(year_month) ORDER BY year_month) AS BIGINT)
         AS year_to_date_sales
FROM m
"""


def yearly_sales_trend(sales: DataFrame) -> DataFrame:
    """Yearly sales, distinct orders, distinct customers and units."""
    return (dated_lines(sales)
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.count_distinct("customer_key").alias("total_customers"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy("order_year"))


YEARLY_SALES_TREND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales, units and distinct orders per product category.

    Lines join every product row with their key (a key listed twice doubles
    its lines); lines without a product row fall in the NULL category.
    """
    lines = join_dimension(dated_lines(sales), products, "product_key", "product_key", ["category"])
    monthly = (lines.groupBy(month_start("order_date").alias("m"), "category")
               .agg(F.sum("sales_amount").alias("total_sales"),
                    F.sum("quantity").alias("total_quantity"),
                    F.count_distinct("order_number").alias("total_orders")))
    return monthly.orderBy("m", F.col("category").asc_nulls_first()).select(
        month_label("m").alias("year_month"), "category", "total_sales", "total_quantity",
        "total_orders")


MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT strftime(s.order_date, '%Y-%m') AS year_month, p.category,
       CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT s.order_number) AS total_orders
FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


def monthly_sales_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly sales and distinct buyers per customer country.

    Lines are first folded to (month, customer key), so the join to the
    customer dimension, which grows with the business, sees one row per
    buyer and month instead of every order line, and a single very active
    account cannot overload one join task.
    """
    per_buyer = (dated_lines(sales)
                 .groupBy(month_start("order_date").alias("m"), "customer_key")
                 .agg(F.sum("sales_amount").alias("sales")))
    joined = join_dimension(per_buyer, customers, "customer_key", "customer_key", ["country"])
    return (joined.groupBy("m", "country")
            .agg(F.sum("sales").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers"))
            .select(month_label("m").alias("year_month"), "country", "total_sales",
                    "total_customers"))


MONTHLY_SALES_BY_COUNTRY_SQL = """
SELECT strftime(s.order_date, '%Y-%m') AS year_month, c.country,
       CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT s.customer_key) AS total_customers
FROM fact_sales s LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
"""


def monthly_avg_selling_price(sales: DataFrame) -> DataFrame:
    """Monthly unweighted mean of per-unit line prices, with the lines it used.

    Each line with an amount and a non-zero quantity weighs the same,
    whatever its quantity.
    """
    unit = per_unit_price("sales_amount", "quantity")
    monthly = (dated_lines(sales)
               .groupBy(month_start("order_date").alias("m"))
               .agg(round2(F.avg(unit)).alias("asp"),
                    F.count(unit).alias("priced_lines"),
                    F.sum("quantity").alias("total_quantity")))
    return monthly.orderBy("m").select(
        month_label("m").alias("year_month"), "asp", "priced_lines", "total_quantity")


MONTHLY_AVG_SELLING_PRICE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(round(CAST(avg(CAST(sales_amount AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0))
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS asp,
       count(CAST(sales_amount AS DOUBLE) / nullif(CAST(quantity AS DOUBLE), 0)) AS priced_lines,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def yoy_monthly_sales(sales: DataFrame) -> DataFrame:
    """Each month's sales against the same calendar month a year earlier.

    Months are partitioned by calendar month, so the previous row of a
    partition is the same month of an earlier year; it stands in only when
    it is exactly one year earlier.
    """
    w = Window.partitionBy(F.month("m")).orderBy("m")
    prev_m, prev_total = F.lag("m").over(w), F.lag("total_sales").over(w)
    out = (monthly_totals(sales)
           .withColumn("prior_year_sales",
                       F.when(prev_m == F.add_months("m", -12), prev_total))
           .withColumn("pct_change", percent_change("total_sales", "prior_year_sales")))
    return out.orderBy("m").select(
        month_label("m").alias("year_month"), "total_sales", "prior_year_sales", "pct_change")


YOY_MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS year_month, a.total_sales, b.total_sales AS prior_year_sales,
       CAST(round(CAST((CAST(a.total_sales AS DOUBLE) - b.total_sales) / nullif(CAST(b.total_sales AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_change
FROM m a LEFT JOIN m b ON b.m = CAST(a.m - INTERVAL 1 YEAR AS DATE)
ORDER BY 1
"""
