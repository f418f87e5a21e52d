"""Buyer acquisition and retention by month.

Both analyses work on the distinct (customer, month) pairs of the dated
lines with a customer key. Folding lines to pairs first bounds every later
step by customers times months, whatever the number of lines, and a single
very active account is just one pair per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_boundaries, month_label, month_start


def buyer_months(sales: DataFrame) -> DataFrame:
    """Distinct ``customer_key, m`` pairs with ``cohort``, the buyer's first month."""
    pairs = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
             .select("customer_key", month_start("order_date").alias("m"))
             .distinct())
    return pairs.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_key")))


def monthly_new_customers(sales: DataFrame) -> DataFrame:
    """Per month: active buyers, first-time buyers and returning buyers."""
    per_month = (buyer_months(sales).groupBy("m")
                 .agg(F.count(F.lit(1)).alias("active_customers"),
                      F.count(F.when(F.col("m") == F.col("cohort"), 1)).alias("new_customers")))
    return per_month.orderBy("m").select(
        month_label("m").alias("year_month"), "active_customers", "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"))


MONTHLY_NEW_CUSTOMERS_SQL = """
WITH p AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(m) AS cohort FROM p GROUP BY 1)
SELECT strftime(p.m, '%Y-%m') AS year_month, count(*) AS active_customers,
       count(*) FILTER (WHERE p.m = f.cohort) AS new_customers,
       count(*) - count(*) FILTER (WHERE p.m = f.cohort) AS returning_customers
FROM p JOIN f USING (customer_key) GROUP BY 1 ORDER BY 1
"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers by first-order month, counted in each later month they buy again."""
    counts = (buyer_months(sales)
              .groupBy(F.col("cohort").alias("cohort_month"),
                       month_boundaries("cohort", "m").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
f AS (SELECT customer_key, min(m) AS cohort FROM p GROUP BY 1),
c AS (
  SELECT f.cohort AS cohort_month, CAST(date_diff('month', f.cohort, p.m) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM p JOIN f USING (customer_key) GROUP BY 1, 2)
SELECT cohort_month, months_since, active_customers,
       max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers / max(active_customers) FILTER (WHERE months_since = 0)
         OVER (PARTITION BY cohort_month) AS retention
FROM c
"""
