"""Yearly margin per catalogue number, at the cost that was valid on the order date.

A relisted product has a new key and a higher cost but the same catalogue number,
so a sale is costed by the listing of its number that had started last when it was
ordered (an as-of join). Each number's listings become periods that follow one
another without a gap: the first reaches back for ever, the last has no end. A date
then falls into exactly one period, and the as-of join is an equality join on the
product key with a date range beside it.

Lines are folded to product key and day first, so the listings, which have a fixed
size, never meet raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import fits_broadcast


def cost_periods(products: DataFrame) -> DataFrame:
    """``product_number, cost, valid_from, valid_until`` of every listing period.

    ``valid_from`` is NULL for a number's first period and ``valid_until``, the first
    day after it, for its last. Of listings that start on one day, the one with the
    larger product key counts, then the larger cost.
    """
    listed = (products.where(F.col("product_number").isNotNull()).groupBy("product_number", "start_date")
              .agg(F.max(F.struct("product_key", "cost"))["cost"].alias("cost")))
    by_start = Window.partitionBy("product_number").orderBy("start_date")
    return listed.select("product_number", "cost",
                         F.when(F.row_number().over(by_start) > 1, F.col("start_date")).alias("valid_from"),
                         F.lead("start_date").over(by_start).alias("valid_until"))


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per (order_year, product_number) of the dated lines.

    A line whose key is listed under several numbers counts for each of them, and for
    NULL if there is none. ``costed_sales``, ``total_cost`` and ``margin`` cover only
    lines whose amount, quantity and cost are known.
    """
    complete = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    daily = (sales.where(F.col("order_date").isNotNull()).groupBy("product_key", "order_date")
             .agg(F.sum("sales_amount").alias("sales"), F.sum(F.when(complete, F.col("sales_amount"))).alias("complete_sales"),
                  F.sum(F.when(complete, F.col("quantity"))).alias("units")))
    numbers = products.select(F.col("product_key").alias("listed_key"), "product_number").where(
        "listed_key IS NOT NULL AND product_number IS NOT NULL").distinct()
    costs = numbers.join(cost_periods(products), "product_number")
    if fits_broadcast(products):  # there are no more numbers of a key, nor periods of a number, than listings
        costs = F.broadcast(costs)
    on_date = ((F.col("product_key") == F.col("listed_key"))
               & (F.col("valid_from").isNull() | (F.col("order_date") >= F.col("valid_from")))
               & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until"))))
    costed = F.when(F.col("cost").isNotNull(), F.col("complete_sales"))
    yearly = (daily.join(costs, on_date, "left").groupBy(F.year("order_date").alias("order_year"), "product_number")
              .agg(F.sum("sales").alias("total_sales"), F.sum(costed).alias("costed_sales"),
                   F.sum(F.col("units") * F.col("cost")).alias("total_cost")))
    return yearly.withColumn("margin", F.col("costed_sales") - F.col("total_cost"))


PRODUCT_MARGIN_SQL = """
WITH numbers AS (
  SELECT DISTINCT product_key, product_number FROM dim_products WHERE product_number IS NOT NULL),
lines AS (
  SELECT year(s.order_date) AS order_year, n.product_number, s.sales_amount, s.quantity,
         (SELECT p.cost FROM dim_products p WHERE p.product_number = n.product_number
          ORDER BY p.start_date IS NULL OR p.start_date <= s.order_date DESC,
                   CASE WHEN p.start_date <= s.order_date THEN p.start_date END DESC NULLS LAST,
                   p.start_date ASC NULLS FIRST, p.product_key DESC NULLS LAST, p.cost DESC NULLS LAST
          LIMIT 1) AS cost
  FROM fact_sales s LEFT JOIN numbers n ON n.product_key = s.product_key
  WHERE s.order_date IS NOT NULL)
SELECT order_year, product_number, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_amount) FILTER (quantity IS NOT NULL AND cost IS NOT NULL) AS BIGINT) AS costed_sales,
       CAST(sum(quantity::BIGINT * cost) FILTER (sales_amount IS NOT NULL) AS BIGINT) AS total_cost,
       costed_sales - total_cost AS margin
FROM lines GROUP BY 1, 2
"""
