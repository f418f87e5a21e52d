"""Sales by month, country and category with every subtotal.

Sums of subtotals are sums of sums, but buyers and orders must be counted once in each
subtotal, and expanding every line eight ways for that would shuffle eight times the
data. Instead, all combinations of month, country and category that one order (or one
buyer) occurs in are gathered, and its distinct subtotals are counted from there. The
gathered sets can't exceed the number of combinations, however large the account is.
Most orders lie in one of a few sets, so subtotals are worked out once for each set.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators import join_dimension
from tillroll.session import shared_dir

_KEPT = {"year_month": "all_months", "country": "all_countries", "category": "all_categories"}


def _ways(cells: Column) -> Column:
    """The distinct rows of the cube that an array of combinations counts in."""
    def rows(totals: tuple[bool, ...]) -> Column:
        return F.array_distinct(F.transform(cells, lambda cell: F.struct(
            *[F.lit(total).alias(flag) for flag, total in zip(_KEPT.values(), totals)],
            *[F.when(F.lit(not total), cell[c]).alias(c) for c, total in zip(_KEPT, totals)])))
    return F.concat(*[rows(totals) for totals in product((False, True), repeat=3)])


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units, orders and buyers for each combination and each subtotal.

    A totalled column is NULL and its flag is true, so lines without a country stay apart
    from the total. Lines count once for each dimension row with their key, and under NULL
    without one. Undated lines are left out.
    """
    lines = join_dimension(sales.where(F.col("order_date").isNotNull()), products, "product_key", "product_key", ["category"])
    folded = (lines.groupBy("customer_key", "order_number", month_start("order_date").alias("month"), "category")
              .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")))
    placed = join_dimension(folded, customers, "customer_key", "customer_key", ["country"])
    cell = F.struct(F.date_format("month", "yyyy-MM").alias("year_month"), "country", "category").alias("cell")
    shared_dir(sales.sparkSession)
    placed = placed.select("customer_key", "order_number", cell, "sales", "units").checkpoint()  # read three times
    none = F.lit(None).cast("long")
    sums = (placed.groupBy("cell").agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
            .select(F.explode(_ways(F.array("cell"))).alias("way"), "sales", "units", none.alias("orders"), none.alias("buyers")))
    parts = [sums]
    for key, name in (("order_number", "orders"), ("customer_key", "buyers")):
        found = (placed.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("cell")).alias("cells"))
                 .groupBy("cells").count()
                 .select(F.explode(_ways(F.col("cells"))).alias("way"), "count")
                 .groupBy("way").agg(F.sum("count").alias("count")))
        parts.append(found.select("way", *[(F.col("count") if c == name else none).alias(c)
                                           for c in ("sales", "units", "orders", "buyers")]))
    count = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("way")
            .agg(F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity"),
                 count("orders", "total_orders"), count("buyers", "total_customers"))
            .select(*[F.col("way")[c].alias(c) for c in (*_KEPT.values(), *_KEPT)],
                    "total_sales", "total_quantity", "total_orders", "total_customers"))


SALES_CUBE_SQL = """
SELECT grouping(year_month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, year_month, country, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM (SELECT strftime(s.order_date, '%Y-%m') AS year_month, c.country, p.category, s.*
      FROM fact_sales s LEFT JOIN dim_customers c ON c.customer_key = s.customer_key
      LEFT JOIN dim_products p ON p.product_key = s.product_key WHERE s.order_date IS NOT NULL)
GROUP BY CUBE (year_month, country, category)
"""
