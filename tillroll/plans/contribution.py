"""Part-to-whole analyses: each group's share of all sales.

These analyses keep undated lines unless stated otherwise. Lines are first
folded to the join key (a product or customer key), which turns billions of
order lines into one row per key before anything meets a dimension; a key
listed twice in the dimension still doubles its sales, exactly as joining the
lines would. The grand total is a window over the few aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import percent_of, percent_text
from tillroll.operators import join_dimension


def _sales_by_key(sales: DataFrame, key: str, *extra) -> DataFrame:
    return sales.groupBy(key, *extra).agg(F.sum("sales_amount").alias("sales"),
                                          F.sum("quantity").alias("quantity"))


def _grand_share(total: str = "total_sales") -> F.Column:
    return percent_of(total, F.sum(total).over(Window.partitionBy()))


def category_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all sales, undated lines included.

    ``contribution`` is the rounded percentage printed with six significant
    digits and a space before ``%``, for example ``15.3 %``.
    """
    per_key = _sales_by_key(sales, "product_key")
    joined = join_dimension(per_key, products, "product_key", "product_key", ["category"])
    per_category = joined.groupBy("category").agg(F.sum("sales").alias("total_sales"))
    return (per_category
            .select("category", "total_sales",
                    percent_text(_grand_share(), " %").alias("contribution"))
            .orderBy(F.desc("total_sales")))


CATEGORY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT p.category, CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key GROUP BY 1),
r AS (
  SELECT category, total_sales,
         CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) * 100
                         AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct
  FROM c)
SELECT category, total_sales,
       coalesce(regexp_replace(regexp_replace(printf('%.6g', pct), '(\\.[0-9]*?)0+(e|$)', '\\1\\2'),
                               '\\.(e|$)', '\\1'), '') || ' %' AS contribution
FROM r ORDER BY total_sales DESC
"""


def product_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's share of all sales; relisted products share a name."""
    per_key = _sales_by_key(sales, "product_key")
    joined = join_dimension(per_key, products, "product_key", "product_key", ["product_name"])
    per_name = joined.groupBy("product_name").agg(F.sum("sales").alias("total_sales"),
                                                  F.sum("quantity").alias("total_quantity"))
    return (per_name
            .select("product_name", "total_sales", "total_quantity",
                    _grand_share().alias("contribution"))
            .orderBy(F.desc("total_sales")))


PRODUCT_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT p.product_name, CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(s.quantity) AS BIGINT) AS total_quantity
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key GROUP BY 1)
SELECT product_name, total_sales, total_quantity,
       CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS contribution
FROM c ORDER BY total_sales DESC
"""


def subcategory_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each subcategory's share of its category and of all sales."""
    per_key = _sales_by_key(sales, "product_key")
    joined = join_dimension(per_key, products, "product_key", "product_key",
                            ["category", "subcategory"])
    per_sub = joined.groupBy("category", "subcategory").agg(F.sum("sales").alias("total_sales"))
    in_category = F.sum("total_sales").over(Window.partitionBy("category"))
    return (per_sub
            .select("category", "subcategory", "total_sales",
                    percent_of("total_sales", in_category).alias("pct_of_category"),
                    _grand_share().alias("pct_of_total"))
            .orderBy(F.col("category").asc_nulls_first(), F.desc("total_sales")))


SUBCATEGORY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT p.category, p.subcategory, CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key GROUP BY 1, 2)
SELECT category, subcategory, total_sales,
       CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER (PARTITION BY category) AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_of_category,
       CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_of_total
FROM c ORDER BY category NULLS FIRST, total_sales DESC
"""


def country_contribution(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer country's share of all sales, with its distinct buyers.

    A customer key listed twice (say, before and after a move) repeats its
    sales once per country version.
    """
    per_key = _sales_by_key(sales, "customer_key")
    joined = join_dimension(per_key, customers, "customer_key", "customer_key", ["country"])
    per_country = joined.groupBy("country").agg(
        F.sum("sales").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"))
    return (per_country
            .select("country", "total_sales", "total_customers",
                    _grand_share().alias("contribution"))
            .orderBy(F.desc("total_sales")))


COUNTRY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT c.country, CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
         count(DISTINCT s.customer_key) AS total_customers
  FROM fact_sales s LEFT JOIN dim_customers c ON s.customer_key = c.customer_key GROUP BY 1)
SELECT country, total_sales, total_customers,
       CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS contribution
FROM c ORDER BY total_sales DESC
"""


def yearly_category_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the sales of each calendar year (dated lines)."""
    dated = sales.where(F.col("order_date").isNotNull())
    per_key = _sales_by_key(dated, "product_key", F.year("order_date").alias("order_year"))
    joined = join_dimension(per_key, products, "product_key", "product_key", ["category"])
    per_cat = joined.groupBy("order_year", "category").agg(F.sum("sales").alias("total_sales"))
    in_year = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return (per_cat
            .select("order_year", "category", "total_sales",
                    percent_of("total_sales", in_year).alias("contribution"))
            .orderBy("order_year", F.desc("total_sales")))


YEARLY_CATEGORY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, p.category,
         CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, category, total_sales,
       CAST(round(CAST(total_sales / nullif(CAST(sum(total_sales) OVER (PARTITION BY order_year) AS DOUBLE), 0) * 100
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS contribution
FROM c ORDER BY order_year, total_sales DESC
"""
