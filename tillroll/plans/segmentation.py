"""Segmentation: cost bands, age groups, customer types and vip qualification.

The band and type rules live in :mod:`tillroll.functions.segments`. Where a
segment is computed per customer from sales, lines are folded to the fact
customer key first; the customer dimension then meets one row per key, not
every order line, and the join and all later steps are free of the skew a
very active account brings to line-level work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    DEFAULT_AS_OF,
    age_group,
    as_of_date,
    cost_range,
    customer_type,
    month_boundaries,
    month_start,
    year_boundaries,
)
from tillroll.operators import in_parts, join_dimension


def cost_segments(products: DataFrame) -> DataFrame:
    """Distinct product keys per unit-cost band, sold or not, largest band first."""
    return (products.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(F.count_distinct("product_key").alias("total_product"))
            .orderBy(F.desc("total_product")))


_COST_CASE = """CASE WHEN cost < 100 THEN 'below 100' WHEN cost > 100 AND cost < 500 THEN '100-500'
            WHEN cost > 500 AND cost < 1000 THEN '500-1000' ELSE 'above 1000' END"""

COST_SEGMENTS_SQL = f"""
SELECT {_COST_CASE} AS cost_range, count(DISTINCT product_key) AS total_product
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""


def customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per type (vip, regular, new) from spend and buying span.

    Every line counts, dated or not. Groups are the dimension's customer
    key: lines without a customer row form one NULL-key group whose type is
    listed even though it adds no customer to the count.
    """
    per_key = (sales.groupBy("customer_key")
               .agg(F.sum("sales_amount").alias("spend"),
                    F.min("order_date").alias("first"),
                    F.max("order_date").alias("last")))
    joined = join_dimension(per_key, customers, "customer_key", "customer_key",
                            dim_key_as="dim_customer_key")
    groups = (joined.groupBy("dim_customer_key")
              .agg(F.sum("spend").alias("spend"), F.min("first").alias("first"),
                   F.max("last").alias("last")))
    typed = groups.select(
        "dim_customer_key",
        customer_type(F.col("spend"), month_boundaries("first", "last")).alias("type_of_customer"))
    return (typed.groupBy("type_of_customer")
            .agg(F.count_distinct("dim_customer_key").alias("total_customers")))


CUSTOMER_SEGMENTS_SQL = """
WITH g AS (
  SELECT c.customer_key, sum(s.sales_amount) AS spend,
         date_diff('month', min(s.order_date), max(s.order_date)) AS life
  FROM fact_sales s LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
  GROUP BY 1)
SELECT CASE WHEN spend >= 5000 AND life >= 12 THEN 'vip'
            WHEN spend < 5000 AND life < 12 THEN 'regular' ELSE 'new' END AS type_of_customer,
       count(DISTINCT customer_key) AS total_customers
FROM g GROUP BY 1
"""

_AGE_CASE = """CASE WHEN age < 20 THEN 'minor' WHEN age > 20 AND age < 30 THEN 'young'
            WHEN age > 30 AND age < 40 THEN 'middle_aged' WHEN age > 40 AND age < 50 THEN 'aged'
            ELSE 'senior_citizen' END"""


def age_group_customers(customers: DataFrame,
                        as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Registered customers per age group as of ``as_of``, bought or not."""
    age = year_boundaries("birthdate", as_of_date(as_of))
    return (customers.groupBy(age_group(age).alias("age_group"))
            .agg(F.count_distinct("customer_key").alias("total_customers")))


AGE_GROUP_CUSTOMERS_SQL = f"""
WITH a AS (SELECT customer_key, year(DATE '2025-01-15') - year(birthdate) AS age FROM dim_customers)
SELECT {_AGE_CASE} AS age_group, count(DISTINCT customer_key) AS total_customers
FROM a GROUP BY 1
"""


def cost_segment_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and products sold per cost band of the products sold.

    Lines whose product has no row are left out; dated or not, all count.
    """
    per_key = (sales.groupBy("product_key")
               .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity")))
    joined = join_dimension(per_key, products, "product_key", "product_key", ["cost"],
                            how="inner")
    return (joined.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(F.sum("sales").alias("total_sales"),
                 F.sum("quantity").alias("total_quantity"),
                 F.count_distinct("product_key").alias("products_sold"))
            .orderBy(F.desc("total_sales")))


COST_SEGMENT_SALES_SQL = f"""
SELECT {_COST_CASE.replace('cost', 'p.cost')} AS cost_range,
       CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT s.product_key) AS products_sold
FROM fact_sales s JOIN dim_products p ON s.product_key = p.product_key
GROUP BY 1 ORDER BY 2 DESC
"""


def age_group_category_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
                             as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Sales and distinct buyers per customer age group and product category.

    Dated lines are folded to (customer key, product key) before the two
    dimension joins; the joins then multiply pairs, not lines.
    """
    dated = sales.where(F.col("order_date").isNotNull()).select("customer_key", "product_key", "sales_amount")
    pairs = (in_parts(dated, sales.count(), "customer_key", "product_key")
             .groupBy("customer_key", "product_key")
             .agg(F.sum("sales_amount").alias("sales")))
    with_cat = join_dimension(pairs, products, "product_key", "product_key", ["category"])
    with_age = join_dimension(with_cat, customers, "customer_key", "customer_key", ["birthdate"])
    age = year_boundaries("birthdate", as_of_date(as_of))
    return (with_age.groupBy(age_group(age).alias("age_group"), "category")
            .agg(F.sum("sales").alias("total_sales"),
                 F.count_distinct("customer_key").alias("total_customers")))


AGE_GROUP_CATEGORY_SALES_SQL = f"""
WITH a AS (
  SELECT s.customer_key, s.sales_amount, p.category,
         year(DATE '2025-01-15') - year(c.birthdate) AS age
  FROM fact_sales s
  LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
  LEFT JOIN dim_products p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL)
SELECT {_AGE_CASE} AS age_group, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers
FROM a GROUP BY 1, 2
"""


def vip_qualification_month(sales: DataFrame, min_spend: int = 5000,
                            min_months: int = 12) -> DataFrame:
    """For each buyer, the first month its cumulative spend and span make it a vip.

    Lines are folded to (customer, month) first; the running spend is a
    window per customer over those months. Spend may fall (refunds), so the
    first qualifying month is searched, not assumed to be the last.
    """
    monthly = (sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
               .groupBy("customer_key", month_start("order_date").alias("m"))
               .agg(F.sum("sales_amount").alias("spend"), F.min("order_date").alias("first_day")))
    # One running window gives both values: the customer's first month is
    # always the first row, so the running minimum is the first order date.
    running = (Window.partitionBy("customer_key").orderBy("m")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (monthly
             .withColumn("first_order_date", F.min("first_day").over(running))
             .withColumn("cum_spend", F.sum("spend").over(running)))
    qualifies = ((F.col("cum_spend") >= min_spend)
                 & (month_boundaries("first_order_date", "m") >= min_months))
    first_vip = F.min(F.when(qualifies, F.struct(F.col("m"), F.col("cum_spend"))))
    return (steps.groupBy("customer_key")
            .agg(F.min("first_order_date").alias("first_order_date"), first_vip.alias("v"))
            .select("customer_key", "first_order_date",
                    F.col("v.m").alias("vip_month"), F.col("v.cum_spend").alias("spend_at_vip")))


VIP_QUALIFICATION_MONTH_SQL = """
WITH m AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m,
         sum(sales_amount) AS spend, min(order_date) AS first_day
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT customer_key, m, min(first_day) OVER (PARTITION BY customer_key) AS first_order_date,
         sum(spend) OVER (PARTITION BY customer_key ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_spend
  FROM m),
q AS (
  SELECT customer_key, min(m) AS vip_month FROM r
  WHERE cum_spend >= 5000 AND date_diff('month', first_order_date, m) >= 12 GROUP BY 1)
SELECT f.customer_key, f.first_order_date, q.vip_month, CAST(r.cum_spend AS BIGINT) AS spend_at_vip
FROM (SELECT DISTINCT customer_key, first_order_date FROM r) f
LEFT JOIN q ON q.customer_key = f.customer_key
LEFT JOIN r ON r.customer_key = q.customer_key AND r.m = q.vip_month
"""
