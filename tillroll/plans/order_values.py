"""Percentiles of order value per country and period, from mergeable sketches.

A percentile can't be put together from the percentiles of parts, but a quantile
sketch can. Orders are folded to one sketch for each customer and month. These meet the
customer dimension, merge into one for each month and country, and the monthly ones merge
into years and the whole time. So an account with a tenth of all orders is one row a
month, and no period reads the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators import join_dimension

#: Size of a sketch. Ranks are within about 0.3 percent; up to so many values they are exact.
SKETCH_SIZE = 1_000


def order_values(sales: DataFrame) -> DataFrame:
    """``customer_key, order_date, value`` of every order: lines with one number and customer.

    The date is the earliest one. Lines without number or date, and orders without any
    amount, are left out.
    """
    return (sales.where("order_number IS NOT NULL AND order_date IS NOT NULL").groupBy("order_number", "customer_key")
            .agg(F.min("order_date").alias("order_date"), F.sum("sales_amount").alias("value"))
            .where("value IS NOT NULL").drop("order_number"))


def order_value_percentiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``period, country, orders, median_value, p90_value`` for each month, each year and ``all``.

    Orders are counted exactly. An order of a customer with several countries counts in
    each, one of an unknown customer under NULL.
    """
    merged = [F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"), F.sum("orders").alias("orders")]
    folded = (order_values(sales).groupBy("customer_key", month_start("order_date").alias("month"))
              .agg(F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"), F.count("*").alias("orders")))
    countries = customers.select("customer_key", "country").distinct()
    monthly = (join_dimension(folded, countries, "customer_key", "customer_key", ["country"])
               .groupBy("month", "country").agg(*merged))
    periods = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all"))
    value = lambda share, name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name)
    return (monthly.select(F.explode(periods).alias("period"), "country", "sketch", "orders")
            .groupBy("period", "country").agg(*merged)
            .select("period", "country", "orders", value(0.5, "median_value"), value(0.9, "p90_value")))
