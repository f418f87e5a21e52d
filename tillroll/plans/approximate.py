"""Sales with approximate distinct counts, for very large fact tables.

An exact distinct count must shuffle every distinct (group, value) pair; a
sketch (:func:`tillroll.functions.sketches.approx_distinct`) shuffles one
bounded sketch per group and task instead. Small counts stay exact and large
ones are within about 1%. Sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sketches import DEFAULT_LG_K, approx_distinct
from tillroll.operators import join_dimension


def approx_product_reach(sales: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per fact product key (dated lines): exact sales, estimated orders and buyers."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy("product_key")
            .agg(F.sum("sales_amount").alias("total_sales"),
                 approx_distinct("order_number", lg_k).alias("approx_orders"),
                 approx_distinct("customer_key", lg_k).alias("approx_customers")))


def approx_category_buyers(sales: DataFrame, products: DataFrame,
                           lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per (year, category) of dated lines: exact sales, estimated distinct buyers."""
    lines = join_dimension(sales.where(F.col("order_date").isNotNull()), products,
                           "product_key", "product_key", ["category"])
    return (lines.groupBy(F.year("order_date").alias("order_year"), "category")
            .agg(F.sum("sales_amount").alias("total_sales"),
                 approx_distinct("customer_key", lg_k).alias("approx_customers")))
