"""Monthly sales forecast per product category, with a backtest.

A category's forecast for a month is its sales of the twelve months before the
forecast begins, times the month's usual share of a year. The shares come from
the last three years of all categories together, because a single category sells
too little in some months to show its own season.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import join_dimension

#: Years of sales that the month shares are learned from.
SEASON_YEARS = 3


def sales_forecast(sales: DataFrame, products: DataFrame, first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """``category, year_month, actual_sales, forecast_sales`` for 24 months per category.

    The last twelve months before ``first_month`` are the backtest: their forecasts
    know only earlier lines, and ``actual_sales`` holds what was sold. The twelve
    months from ``first_month`` have no actual sales yet. Every category with a dated
    line before ``first_month`` is listed; lines without a product row count as
    category NULL. A category without sales in the year before is forecast as 0.
    """
    origin = first_month.year * 12 + first_month.month - 1
    month = F.year("order_date") * 12 + F.month("order_date") - 1 - origin
    folded = (sales.where(F.col("order_date") < F.lit(first_month.replace(day=1)))
              .groupBy("product_key", month.alias("month")).agg(F.sum("sales_amount").alias("sales")))
    lines = join_dimension(folded, products, "product_key", "product_key", ["category"])

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("sales"))), F.lit(0))

    m, starts = F.col("month"), (-12, 0)
    per_category = lines.groupBy("category").agg(
        F.array([total(m == k) for k in range(-12, 0)]).alias("actual"),
        *[total(m.between(s - 12, s - 1)).alias(f"year{s}") for s in starts],
        *[total(m.between(s - 12 * SEASON_YEARS, s - 1) & (F.pmod(m, F.lit(12)) == k)).alias(f"season{s}_{k}")
          for s in starts for k in range(12)])

    everything = Window.partitionBy()  # over one row for each category
    rows = []
    for s in starts:
        of_year = F.sum(sum(F.col(f"season{s}_{k}") for k in range(12))).over(everything)
        for k in range(12):
            share = F.when(of_year > 0, F.sum(f"season{s}_{k}").over(everything) / of_year).otherwise(F.lit(1 / 12))
            year, number = divmod(origin + s + k, 12)
            rows.append(F.struct(
                F.lit(f"{year:04d}-{number + 1:02d}").alias("year_month"),
                (F.col("actual")[k] if s < 0 else F.lit(None)).cast("long").alias("actual_sales"),
                (F.col(f"year{s}") * share).cast("double").alias("forecast_sales")))
    return per_category.select("category", F.array(rows).alias("rows")).select("category", F.inline("rows"))
