"""Year-on-year performance of products, categories and customers.

For an entity (a product name, a category, a customer key) the dated lines
are summed per calendar year. Each yearly total is then compared with

* the entity's average year: the truncated integer mean of its yearly
  totals, over the years it sold in, later ones included;
* its previous selling year: the nearest earlier year with sales, so a gap
  year is skipped rather than read as zero.

Both comparisons are percentages rounded to two places (NULL against a zero
or missing base) with labels: ``above_average`` only when the rounded change
is positive; ``above_past_sale`` / ``below_past_sale`` by sign, and
``initial_year`` for no change or no previous year.

The yearly totals are small (entities times years), and the window is
partitioned by entity, so it spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    percent_change,
    percent_text,
    truncated_mean,
    versus_average,
    versus_previous,
)
from tillroll.operators import join_dimension


def yearly_totals(sales: DataFrame, key: str) -> DataFrame:
    """``years, <key>, total_sales`` of the dated lines."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("years"), key)
            .agg(F.sum("sales_amount").alias("total_sales")))


def yearly_product_totals(sales: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    """Yearly totals per ``columns`` of the product dimension.

    Lines are folded to their year and product key first, so the dimension
    meets one row for each of these instead of every line.
    """
    joined = join_dimension(yearly_totals(sales, "product_key"), products,
                            "product_key", "product_key", columns)
    return joined.groupBy("years", *columns).agg(F.sum("total_sales").alias("total_sales"))


def yearly_performance(yearly: DataFrame, *keys: str) -> DataFrame:
    """The totals ``yearly`` per year and ``keys`` with both comparisons.

    Returns ``years, <keys>, total_sales, avg_sale, past_sale, pct_vs_avg,
    pct_vs_past``.
    """
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy("years")
    return (yearly
            .withColumn("avg_sale", truncated_mean(F.sum("total_sales").over(whole),
                                                   F.count("total_sales").over(whole)))
            .withColumn("past_sale", F.lag("total_sales").over(ordered))
            .withColumn("pct_vs_avg", percent_change("total_sales", "avg_sale"))
            .withColumn("pct_vs_past", percent_change("total_sales", "past_sale")))


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against its average and previous year.

    Products that share a name are merged, and lines without a product row
    form the NULL name. The percentages are printed as text followed by
    ``%`` (just ``%`` when there is no base).
    """
    perf = yearly_performance(yearly_product_totals(sales, products, ["product_name"]), "product_name")
    return (perf
            .select("years", "product_name", "total_sales", "avg_sale", "past_sale",
                    percent_text("pct_vs_avg").alias("cmp_ts_as"),
                    percent_text("pct_vs_past").alias("cmp_ts_ps"),
                    versus_average(F.col("pct_vs_avg")).alias("category_cmp_ts_as"),
                    versus_previous(F.col("pct_vs_past")).alias("category_cmp_ts_ps"))
            .orderBy(F.col("product_name").asc_nulls_first(), "years"))


_YEARLY_SQL = """
WITH y AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS years, {entity_expr} AS {entity},
         CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s {join}
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT years, {entity}, total_sales,
         CAST(CASE WHEN count(total_sales) OVER (PARTITION BY {entity}) > 0
              THEN CAST(sum(total_sales) OVER (PARTITION BY {entity}) AS BIGINT)
                   // count(total_sales) OVER (PARTITION BY {entity}) END AS BIGINT) AS avg_sale,
         lag(total_sales) OVER (PARTITION BY {entity} ORDER BY years) AS past_sale
  FROM y),
p AS (
  SELECT *,
    CAST(round(CAST((CAST(total_sales AS DOUBLE) - avg_sale) / nullif(CAST(avg_sale AS DOUBLE), 0) * 100
                    AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_vs_avg,
    CAST(round(CAST((CAST(total_sales AS DOUBLE) - past_sale) / nullif(CAST(past_sale AS DOUBLE), 0) * 100
                    AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_vs_past
  FROM m)
"""


def _pct_text_sql(col: str) -> str:
    return (f"coalesce(regexp_replace(regexp_replace(printf('%.6g', {col}), "
            f"'(\\.[0-9]*?)0+(e|$)', '\\1\\2'), '\\.(e|$)', '\\1'), '') || '%'")


PRODUCT_PERFORMANCE_SQL = _YEARLY_SQL.format(
    entity="product_name", entity_expr="p.product_name",
    join="LEFT JOIN dim_products p ON s.product_key = p.product_key") + f"""
SELECT years, product_name, total_sales, avg_sale, past_sale,
       {_pct_text_sql('pct_vs_avg')} AS cmp_ts_as,
       {_pct_text_sql('pct_vs_past')} AS cmp_ts_ps,
       CASE WHEN pct_vs_avg > 0 THEN 'above_average' ELSE 'below_average' END AS category_cmp_ts_as,
       CASE WHEN pct_vs_past > 0 THEN 'above_past_sale' WHEN pct_vs_past < 0 THEN 'below_past_sale'
            ELSE 'initial_year' END AS category_cmp_ts_ps
FROM p ORDER BY product_name NULLS FIRST, years
"""


def category_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per category against its average and previous selling year."""
    perf = yearly_performance(yearly_product_totals(sales, products, ["category"]), "category")
    return (perf
            .select("years", "category", "total_sales", "avg_sale", "past_sale",
                    "pct_vs_avg", "pct_vs_past",
                    versus_average(F.col("pct_vs_avg")).alias("vs_avg"),
                    versus_previous(F.col("pct_vs_past")).alias("vs_past"))
            .orderBy(F.col("category").asc_nulls_first(), "years"))


_LABELS_SQL = """
SELECT years, {entity}, total_sales, avg_sale, past_sale, pct_vs_avg, pct_vs_past,
       CASE WHEN pct_vs_avg > 0 THEN 'above_average' ELSE 'below_average' END AS vs_avg,
       CASE WHEN pct_vs_past > 0 THEN 'above_past_sale' WHEN pct_vs_past < 0 THEN 'below_past_sale'
            ELSE 'initial_year' END AS vs_past
FROM p {order}
"""

CATEGORY_PERFORMANCE_SQL = _YEARLY_SQL.format(
    entity="category", entity_expr="p.category",
    join="LEFT JOIN dim_products p ON s.product_key = p.product_key") + _LABELS_SQL.format(
    entity="category", order="ORDER BY category NULLS FIRST, years")


def customer_yearly_performance(sales: DataFrame) -> DataFrame:
    """Yearly spend per fact customer key against its average and previous year.

    Lines are folded to (year, customer) before the window, so even an
    account with a large share of all lines is only a handful of rows there.
    """
    perf = yearly_performance(yearly_totals(sales, "customer_key"), "customer_key")
    return perf.select("years", "customer_key", "total_sales", "avg_sale", "past_sale",
                       "pct_vs_avg", "pct_vs_past",
                       versus_average(F.col("pct_vs_avg")).alias("vs_avg"),
                       versus_previous(F.col("pct_vs_past")).alias("vs_past"))


CUSTOMER_YEARLY_PERFORMANCE_SQL = _YEARLY_SQL.format(
    entity="customer_key", entity_expr="s.customer_key", join="") + _LABELS_SQL.format(
    entity="customer_key", order="")


def subcategory_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per (category, subcategory) against its average and previous year."""
    yearly = yearly_product_totals(sales, products, ["category", "subcategory"])
    perf = yearly_performance(yearly, "category", "subcategory")
    return (perf
            .select("years", "category", "subcategory", "total_sales", "avg_sale", "past_sale",
                    "pct_vs_avg", "pct_vs_past",
                    versus_average(F.col("pct_vs_avg")).alias("vs_avg"),
                    versus_previous(F.col("pct_vs_past")).alias("vs_past"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first(),
                     "years"))


SUBCATEGORY_PERFORMANCE_SQL = """
WITH y AS (
  SELECT CAST(year(s.order_date) AS INTEGER) AS years, p.category, p.subcategory,
         CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL GROUP BY 1, 2, 3),
m AS (
  SELECT *,
         CAST(CASE WHEN count(total_sales) OVER w > 0
              THEN CAST(sum(total_sales) OVER w AS BIGINT) // count(total_sales) OVER w END AS BIGINT)
           AS avg_sale,
         lag(total_sales) OVER (PARTITION BY category, subcategory ORDER BY years) AS past_sale
  FROM y WINDOW w AS (PARTITION BY category, subcategory)),
p AS (
  SELECT *,
    CAST(round(CAST((CAST(total_sales AS DOUBLE) - avg_sale) / nullif(CAST(avg_sale AS DOUBLE), 0) * 100
                    AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_vs_avg,
    CAST(round(CAST((CAST(total_sales AS DOUBLE) - past_sale) / nullif(CAST(past_sale AS DOUBLE), 0) * 100
                    AS DECIMAL(28, 8)), 2) AS DOUBLE) AS pct_vs_past
  FROM m)
SELECT years, category, subcategory, total_sales, avg_sale, past_sale, pct_vs_avg, pct_vs_past,
       CASE WHEN pct_vs_avg > 0 THEN 'above_average' ELSE 'below_average' END AS vs_avg,
       CASE WHEN pct_vs_past > 0 THEN 'above_past_sale' WHEN pct_vs_past < 0 THEN 'below_past_sale'
            ELSE 'initial_year' END AS vs_past
FROM p ORDER BY category NULLS FIRST, subcategory NULLS FIRST, years
"""
