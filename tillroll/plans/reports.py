"""Per-entity reports: customers, products, categories and orders.

A report groups the dated lines joined to a dimension on the dimension's
columns. Lines whose key has no dimension row therefore merge into one row
with NULL attributes, and a key listed twice contributes its lines once per
dimension row. Distinct counts (orders, products, buyers) use the fact
table's columns.

The customer and product reports never join order lines to the dimension
(:func:`rolled_up_totals`): lines are folded to the compact fact key first,
and distinct values are counted from (key, value) pairs dealt by both, so that
even an account holding a large share of all lines is spread over many tasks. Only one row
per key then meets the dimension. This is also the faster plan, because no
wide text columns travel through the distinct-count shuffles.

KPIs:

* ``recency``: month boundaries from the last order to ``as_of``;
* ``life_span``: month boundaries from the first to the last order;
* ``aov``/``aor``: sales per order, 0 with no orders, truncated;
* ``amo``/``amr``: sales per month of life span, all sales when it is 0;
* ``asp``: unweighted mean of line amount per unit, lines with a zero or
  missing quantity left out, rounded to two places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    DEFAULT_AS_OF,
    age_group,
    as_of_date,
    customer_type,
    int_div,
    join_names,
    month_boundaries,
    per_unit_price,
    product_segment,
    ratio,
    round2,
    year_boundaries,
)
from tillroll.operators import dimension_keys, fits_broadcast, in_parts, join_dimension
from tillroll.session import shared_dir

#: Tasks that share the lines of one unknown key when those keys are too many to broadcast.
SPREAD = 32

#: Columns that identify a customer report row.
CUSTOMER_GROUP = ("customer_key", "customer_number", "full_name", "age")

#: Columns that identify a product report row.
PRODUCT_GROUP = ("product_key", "product_name", "category", "subcategory", "cost")

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull())


def rolled_up_totals(dated: DataFrame, dim: DataFrame, key: str,
                     attach: Callable[[DataFrame, DataFrame], DataFrame], group: Sequence[str],
                     measures: Sequence[tuple[str, F.Column, str]], distinct: dict[str, str],
                     pairs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Report totals per dimension group without joining lines to the dimension.

    Lines are folded to their fact key first (:func:`key_totals`). Only the per-key
    rows, one per key, meet the dimension (:func:`group_totals`), so no task receives
    all lines of a very active account.
    """
    per_key = key_totals(dated, dim, key, measures, distinct, pairs=pairs)
    return group_totals(per_key, dim, attach, group, measures, distinct)


def key_totals(dated: DataFrame, dim: DataFrame, key: str, measures: Sequence[tuple[str, F.Column, str]],
               distinct: dict[str, str], period: Sequence[str] = (),
               pairs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Totals of ``dated`` lines per fact ``key``; NULL stands for all keys without a dimension row.

    Each measure is an aggregate over lines plus the way two parts of a key combine
    (``sum``, ``min`` or ``max``). ``distinct`` names the counts of distinct values and
    their columns. With a ``period`` column there is one row per key and period, and a
    value counts in its first period only, so sums over periods up to any one hold.

    Where lines are already folded, ``dated`` holds their parts and ``pairs`` the
    (key, value) rows of each distinct count; their keys all occur in ``dated``.

    Lines whose key is NULL or unknown form one group, so its distinct counts are
    taken over all of them. The unknown keys are found once, from the key column alone,
    and kept on shared storage. They tag the lines through a broadcast join while they
    are few. More are joined by a shuffle in which each key is spread over several
    tasks, since one account can hold a large share of all lines.
    """
    unknown = unknown_keys(dated, dim, key)
    shared_dir(dated.sparkSession)
    unknown = unknown.checkpoint()
    few = fits_broadcast(unknown)
    unknown = (F.broadcast(unknown) if few
               else unknown.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))

    def known(lines: DataFrame) -> DataFrame:
        match = F.col(key) == F.col("__unknown")
        if not few:
            lines = lines.withColumn("__spread", F.pmod(F.xxhash64(*lines.columns), F.lit(SPREAD)).cast("int"))
            match = match & (F.col("__spread") == F.col("__part"))
        return lines.join(unknown, match, "left").withColumn(key, F.when(F.col("__unknown").isNull(), F.col(key)))

    lines, rows = known(dated), None if pairs else dated.count()
    totals = lines.groupBy(key, *period).agg(*[expr.alias(name) for name, expr, _ in measures])
    for name, column in distinct.items():
        found = known(pairs[name]) if pairs else lines
        found = in_parts(found.where(F.col(column).isNotNull()).select(key, column, *period),
                         pairs[name].count() if pairs else rows, key, column)
        once = found.groupBy(key, column).agg(*[F.min(p).alias(p) for p in period]) if period else found.distinct()
        totals = totals.unionByName(once.groupBy(key, *period).agg(F.count(F.lit(1)).alias(name)),
                                    allowMissingColumns=True)
    return merged_totals(totals, (key, *period), measures, distinct)


def unknown_keys(dated: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``dated`` lines without a row in ``dim``, as ``__unknown``.

    Lines and dimension meet in one grouping by key, which folds repeats before they are
    shuffled. A join of distinct keys would not: Spark moves it below the distinct, so all
    lines of a very active account would be sorted in one task.
    """
    keys = (dated.select(F.col(key).alias("__unknown"), F.lit(False).alias("__known"))
            .unionByName(dimension_keys(dim, key, "__unknown").withColumn("__known", F.lit(True))))
    return (keys.where(F.col("__unknown").isNotNull()).groupBy("__unknown").agg(F.max("__known").alias("__known"))
            .where(~F.col("__known")).select("__unknown"))


def merged_totals(totals: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, F.Column, str]],
                  distinct: dict[str, str]) -> DataFrame:
    """Parts of :func:`key_totals` regrouped so that ``keys`` occur once."""
    return totals.groupBy(*keys).agg(*[_MERGE[how](name).alias(name) for name, _, how in measures],
                                     *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in distinct])


def group_totals(per_key: DataFrame, dim: DataFrame, attach: Callable[[DataFrame, DataFrame], DataFrame],
                 group: Sequence[str], measures: Sequence[tuple[str, F.Column, str]],
                 distinct: dict[str, str]) -> DataFrame:
    """Report totals per ``group`` of dimension columns from one row per fact key.

    ``attach(rows, dim)`` turns the fact key of ``rows`` into ``group``. A key listed
    twice doubles its sums and keeps its distinct counts. The NULL key matches no
    dimension row, so it becomes the report row with NULL attributes.
    """
    return (attach(per_key, dim).groupBy(*group)
            .agg(*[_MERGE[how](name).alias(name) for name, _, how in measures],
                 *[F.max(name).alias(name) for name in distinct]))


def per_order(total: str, orders: str) -> F.Column:
    """Sales per order: 0 with no orders, else truncated ``total / orders``."""
    return F.when(F.col(orders) == 0, F.lit(0).cast("long")).otherwise(int_div(total, orders))


def per_month(total: str, months: str) -> F.Column:
    """Sales per month of life span: all of it when the span is 0, else truncated."""
    return (F.when(F.col(months) == 0, F.col(total).cast("long"))
            .otherwise(int_div(total, months)))


#: Distinct counts of the two reports and the columns that they count.
CUSTOMER_DISTINCT = {"total_orders": "order_number", "total_products": "product_key"}
PRODUCT_DISTINCT = {"total_orders": "order_number", "total_customers": "customer_key"}


def customer_measures() -> list[tuple[str, F.Column, str]]:
    return [("total_sales", F.sum("sales_amount"), "sum"),
            ("total_quantity", F.sum("quantity"), "sum"),
            ("first_order_date", F.min("order_date"), "min"),
            ("last_order_date", F.max("order_date"), "max")]


def with_customer_group(rows: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Replace ``rows``' fact ``customer_key`` by the report's grouping columns.

    Joins every customer row with the key; rows without one get NULLs and so
    fall into the single NULL-key report row.
    """
    joined = join_dimension(rows, customers, "customer_key", "customer_key",
                            ["customer_number", "first_name", "last_name", "birthdate"],
                            dim_key_as="dim_customer_key")
    rest = [c for c in rows.columns if c != "customer_key"]
    return joined.select(
        F.col("dim_customer_key").alias("customer_key"), "customer_number",
        join_names("first_name", "last_name").alias("full_name"),
        year_boundaries("birthdate", as_of_date(as_of)).alias("age"), *rest)


def finish_customer_report(totals: DataFrame, as_of) -> DataFrame:
    """Add segments and KPIs to report totals (:func:`rolled_up_totals`)."""
    life = month_boundaries("first_order_date", "last_order_date")
    t = totals.withColumn("life_span", life)
    return t.select(
        "customer_key", "customer_number", "full_name", "age",
        age_group(F.col("age")).alias("age_group"),
        customer_type(F.col("total_sales"), F.col("life_span")).alias("type_of_customer"),
        "total_orders", "last_order_date",
        month_boundaries("last_order_date", as_of_date(as_of)).alias("recency"),
        "total_sales", "total_quantity",
        per_order("total_sales", "total_orders").alias("aov"),
        per_month("total_sales", "life_span").alias("amo"),
        "total_products", "life_span")


def customer_report(sales: DataFrame, customers: DataFrame,
                    as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per customer row: name, age, segments, orders, sales and KPIs.

    ``age`` is the number of year boundaries from the birth date to
    ``as_of``. Age groups and customer types follow
    :mod:`tillroll.functions.segments`.
    """
    lines = _dated(sales).select("customer_key", "order_number", "product_key", "order_date",
                                 "sales_amount", "quantity")
    totals = rolled_up_totals(lines, customers, "customer_key",
                              lambda rows, dim: with_customer_group(rows, dim, as_of),
                              CUSTOMER_GROUP, customer_measures(), CUSTOMER_DISTINCT)
    return finish_customer_report(totals, as_of)


def product_measures() -> list[tuple[str, F.Column, str]]:
    unit = per_unit_price("sales_amount", "quantity")
    return [("first_order_date", F.min("order_date"), "min"),
            ("last_order_date", F.max("order_date"), "max"),
            ("total_sales", F.sum("sales_amount"), "sum"),
            ("total_quantity", F.sum("quantity"), "sum"),
            ("unit_sum", F.sum(unit), "sum"),
            ("unit_count", F.count(unit), "sum")]


def with_product_group(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Replace ``rows``' fact ``product_key`` by the report's grouping columns."""
    joined = join_dimension(rows, products, "product_key", "product_key",
                            ["product_name", "category", "subcategory", "cost"],
                            dim_key_as="dim_product_key")
    rest = [c for c in rows.columns if c != "product_key"]
    return joined.select(F.col("dim_product_key").alias("product_key"), "product_name",
                         "category", "subcategory", "cost", *rest)


def finish_product_report(totals: DataFrame, as_of) -> DataFrame:
    """Add the segment and KPIs to report totals (:func:`rolled_up_totals`).

    ``asp`` arrives as the sum and count of per-unit prices, which merge
    across rows; the mean is taken here.
    """
    t = (totals.withColumn("life_span", month_boundaries("first_order_date", "last_order_date"))
         .withColumn("asp", round2(ratio("unit_sum", "unit_count"))))
    return t.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_order_date",
        month_boundaries("last_order_date", as_of_date(as_of)).alias("recency"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        "life_span", "total_orders", "total_sales", "total_quantity", "total_customers", "asp",
        per_order("total_sales", "total_orders").alias("aor"),
        per_month("total_sales", "life_span").alias("amr"))


def product_report(sales: DataFrame, products: DataFrame,
                   as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per product row: attributes, segment, orders, sales and KPIs."""
    lines = _dated(sales).select("product_key", "order_number", "customer_key", "order_date",
                                 "sales_amount", "quantity")
    totals = rolled_up_totals(lines, products, "product_key", with_product_group,
                              PRODUCT_GROUP, product_measures(), PRODUCT_DISTINCT)
    return finish_product_report(totals, as_of)


def category_report(sales: DataFrame, products: DataFrame,
                    as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One profile per category: orders, buyers, products sold, sales, units and KPIs."""
    dated = in_parts(_dated(sales).select("order_number", "customer_key", "product_key", "order_date", "sales_amount",
                                          "quantity"), sales.count(), "order_number", "product_key")
    lines = join_dimension(dated, products, "product_key", "product_key", ["category"])
    totals = (lines.groupBy("category")
              .agg(F.count_distinct("order_number").alias("total_orders"),
                   F.count_distinct("customer_key").alias("total_customers"),
                   F.count_distinct("product_key").alias("products_sold"),
                   F.sum("sales_amount").alias("total_sales"),
                   F.sum("quantity").alias("total_quantity"),
                   F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"),
                   round2(F.avg(per_unit_price("sales_amount", "quantity"))).alias("asp")))
    return totals.select(
        "category", "total_orders", "total_customers", "products_sold", "total_sales",
        "total_quantity", "last_order_date",
        month_boundaries("last_order_date", as_of_date(as_of)).alias("recency"),
        month_boundaries("first_order_date", "last_order_date").alias("life_span"), "asp")


CATEGORY_REPORT_SQL = """
SELECT p.category,
       count(DISTINCT s.order_number) AS total_orders,
       count(DISTINCT s.customer_key) AS total_customers,
       count(DISTINCT s.product_key) AS products_sold,
       CAST(sum(s.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
       max(s.order_date) AS last_order_date,
       CAST(date_diff('month', max(s.order_date), DATE '2025-01-15') AS INTEGER) AS recency,
       CAST(date_diff('month', min(s.order_date), max(s.order_date)) AS INTEGER) AS life_span,
       CAST(round(CAST(avg(CAST(s.sales_amount AS DOUBLE) / nullif(CAST(s.quantity AS DOUBLE), 0))
                       AS DECIMAL(28, 8)), 2) AS DOUBLE) AS asp
FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
WHERE s.order_date IS NOT NULL GROUP BY 1
"""


def customer_type_summary(report: DataFrame) -> DataFrame:
    """Totals per customer type over customer report rows."""
    return (report.groupBy("type_of_customer")
            .agg(F.count_distinct("customer_key").alias("customers"),
                 F.count(F.lit(1)).alias("report_rows"),
                 F.sum("total_sales").alias("total_sales"),
                 F.sum("total_orders").alias("total_orders")))


def product_segment_summary(report: DataFrame) -> DataFrame:
    """Totals per product segment over product report rows."""
    return (report.groupBy("product_segment")
            .agg(F.count_distinct("product_key").alias("products"),
                 F.count(F.lit(1)).alias("report_rows"),
                 F.sum("total_sales").alias("total_sales"),
                 F.sum("total_quantity").alias("total_quantity")))


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number, dated or not, with its lines, buyers, dates and totals.

    Counting two columns as distinct at once would repeat every line for each of them. So
    only the buyers are, in lines dealt by order and buyer. An order's products are gathered
    as a set, which can't outgrow the catalogue even if many lines share a placeholder number.
    """
    lines = sales.select("order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity")
    return (in_parts(lines.where(F.col("order_number").isNotNull()), sales.count(), "order_number", "customer_key")
            .groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.size(F.collect_set("product_key")).cast("long").alias("distinct_products"),
                 F.count_distinct("customer_key").alias("distinct_customers"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.sum("sales_amount").alias("total_sales"),
                 F.sum("quantity").alias("total_quantity")))


ORDER_SUMMARY_SQL = """
SELECT order_number, count(*) AS line_count,
       count(DISTINCT product_key) AS distinct_products,
       count(DISTINCT customer_key) AS distinct_customers,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1
"""
