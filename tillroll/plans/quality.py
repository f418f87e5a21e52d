"""Data exploration and data-quality checks on the star tables.

The tables are loaded without constraints, so keys can be missing, repeated
or dangling. These queries measure how much that affects the analyses:
orphan lines, repeated dimension keys, repeated sales lines, product names
shared by several keys and category spellings that differ only in case or
spacing, plus plain profiles of every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import DEFAULT_AS_OF, as_of_date, month_boundaries
from tillroll.operators import dimension_keys, in_parts, join_dimension
from tillroll.schemas import STAR_SCHEMAS


def _rows_of(values: list[tuple[str, F.Column]], names: list[str]) -> F.Column:
    """Array of structs, one per entry of ``values``, to unpivot one row into many."""
    return F.array(*[F.struct(*[F.lit(v).alias(names[0]), c.alias(names[1])]) for v, c in values])


def orphan_sales_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product or customer key is NULL or has no dimension row.

    Lines are folded to their key first, so only one row per key meets the
    dimension's distinct keys.
    """
    out = None
    for dimension, dim, key in (("dim_products", products, "product_key"),
                                ("dim_customers", customers, "customer_key")):
        per_key = sales.groupBy(key).agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum("sales_amount").alias("sales"))
        keys = dimension_keys(dim, key, "known")
        joined = join_dimension(per_key, keys, key, "known", dim_key_as="known")
        is_null = F.col(key).isNull()
        is_orphan = F.col(key).isNotNull() & F.col("known").isNull()
        row = joined.agg(
            F.coalesce(F.sum(F.when(is_null, F.col("lines"))), F.lit(0)).alias("null_key_lines"),
            F.coalesce(F.sum(F.when(is_orphan, F.col("lines"))), F.lit(0)).alias("orphan_lines"),
            F.count(F.when(is_orphan, F.lit(1))).alias("orphan_keys"),
            F.sum(F.when(is_orphan, F.col("sales"))).alias("orphan_sales"),
            F.coalesce(F.sum(F.when(F.col("known").isNotNull(), F.col("lines"))),
                       F.lit(0)).alias("matched_lines"),
        ).select(F.lit(dimension).alias("dimension"), "*")
        out = row if out is None else out.unionByName(row)
    return out


ORPHAN_SALES_SUMMARY_SQL = """
SELECT 'dim_products' AS dimension,
       count(*) FILTER (WHERE s.product_key IS NULL) AS null_key_lines,
       count(*) FILTER (WHERE s.product_key IS NOT NULL AND k.k IS NULL) AS orphan_lines,
       count(DISTINCT s.product_key) FILTER (WHERE s.product_key IS NOT NULL AND k.k IS NULL) AS orphan_keys,
       CAST(sum(s.sales_amount) FILTER (WHERE s.product_key IS NOT NULL AND k.k IS NULL) AS BIGINT) AS orphan_sales,
       count(*) FILTER (WHERE k.k IS NOT NULL) AS matched_lines
FROM fact_sales s LEFT JOIN (SELECT DISTINCT product_key AS k FROM dim_products) k ON s.product_key = k.k
UNION ALL
SELECT 'dim_customers',
       count(*) FILTER (WHERE s.customer_key IS NULL),
       count(*) FILTER (WHERE s.customer_key IS NOT NULL AND k.k IS NULL),
       count(DISTINCT s.customer_key) FILTER (WHERE s.customer_key IS NOT NULL AND k.k IS NULL),
       CAST(sum(s.sales_amount) FILTER (WHERE s.customer_key IS NOT NULL AND k.k IS NULL) AS BIGINT),
       count(*) FILTER (WHERE k.k IS NOT NULL)
FROM fact_sales s LEFT JOIN (SELECT DISTINCT customer_key AS k FROM dim_customers) k ON s.customer_key = k.k
"""


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys on two or more rows, with how many distinct whole rows they have."""
    out = None
    for table, dim, key in (("dim_customers", customers, "customer_key"),
                            ("dim_products", products, "product_key")):
        versions = (dim.where(F.col(key).isNotNull())
                    .groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("n")))
        per_key = (versions.groupBy(F.col(key).alias("key_value"))
                   .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("row_count") >= 2)
                   .select(F.lit(table).alias("table_name"), "key_value", "row_count",
                           "distinct_rows", (F.col("distinct_rows") == 1).alias("exact_copies")))
        out = per_key if out is None else out.unionByName(per_key)
    return out


DUPLICATE_DIMENSION_KEYS_SQL = """
WITH c AS (SELECT customer_key, count(*) AS n FROM (SELECT DISTINCT * FROM dim_customers) d
           WHERE customer_key IS NOT NULL GROUP BY 1),
     cr AS (SELECT customer_key, count(*) AS r FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY 1),
     p AS (SELECT product_key, count(*) AS n FROM (SELECT DISTINCT * FROM dim_products) d
           WHERE product_key IS NOT NULL GROUP BY 1),
     pr AS (SELECT product_key, count(*) AS r FROM dim_products WHERE product_key IS NOT NULL GROUP BY 1)
SELECT 'dim_customers' AS table_name, cr.customer_key AS key_value, cr.r AS row_count,
       c.n AS distinct_rows, c.n = 1 AS exact_copies
FROM cr JOIN c USING (customer_key) WHERE cr.r >= 2
UNION ALL
SELECT 'dim_products', pr.product_key, pr.r, p.n, p.n = 1
FROM pr JOIN p USING (product_key) WHERE pr.r >= 2
"""


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Sales lines present more than once, identical in all nine columns."""
    return (in_parts(sales, sales.count(), *sales.columns)
            .groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


DUPLICATE_SALES_LINES_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sales_amount, quantity, price, count(*) AS occurrences
FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
"""


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Product names shared by two or more product keys."""
    return (products.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count_distinct("product_key").alias("product_keys"),
                 F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"),
                 F.min("start_date").alias("first_start_date"),
                 F.max("start_date").alias("last_start_date"))
            .where(F.col("product_keys") >= 2))


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT product_name, count(DISTINCT product_key) AS product_keys, min(cost) AS min_cost,
       max(cost) AS max_cost, min(start_date) AS first_start_date, max(start_date) AS last_start_date
FROM dim_products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_key) >= 2
"""


def category_spelling_variants(products: DataFrame) -> DataFrame:
    """Category texts that differ only in letter case or surrounding spaces."""
    variants = (products.where(F.col("category").isNotNull())
                .groupBy(F.lower(F.trim(F.col("category"))).alias("normal_form"),
                         F.col("category").alias("variant"))
                .agg(F.count(F.lit(1)).alias("row_count")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (variants.withColumn("spellings", spellings).where(F.col("spellings") >= 2)
            .drop("spellings"))


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT lower(trim(category, ' ')) AS normal_form, category AS variant, count(*) AS row_count
  FROM dim_products WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT normal_form, variant, row_count FROM v
WHERE normal_form IN (SELECT normal_form FROM v GROUP BY 1 HAVING count(*) >= 2)
"""


def column_profile(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every star table column.

    Each column is read alone and folded to one row per value, which gives all
    three counts. Distinct counts of many columns in one aggregate would copy
    every row once per column.
    """
    out = None
    for table, df in (("fact_sales", sales), ("dim_customers", customers),
                      ("dim_products", products)):
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            prof = values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "*")
            out = prof if out is None else out.unionByName(prof)
    return out


def column_profile_sql(columns: dict[str, list[str]]) -> str:
    """DuckDB SQL for :func:`column_profile` over tables with ``columns``."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = column_profile_sql({t: s.fieldNames() for t, s in STAR_SCHEMAS.items()})


def dimension_exploration(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Values of the descriptive dimension columns with their row counts."""
    out = None
    for table, df, cols in (
            ("dim_customers", customers, ["country", "marital_status", "gender"]),
            ("dim_products", products, ["category", "subcategory", "maintenance",
                                        "product_line"])):
        pairs = F.explode(_rows_of([(c, F.col(c)) for c in cols], ["column_name", "value"]))
        counts = (df.select(pairs.alias("p"))
                  .groupBy(F.col("p.column_name").alias("column_name"),
                           F.col("p.value").alias("value"))
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))
        out = counts if out is None else out.unionByName(counts)
    return out


DIMENSION_EXPLORATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} GROUP BY {c}"
    for t, cols in (("dim_customers", ["country", "marital_status", "gender"]),
                    ("dim_products", ["category", "subcategory", "maintenance", "product_line"]))
    for c in cols)


def date_range_exploration(sales: DataFrame, customers: DataFrame,
                           as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """One row: order date span, undated lines and the range of customer ages."""
    facts = sales.agg(F.min("order_date").alias("first_order_date"),
                      F.max("order_date").alias("last_order_date"),
                      F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated_lines"),
                      F.lit(None).cast("date").alias("oldest_birthdate"),
                      F.lit(None).cast("date").alias("youngest_birthdate"))
    people = customers.agg(F.lit(None).cast("date").alias("first_order_date"),
                           F.lit(None).cast("date").alias("last_order_date"),
                           F.lit(None).cast("long").alias("undated_lines"),
                           F.min("birthdate").alias("oldest_birthdate"),
                           F.max("birthdate").alias("youngest_birthdate"))
    one = facts.unionByName(people).agg(*[F.max(c).alias(c) for c in facts.columns])
    today = as_of_date(as_of)
    return one.select(
        "first_order_date", "last_order_date",
        month_boundaries("first_order_date", "last_order_date").alias("order_span_months"),
        "undated_lines", "oldest_birthdate", "youngest_birthdate",
        (F.year(today) - F.year("oldest_birthdate")).cast("int").alias("max_age"),
        (F.year(today) - F.year("youngest_birthdate")).cast("int").alias("min_age"))


DATE_RANGE_EXPLORATION_SQL = """
WITH f AS (SELECT min(order_date) AS a, max(order_date) AS b,
                  count(*) FILTER (WHERE order_date IS NULL) AS u FROM fact_sales),
     c AS (SELECT min(birthdate) AS o, max(birthdate) AS y FROM dim_customers)
SELECT a AS first_order_date, b AS last_order_date,
       CAST(date_diff('month', a, b) AS INTEGER) AS order_span_months, u AS undated_lines,
       o AS oldest_birthdate, y AS youngest_birthdate,
       CAST(2025 - year(o) AS INTEGER) AS max_age, CAST(2025 - year(y) AS INTEGER) AS min_age
FROM f, c
"""


def business_measures_overview(sales: DataFrame, customers: DataFrame,
                               products: DataFrame) -> DataFrame:
    """One row of headline measures over all rows of the three tables."""
    none_long = F.lit(None).cast("long")
    facts = sales.agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count(F.lit(1)).alias("total_lines"),
        none_long.alias("listed_products"),
        F.count_distinct("product_key").alias("sold_products"),
        none_long.alias("listed_customers"),
        F.count_distinct("customer_key").alias("buying_customers"))
    cols = facts.columns

    def listed(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.agg(F.count_distinct(key).alias(name)).select(
            *[F.col(name) if c == name else
              (F.lit(None).cast("double") if c == "avg_price" else none_long).alias(c)
              for c in cols])

    everything = (facts.unionByName(listed(products, "product_key", "listed_products"))
                  .unionByName(listed(customers, "customer_key", "listed_customers")))
    return everything.agg(*[F.max(c).alias(c) for c in cols])


BUSINESS_MEASURES_OVERVIEW_SQL = """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(CAST(price AS DOUBLE)) AS avg_price, count(DISTINCT order_number) AS total_orders,
       count(*) AS total_lines,
       (SELECT count(DISTINCT product_key) FROM dim_products) AS listed_products,
       count(DISTINCT product_key) AS sold_products,
       (SELECT count(DISTINCT customer_key) FROM dim_customers) AS listed_customers,
       count(DISTINCT customer_key) AS buying_customers
FROM fact_sales
"""
