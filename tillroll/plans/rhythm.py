"""When buyers come back: buying sprees and waits between purchases.

Both analyses look at a buyer's order dates in sequence. Lines are folded to one row for
each buyer and day first, so a window over one buyer holds no more rows than there are
days, even for a guest account with a tenth of all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: The last day on which purchases are known, by default.
OBSERVED_UNTIL = dt.date(2024, 12, 31)


def _by_date() -> WindowSpec:
    return Window.partitionBy("customer_key").orderBy("order_date")


def buying_days(sales: DataFrame) -> DataFrame:
    """Distinct ``customer_key, order_date`` of the lines that have both."""
    return sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL").select("customer_key", "order_date").distinct()


def buying_sprees(sales: DataFrame, max_gap: int = 30) -> DataFrame:
    """Each buyer's runs of orders with at most ``max_gap`` days between neighbours.

    Returns the first and last day of each spree, the days since the buyer's previous one
    (NULL for the first), and its orders, sales and units. Keys need no dimension row.
    """
    days = buying_days(sales).withColumn("gap", F.date_diff("order_date", F.lag("order_date").over(_by_date())))
    opens = F.coalesce(F.col("gap") > max_gap, F.lit(True))
    start = F.max(F.when(opens, F.struct("order_date", "gap"))).over(_by_date())
    days = days.select("customer_key", "order_date", start.alias("start"))
    orders = (sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
              .groupBy("customer_key", "order_date", "order_number")
              .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")))
    return (orders.join(days, ["customer_key", "order_date"]).groupBy("customer_key", "start")
            .agg(F.max("order_date").alias("spree_end"), F.count_distinct("order_number").alias("total_orders"),
                 F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity"))
            .select("customer_key", F.col("start.order_date").alias("spree_start"), "spree_end",
                    F.col("start.gap").alias("days_before"), "total_orders", "total_sales", "total_quantity"))


BUYING_SPREES_SQL = """
WITH lines AS (SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM lines),
numbered AS (
  SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_key ORDER BY order_date) AS spree FROM gaps),
sprees AS (
  SELECT customer_key, min(order_date) AS spree_start, max(order_date) AS spree_end,
         count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM numbered GROUP BY customer_key, spree)
SELECT customer_key, spree_start, spree_end,
       CAST(spree_start - lag(spree_end) OVER (PARTITION BY customer_key ORDER BY spree_start) AS INT) AS days_before,
       total_orders, total_sales, total_quantity
FROM sprees
"""


def repurchase_waits(sales: DataFrame, observed_until: dt.date = OBSERVED_UNTIL) -> DataFrame:
    """The share of buyers still waiting after so many days, for first and repeat purchases.

    Every day on which a buyer orders begins a wait until its next one. A wait that is
    still open at ``observed_until`` counts as long as it was seen and then leaves, so
    buyers who may yet return neither count as lost nor as returned (Kaplan-Meier).
    """
    seen = F.lit(observed_until).cast("date")
    days = buying_days(sales.where(F.col("order_date") <= seen))
    following = F.lead("order_date").over(_by_date())
    waits = days.select(F.when(F.row_number().over(_by_date()) == 1, "first").otherwise("repeat").alias("purchase"),
                        F.date_diff(F.coalesce(following, seen), "order_date").alias("days"),
                        following.isNotNull().cast("long").alias("returned"))
    lengths = waits.groupBy("purchase", "days").agg(F.count("*").alias("waits"), F.sum("returned").alias("returns"))
    kind = Window.partitionBy("purchase")  # one row for each length in days
    left = lengths.withColumn("waiting", F.sum("waits").over(kind.orderBy(F.desc("days")))).where("returns > 0")
    return left.select("purchase", "days", "waiting", "returns",
                       F.product(1 - F.col("returns") / F.col("waiting")).over(kind.orderBy("days")).alias("still_waiting"))


REPURCHASE_WAITS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date <= DATE '2024-12-31'),
waits AS (
  SELECT CASE WHEN order_date = min(order_date) OVER (PARTITION BY customer_key) THEN 'first' ELSE 'repeat' END AS purchase,
         lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next_date,
         CAST(coalesce(next_date, DATE '2024-12-31') - order_date AS INT) AS days
  FROM days),
returns AS (SELECT purchase, days, count(next_date) AS returns FROM waits GROUP BY 1, 2 HAVING count(next_date) > 0),
left_over AS (
  SELECT r.purchase, r.days, (SELECT count(*) FROM waits w WHERE w.purchase = r.purchase AND w.days >= r.days) AS waiting, r.returns
  FROM returns r)
SELECT purchase, days, waiting, returns,
       (SELECT product(1 - e.returns / e.waiting) FROM left_over e WHERE e.purchase = o.purchase AND e.days <= o.days) AS still_waiting
FROM left_over o
"""
