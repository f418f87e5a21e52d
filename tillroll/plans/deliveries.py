"""How late the orders in each sales delivery are.

A sales delivery holds the orders since the previous delivery plus some late
ones, dated before the previous delivery arrived. Late lines change totals
that earlier reports already showed, so their share per delivery is worth
watching.

The table of deliveries grows with the history. It is broadcast to the parsed
lines only after the usual size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import percent_of
from tillroll.operators import join_dimension
from tillroll.sources.landing import load_file_rows, load_rows_sql


def with_previous_arrival(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``previous_received_at``, the arrival before each one's own.

    The arrivals of each day are ordered on their own. Only one row per day,
    its last arrival, is ordered over the whole history.
    """
    day = F.to_date("received_at")
    last = deliveries.groupBy(day.alias("day")).agg(F.max("received_at").alias("last_arrival"))
    earlier = last.select("day", F.lag("last_arrival").over(Window.orderBy("day")).alias("earlier_day"))
    same_day = F.lag("received_at").over(Window.partitionBy("day").orderBy("received_at", "batch_id"))
    return (deliveries.withColumn("day", day).withColumn("same_day", same_day)
            .join(earlier, "day", "left")
            .select("batch_id", "received_at",
                    F.coalesce("same_day", "earlier_day").alias("previous_received_at")))


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Per delivery with a sales file: valid lines, late lines and their sales.

    A line is late when its order date is before the day the previous
    delivery (by arrival time, then batch id) was received. The first
    delivery has no late lines.
    """
    deliveries = (lines.where(F.col("file_name").endswith("/fact_sales.csv"))
                  .groupBy("batch_id").agg(F.min("received_at").alias("received_at")))
    deliveries = with_previous_arrival(deliveries)
    rows = load_file_rows(lines, "fact_sales").select("batch_id", "order_date", "sales_amount")
    joined = join_dimension(rows, deliveries, "batch_id", "batch_id",
                            ["previous_received_at"])
    late = F.col("order_date") < F.to_date("previous_received_at")
    per_batch = (joined.groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("sales_lines"),
                      F.count(F.when(late, 1)).alias("late_lines"),
                      F.sum("sales_amount").alias("total_sales"),
                      F.sum(F.when(late, F.col("sales_amount"))).alias("late_sales")))
    return (deliveries.join(per_batch, "batch_id", "left")
            .select("batch_id", "received_at", "previous_received_at",
                    F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"),
                    F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
                    "total_sales", "late_sales",
                    percent_of("late_lines", "sales_lines").alias("late_line_pct"))
            .orderBy("received_at", "batch_id"))


DELIVERY_LATENESS_SQL = """
WITH d AS (
  SELECT batch_id, min(received_at) AS received_at FROM landing_lines
  WHERE suffix(file_name, '/fact_sales.csv') GROUP BY 1),
d2 AS (SELECT *, lag(received_at) OVER (ORDER BY received_at, batch_id) AS previous_received_at FROM d),
r AS (""" + load_rows_sql("fact_sales") + """),
b AS (
  SELECT r.batch_id, count(*) AS sales_lines,
         count(*) FILTER (WHERE r.order_date < CAST(d2.previous_received_at AS DATE)) AS late_lines,
         CAST(sum(r.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(r.sales_amount) FILTER (WHERE r.order_date < CAST(d2.previous_received_at AS DATE))
              AS BIGINT) AS late_sales
  FROM r JOIN d2 USING (batch_id) GROUP BY 1)
SELECT d2.batch_id, d2.received_at, d2.previous_received_at,
       coalesce(b.sales_lines, 0) AS sales_lines, coalesce(b.late_lines, 0) AS late_lines,
       b.total_sales, b.late_sales,
       CAST(round(CAST(b.late_lines / nullif(CAST(b.sales_lines AS DOUBLE), 0) * 100 AS DECIMAL(28, 8)), 2)
            AS DOUBLE) AS late_line_pct
FROM d2 LEFT JOIN b USING (batch_id) ORDER BY d2.received_at, d2.batch_id
"""
