"""Live sales dashboard straight from arriving deliveries.

Every piece of the stream goes through the incremental loader
(:mod:`tillroll.plans.loading`), which parses its new lines once, rejects invalid ones
with file name and line number, and keeps each customer's and product's newest row.
The dashboard is then counted from the star tables as they are. So when a customer
moves to another country, or a product to another category, its earlier sales leave the
old group and enter the new one, and a group without sales disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.plans.loading import LOADED_SALES_SQL, load_deliveries
from tillroll.schemas import LANDING_LINES
from tillroll.sources.published import current_versions, publish, read_current
from tillroll.streaming.sources import run_until_caught_up, table_stream


def dashboard(sales: DataFrame) -> DataFrame:
    """Sales, units, orders and buyers per month, country and category of loaded ``sales``."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_label("order_date").alias("year_month"), "country", "category")
            .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                 F.count_distinct("order_number").alias("total_orders"),
                 F.count_distinct("customer_key").alias("total_customers")))


def sales_dashboard(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has arrived at ``source`` since the last call; return the dashboard.

    ``root/dashboard`` holds it as one published table that can be read at any time,
    and ``root/warehouse`` the loader's tables. A piece that is replayed after a stop
    adds nothing, because its lines are known by then.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        sales = load_deliveries(batch.sparkSession, batch, f"{root}/warehouse")
        publish(batch.sparkSession, f"{root}/dashboard", {"dashboard": dashboard(sales)}, f"epoch-{batch_id:012d}")

    lines = table_stream(spark, source, LANDING_LINES, max_files_per_trigger)
    run_until_caught_up(lines.writeStream.foreachBatch(take), f"{root}/checkpoint")
    if not current_versions(spark, f"{root}/dashboard"):
        return dashboard(load_deliveries(spark, spark.createDataFrame([], LANDING_LINES), f"{root}/warehouse"))
    return read_current(spark, f"{root}/dashboard", "dashboard")


#: DuckDB SQL of the dashboard over all lines received.
STREAM_SALES_DASHBOARD_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, country, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM ({LOADED_SALES_SQL}) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""
