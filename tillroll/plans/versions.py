"""Customers and products as they were: every version that deliveries brought.

The star tables hold each customer and product as it is now. Here a change begins a new
version instead, and a sale counts for the version that was valid when it was ordered.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.loading import add_to_middle, valid_rows
from tillroll.schemas import STAR_SCHEMAS
from tillroll.sources.landing import load_rows_sql
from tillroll.sources.published import current_versions, publish, read_current

_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key"}


def dimension_versions(rows: DataFrame, table: str) -> DataFrame:
    """All versions of each key in the typed delivery ``rows`` of ``table``, with every field.

    A delivery's last line of a key counts. It begins a version if any field differs from
    the delivery before that had the key. ``valid_to`` is NULL for the current version.
    """
    key, fields = _KEYS[table], STAR_SCHEMAS[table].fieldNames()
    last = F.max_by(F.struct("line_no", "received_at", *fields), "line_no")
    delivered = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("of"), "batch_id").agg(last.alias("r")).select("batch_id", "r.*")
    in_order = Window.partitionBy(key).orderBy("received_at", "batch_id")  # one row for each delivery
    row = F.struct(*fields)
    return (delivered.withColumn("same", row.eqNullSafe(F.lag(row).over(in_order))).where("NOT same").drop("same")
            .withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead("received_at").over(in_order)})
            .withColumnRenamed("received_at", "valid_from"))


def with_sales(versions: DataFrame, sales: DataFrame, table: str) -> DataFrame:
    """``versions`` of ``table`` with the count and amount of the sales ordered under each.

    A line belongs to the last version received on or before its order date, or to the first
    one if it is older than all. Undated lines belong to none. Lines are folded to one row for
    each key and day before they meet the versions, so a guest account is no larger than others.
    """
    key = _KEYS[table]
    days = (sales.where(F.col(key).isNotNull() & F.col("order_date").isNotNull()).groupBy(F.col(key).alias("sold"), "order_date")
            .agg(F.count("*").alias("lines"), F.sum("sales_amount").alias("amount")))
    since, until = F.to_date("valid_from"), F.to_date("valid_to")
    valid = ((F.col("sold") == F.col(key)) & ((F.col("version") == 1) | (F.col("order_date") >= since))
             & (until.isNull() | (F.col("order_date") < until)))
    return (versions.join(days, valid, "left")
            .groupBy(F.lit(table).alias("dimension"), F.col(key).cast("long").alias("key_value"), "version",
                     "valid_from", "valid_to", "batch_id", "line_no")
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("sales_lines"), F.sum("amount").alias("total_sales")))


def load_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Add the deliveries in ``lines`` to the histories under ``root``; return all versions with their sales.

    ``root/middle`` gets the parsed lines that are new, rejected ones with file, line number
    and reason (see :func:`tillroll.plans.loading.quarantined_lines`). ``root/history`` holds
    ``dim_customers`` and ``dim_products`` with all versions and fields. Both change together,
    and only if a load brought something. They are made from all parsed rows, so an old
    delivery that arrives late takes its place in time.
    """
    middle, history = add_to_middle(spark, lines, f"{root}/middle"), f"{root}/history"
    parsed = {t: valid_rows(spark, t, middle) for t in STAR_SCHEMAS}
    if any(rows is None for rows in parsed.values()):  # nothing was ever delivered
        empty = {t: spark.createDataFrame([], f"batch_id long, line_no int, received_at timestamp_ntz, {_ddl(t)}") for t in STAR_SCHEMAS}
        return _all_versions({t: dimension_versions(empty[t], t) for t in _KEYS}, empty["fact_sales"])
    state = hashlib.sha256(",".join(sorted(middle)).encode()).hexdigest()[:16]
    publish(spark, history, {t: dimension_versions(parsed[t], t) for t in _KEYS}, state)
    current = current_versions(spark, history)
    return _all_versions({t: read_current(spark, history, t, current) for t in _KEYS}, parsed["fact_sales"])


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAR_SCHEMAS[table].fields)


def _all_versions(versions: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    customers, products = (with_sales(v, sales, t) for t, v in versions.items())
    return customers.unionByName(products)


def _versions_sql(table: str) -> str:
    key, fields = _KEYS[table], ", ".join(STAR_SCHEMAS[table].fieldNames())
    return f"""
SELECT '{table}' AS dimension, v.{key} AS key_value, CAST(v.version AS INT) AS version, v.valid_from, v.valid_to, v.batch_id, v.line_no,
       count(s.batch_id) AS sales_lines, CAST(sum(s.sales_amount) AS BIGINT) AS total_sales
FROM (
  SELECT *, received_at AS valid_from, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to
  FROM (
    SELECT *, lag(fields) OVER (PARTITION BY {key} ORDER BY received_at, batch_id) AS before
    FROM (
      SELECT r.*, d.received_at, CAST(row({fields}) AS VARCHAR) AS fields
      FROM ({load_rows_sql(table)}) r
      JOIN (SELECT batch_id, max(received_at) AS received_at FROM landing_lines GROUP BY 1) d USING (batch_id)
      WHERE {key} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {key}, batch_id ORDER BY line_no DESC) = 1))
  WHERE fields IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY {key} ORDER BY received_at, batch_id)) v
LEFT JOIN ({load_rows_sql("fact_sales")}) s
  ON s.{key} = v.{key} AND s.order_date IS NOT NULL AND (v.version = 1 OR s.order_date >= CAST(v.valid_from AS DATE))
 AND (v.valid_to IS NULL OR s.order_date < CAST(v.valid_to AS DATE))
GROUP BY ALL"""


#: DuckDB SQL of what :func:`load_history` returns for ``landing_lines``.
DIMENSION_VERSIONS_SQL = _versions_sql("dim_customers") + "\nUNION ALL" + _versions_sql("dim_products")
