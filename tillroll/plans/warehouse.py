"""Warehouse jobs: loading deliveries, the cleaned middle layer and batch runs.

* :func:`full_refresh` replaces the three star tables with the newest
  delivery whose three files all load cleanly. All files are parsed and
  validated before any table changes, the three tables switch together
  (:mod:`tillroll.sources.published`), and a rerun leaves the same state.
* :func:`build_silver` keeps every valid delivered row, typed and traced to
  its delivery, with the newest version of each dimension key, between the
  raw lines and the star tables.
* :func:`run_analyses` runs the nine core analyses and publishes each result
  as a table, replacing the results of an earlier run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import DEFAULT_AS_OF
from tillroll.plans import contribution, reports, segmentation, trends
from tillroll.plans.performance import product_performance
from tillroll.schemas import STAR_SCHEMAS
from tillroll.session import shared_dir
from tillroll.sources.landing import (
    LANDING_FILE_VALIDATION_SQL,
    TABLES,
    file_validation,
    keep,
    load_file_rows,
    parse_table_lines,
    table_of,
)
from tillroll.sources.published import current_versions, publish, read_current
from tillroll.sources.star import StarTables

REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
])


def choose_delivery(lines: DataFrame) -> int | None:
    """Batch id of the newest loadable delivery, ties to the larger id; None if none.

    Deliveries are parsed from the newest back until one can be loaded, so the cost doesn't
    grow with the history. After each failure, four times as many are tried together.
    """
    received = (lines.where(table_of(F.col("file_name")).isNotNull())
                .groupBy("batch_id", "file_name").agg(F.min("received_at").alias("received_at"))
                .groupBy("batch_id").agg(F.max("received_at").alias("received_at")))
    together = 1
    while tried := received.orderBy(F.desc("received_at"), F.desc("batch_id")).limit(together).collect():
        some = lines.where(F.col("batch_id").isin([r.batch_id for r in tried]))
        loadable = {r.batch_id for r in file_validation(some).where("delivery_loadable").select("batch_id").distinct().collect()}
        for r in tried:
            if r.batch_id in loadable:
                return r.batch_id
        oldest = F.lit(tried[-1].received_at.isoformat()).cast("timestamp_ntz")
        received = received.where((F.col("received_at") < oldest)
                                  | ((F.col("received_at") == oldest) & (F.col("batch_id") < tried[-1].batch_id)))
        together = min(4 * together, 1_000)
    return None


def full_refresh(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Replace the star tables under ``root`` with the newest clean delivery.

    Returns one row per table (``table_name, batch_id, rows_loaded``), or no
    rows when no delivery is loadable, in which case nothing changes. A
    delivery is loaded again when its lines have changed since.
    """
    batch = choose_delivery(lines)
    if batch is None:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    chosen = lines.where(F.col("batch_id") == batch)
    tables = {t: load_file_rows(chosen, t).select(*STAR_SCHEMAS[t].fieldNames()) for t in TABLES}
    rows = publish(spark, root, tables, version=f"batch-{batch}-{fingerprint(chosen)}")
    return spark.createDataFrame([(t, batch, rows[t]) for t in TABLES], REFRESH_SCHEMA)


def empty_warehouse(spark: SparkSession, root: str) -> None:
    """Make the three star tables under ``root`` empty, with their declared schemas.

    This declares a new warehouse or truncates an existing one. Either way it
    publishes empty versions together, so readers see all three tables
    emptied at once, and the earlier versions stay on storage.
    """
    tables = {t: spark.createDataFrame([], schema) for t, schema in STAR_SCHEMAS.items()}
    publish(spark, root, tables, version=f"empty-{uuid.uuid4().hex}")


def read_warehouse(spark: SparkSession, root: str) -> StarTables:
    """The star tables as last published under ``root``."""
    return StarTables(fact_sales=read_current(spark, root, "fact_sales"),
                      dim_customers=read_current(spark, root, "dim_customers"),
                      dim_products=read_current(spark, root, "dim_products"))


def newest_versions(rows: DataFrame, key: str) -> DataFrame:
    """The row of each non-NULL ``key`` from the newest delivery (then the last line).

    A ``max_by`` aggregation, so a key delivered many times is reduced
    before the shuffle.
    """
    newest = F.max_by(F.struct(*rows.columns), F.struct("received_at", "batch_id", "line_no"))
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("r"))
            .select("r.*"))


#: Tables of the middle layer.
SILVER_TABLES = ("customers", "products", "sales", "rejected_lines")

SILVER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def build_silver(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Publish the cleaned middle layer under ``root`` and return its table sizes.

    Rebuilding from unchanged deliveries leaves the published tables as
    they are.

    Tables: ``customers`` and ``products`` (newest version of each key over
    all deliveries), ``sales`` (every valid line, repeats kept, with
    ``batch_id`` and ``line_no``) and ``rejected_lines`` (lines that fail
    the typed load, with their reason).
    """
    version = fingerprint(lines)
    current = current_versions(spark, root)
    if all(current.get(t, (None,))[0] == version for t in SILVER_TABLES):
        return spark.createDataFrame(sorted((t, current[t][1]) for t in SILVER_TABLES),
                                     SILVER_SCHEMA)
    meta = ["batch_id", "file_name", "line_no", "received_at"]
    shared_dir(spark)
    valid, rejected = {}, None
    for t in TABLES:
        # Each line is parsed once: the parsed lines are written to the shared
        # checkpoint folder, and both their valid and rejected rows read them.
        parsed = parse_table_lines(lines, t).checkpoint()
        data = ~F.col("is_header")
        valid[t] = keep(parsed, data & F.col("reason").isNull(), meta + STAR_SCHEMAS[t].fieldNames())
        bad = (keep(parsed, data & F.col("reason").isNotNull(), meta + ["line", "reason"])
               .select(F.lit(t).alias("table_name"), "*"))
        rejected = bad if rejected is None else rejected.unionByName(bad)
    tables = {
        "customers": newest_versions(valid["dim_customers"], "customer_key"),
        "products": newest_versions(valid["dim_products"], "product_key"),
        "sales": valid["fact_sales"],
        "rejected_lines": rejected,
    }
    rows = publish(spark, root, tables, version=version)
    return spark.createDataFrame(sorted(rows.items()), SILVER_SCHEMA)


def fingerprint(lines: DataFrame) -> str:
    """A version name that changes whenever the delivered lines change.

    One aggregation pass: the number of lines and the sum of a 64-bit hash
    of each whole line, so rebuilding from the same deliveries publishes
    nothing new.
    """
    row_hash = F.xxhash64("batch_id", "file_name", "line_no", "received_at", "line")
    count, total = lines.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return f"lines-{count}-{int(total or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


#: The nine core analyses, in the order they are run.
ANALYSES = ("sales_trend", "two_month_sales", "running_sales", "product_performance",
            "category_contribution", "cost_segments", "customer_segments", "customer_report",
            "product_report")

BATCH_RUN_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType()),
    T.StructField("result_rows", T.LongType()),
])


def analysis_results(star: StarTables,
                     as_of: dt.date | str | None = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The nine core analyses over ``star`` as lazy DataFrames."""
    s, c, p = star.fact_sales, star.dim_customers, star.dim_products
    return {
        "sales_trend": trends.sales_trend(s),
        "two_month_sales": trends.two_month_sales(s),
        "running_sales": trends.running_sales(s),
        "product_performance": product_performance(s, p),
        "category_contribution": contribution.category_contribution(s, p),
        "cost_segments": segmentation.cost_segments(p),
        "customer_segments": segmentation.customer_segments(s, c),
        "customer_report": reports.customer_report(s, c, as_of),
        "product_report": reports.product_report(s, p, as_of),
    }


def run_analyses(spark: SparkSession, star: StarTables, root: str,
                 as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Publish each core analysis as a table under ``root``; return result sizes."""
    results = analysis_results(star, as_of)
    rows = publish(spark, root, results, version=uuid.uuid4().hex)
    return spark.createDataFrame([(a, rows[a]) for a in ANALYSES], BATCH_RUN_SCHEMA)


def published_result(spark: SparkSession, root: str, analysis: str) -> DataFrame:
    """The last published result of ``analysis`` under ``root``."""
    return read_current(spark, root, analysis)


WAREHOUSE_FULL_REFRESH_SQL = "WITH v AS (" + LANDING_FILE_VALIDATION_SQL + """),
chosen AS (
  SELECT batch_id FROM v WHERE delivery_loadable
  ORDER BY received_at DESC, batch_id DESC LIMIT 1)
SELECT table_name, batch_id, valid_lines AS rows_loaded
FROM v WHERE batch_id = (SELECT batch_id FROM chosen)
"""
