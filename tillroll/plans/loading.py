"""Loading that builds on a typed middle layer, so that every line is parsed once.

The middle layer keeps each delivered data line: valid ones as typed columns,
rejected ones with their text and the reason. The star tables are made from it.

* :func:`load_deliveries` adds what new deliveries bring. Order and repetition of
  the loads don't matter.
* :func:`load_csv_files` replaces the three tables with the CSV files of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import join_dimension
from tillroll.plans.warehouse import newest_versions
from tillroll.schemas import STAR_SCHEMAS
from tillroll.session import fresh_path
from tillroll.sources.csv_files import read_csv_lines
from tillroll.sources.landing import TABLES, keep, load_rows_sql, parse_table_lines
from tillroll.sources.published import current_versions, publish, read_current

_LINE = ["batch_id", "file_name", "line_no", "received_at"]
_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key"}


#: Reason of a line that an earlier load has taken with another text.
CHANGED = "changed_line"


def _data_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parsed data lines of ``table``'s files; only rejected ones keep their text.

    ``line_hash`` tells whether a line that comes again is still the same.
    """
    parsed = parse_table_lines(lines, table)
    if "resent" in lines.columns:
        parsed = parsed.withColumn("reason", F.when(F.col("resent"), CHANGED).otherwise(F.col("reason")))
    parsed = parsed.withColumns({"line_hash": F.xxhash64("line"), "line": F.when(F.col("reason").isNotNull(), F.col("line"))})
    return keep(parsed, ~F.col("is_header"), [*_LINE, "line", "reason", "line_hash", *STAR_SCHEMAS[table].fieldNames()])


def _parts(spark: SparkSession, table: str, versions: dict, loads: set[str] | None = None) -> DataFrame | None:
    """The rows that all loads, or only ``loads``, added to ``table``; None if there are none."""
    paths = [v[2] for name, v in versions.items()
             if name.startswith(f"{table}/") and (loads is None or name.split("/")[1] in loads)]
    return spark.read.parquet(*paths) if paths else None


def _staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to shared storage, so that the steps that read it don't repeat its joins."""
    path = fresh_path(spark, "load")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_lines(spark: SparkSession, lines: DataFrame, versions: dict) -> tuple[DataFrame, DataFrame]:
    """Lines that no earlier load has read, and the deliveries that hold them."""
    row = F.xxhash64("file_name", "line_no", "received_at", "line").cast("decimal(38,0)")
    deliveries = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(row).alias("digest"))
    known = _parts(spark, "deliveries", versions)
    if known is None:
        return lines, deliveries
    changed = deliveries.join(known, ["batch_id", "lines", "digest"], "left_anti")
    lines = lines.join(changed, "batch_id", "left_semi")
    # A delivery that arrives again, or in pieces, adds only its new lines.
    lines, held = lines.withColumn("line_hash", F.xxhash64("line")), None
    for t in TABLES:
        part = _parts(spark, t, versions).select(*_LINE[:3], "line_hash").join(changed, "batch_id", "left_semi")
        held = part if held is None else held.unionByName(part)
    held = held.groupBy(*_LINE[:3]).agg(F.collect_set("line_hash").alias("hashes"))
    lines = (lines.join(held, _LINE[:3], "left")
             .where(F.col("hashes").isNull() | ~F.array_contains("hashes", F.col("line_hash")))
             .withColumn("resent", F.col("hashes").isNotNull()).drop("hashes", "line_hash"))
    return _staged(spark, lines), _staged(spark, changed)


def add_to_middle(spark: SparkSession, lines: DataFrame, middle: str) -> dict:
    """Parse what ``lines`` has beyond earlier loads into the middle layer; return its current tables."""
    versions = current_versions(spark, middle)
    fresh, changed = _new_lines(spark, lines, versions)
    count, total = changed.agg(F.sum("lines"), F.sum("digest")).first()
    if not count:
        return versions
    # Named by its content: the same load started twice counts once.
    load = f"load-{count}-{int(total) & 0xFFFFFFFFFFFFFFFF:016x}"
    tables = {f"{t}/{load}": _data_lines(fresh, t) for t in TABLES}
    publish(spark, middle, tables | {f"deliveries/{load}": changed}, load)
    return current_versions(spark, middle)


def valid_rows(spark: SparkSession, table: str, versions: dict, loads: set[str] | None = None) -> DataFrame | None:
    """Typed rows of ``table`` in the middle layer, of all loads or only ``loads``; None if there are none."""
    rows = _parts(spark, table, versions, loads)
    return None if rows is None else rows.where("reason IS NULL").drop("line", "reason", "line_hash")


def load_deliveries(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Fold all deliveries in ``lines`` into the tables under ``root``; return the sales.

    ``root/middle`` gets the parsed lines of new deliveries, ``root/star`` the star
    tables: every valid sales line, and for each customer and product key the last
    line of the newest delivery that has it. The result is the sales table with the
    names and the category that its keys stand for now.

    Each step shows its tables all at once, so a load that fails leaves the earlier
    ones, and the next load continues where it stopped. A line that was loaded stays
    as it was. If its delivery is sent again with another text there, the new text is
    rejected as ``changed_line`` (see :func:`quarantined_lines`), so that someone can
    decide which of the two is right.
    """
    versions, star = add_to_middle(spark, lines, f"{root}/middle"), f"{root}/star"
    built = current_versions(spark, star)
    loads = {n.split("/")[1] for n in versions} - {n.split("/")[1] for n in built if "/" in n}
    if loads:
        tables = {f"fact_sales/{load}": valid_rows(spark, "fact_sales", versions, {load}) for load in loads}
        for t, key in _KEYS.items():
            rows = valid_rows(spark, t, versions, loads)
            tables[t] = newest_versions(rows.unionByName(read_current(spark, star, t, built)) if t in built else rows, key)
        publish(spark, star, tables, uuid.uuid4().hex)
        built = current_versions(spark, star)

    sales = _parts(spark, "fact_sales", built)
    if sales is None:
        sales = _data_lines(lines.limit(0), "fact_sales")
        return sales.select("batch_id", "line_no", *_SALES, *[F.lit(None).cast("string").alias(c) for c in _NAMES])
    sales = join_dimension(sales, read_current(spark, star, "dim_customers", built), "customer_key", "customer_key",
                           ["customer_number", "country"])
    sales = join_dimension(sales, read_current(spark, star, "dim_products", built), "product_key", "product_key",
                           ["product_number", "product_name", "category"])
    return sales.select("batch_id", "line_no", *_SALES, *_NAMES)


_SALES = ["order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity"]
_NAMES = ["customer_number", "country", "product_number", "product_name", "category"]


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that :func:`load_deliveries` rejected so far, with file, line number and reason."""
    versions, out = current_versions(spark, f"{root}/middle"), None
    for t in TABLES:
        bad = _parts(spark, t, versions).where("reason IS NOT NULL").select(*_LINE, "line", "reason")
        out = bad if out is None else out.unionByName(bad)
    return out


def load_csv_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Replace the three tables under ``root`` with the CSV files below ``folder``.

    Returns ``file_name, line_no, line, status`` for every physical line; ``status``
    is ``header``, ``loaded`` or ``rejected``. The table ``rejected_lines`` keeps the
    rejected ones with their reason. Columns are taken by position and converted as
    declared. All four tables change together.
    """
    lines = _staged(spark, read_csv_lines(spark, folder).withColumn("file_name", F.concat(F.lit("/"), "file_name")))
    tables, rejected, out = {}, None, None
    for t in TABLES:
        status = F.when(F.col("is_header"), "header").when(F.col("reason").isNull(), "loaded").otherwise("rejected")
        parsed = _staged(spark, parse_table_lines(lines, t).withColumns(
            {"status": status, "file_name": F.substring("file_name", 2, 1 << 30)}))
        tables[t] = parsed.where("status = 'loaded'").select(*STAR_SCHEMAS[t].fieldNames())
        bad = parsed.where("status = 'rejected'").select("file_name", "line_no", "line", "reason")
        every = parsed.select("file_name", "line_no", "line", "status")
        rejected, out = (bad, every) if out is None else (rejected.unionByName(bad), out.unionByName(every))
    publish(spark, root, tables | {"rejected_lines": rejected}, uuid.uuid4().hex)
    return out


def _newest_sql(table: str, key: str) -> str:
    return f"""SELECT r.* FROM ({load_rows_sql(table)}) r
  JOIN (SELECT batch_id, max(received_at) AS received_at FROM landing_lines GROUP BY 1) d USING (batch_id)
  WHERE {key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1"""


#: DuckDB SQL of the sales that :func:`load_deliveries` returns for ``landing_lines``.
LOADED_SALES_SQL = f"""
SELECT s.batch_id, s.line_no, {", ".join(f"s.{c}" for c in _SALES)},
       c.customer_number, c.country, p.product_number, p.product_name, p.category
FROM ({load_rows_sql("fact_sales")}) s
LEFT JOIN ({_newest_sql("dim_customers", "customer_key")}) c ON c.customer_key = s.customer_key
LEFT JOIN ({_newest_sql("dim_products", "product_key")}) p ON p.product_key = s.product_key
"""
