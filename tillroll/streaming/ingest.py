"""Continuous ingest of delivered sales files.

Delivered CSV lines are read as a stream; each new piece is parsed once with
the declared schema, and every data line is appended to one Parquet table by
Spark's file sink, partitioned by ``status``: ``valid`` lines carry their
typed sales columns, ``rejected`` lines their file name, raw text and
reason. The sink records every committed micro-batch in the table's metadata
log and readers see only committed files, so after a stop and restart each
line is present exactly once, and the valid and rejected lines of a batch
appear together. Parsing is per line, so a delivery may arrive in any number
of pieces and in any order, and old order dates are never dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import LANDING_LINES, SALES
from tillroll.sources.landing import keep, parse_table_lines
from tillroll.streaming.sources import run_until_caught_up, table_stream

_LINES = T.StructType([
    *[T.StructField(n, LANDING_LINES[n].dataType) for n in ("file_name", "batch_id", "line_no")],
    *SALES.fields, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
])
_TYPED = ["batch_id", "line_no", *SALES.fieldNames()]
_REJECTED = ["file_name", "batch_id", "line_no", "line", "reason"]


def ingest_sales_files(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append delivered sales lines under ``root``; return the valid typed rows.

    ``root/lines`` holds every data line once; :func:`ingested` and
    :func:`rejected` read its two parts.
    """
    lines = table_stream(spark, source, LANDING_LINES, max_files_per_trigger)
    parsed = parse_table_lines(lines, "fact_sales")
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    # Rejected lines keep their raw text; valid ones keep their typed columns.
    out = keep(parsed.withColumn("status", status)
               .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))),
               ~F.col("is_header"),
               ["status", "file_name", *_TYPED, "line", "reason"])
    writer = (out.writeStream.format("parquet").partitionBy("status")
              .option("path", f"{root}/lines"))
    run_until_caught_up(writer, f"{root}/checkpoint")
    return ingested(spark, root)


def _lines(spark: SparkSession, root: str, status: str) -> DataFrame:
    # The declared schema makes this work before the first sales line arrives.
    return spark.read.schema(_LINES).parquet(f"{root}/lines").where(F.col("status") == status)


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The valid sales rows ingested so far under ``root``."""
    return _lines(spark, root, "valid").select(*_TYPED)


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rejected data lines so far under ``root``, with the first reason found."""
    return _lines(spark, root, "rejected").select(*_REJECTED)
