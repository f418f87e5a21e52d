"""Reading delivered CSV files line by line, with their physical line numbers.

Only a line feed ends a line. Carriage returns, blank lines, double quotes and
byte-order marks stay in the text, as the rules of :mod:`tillroll.sources.landing`
expect them.

Files are read in splits of any size, by many tasks. A split knows the order of its
own lines; where it starts in the file follows from the line counts of the splits
before it. So no file has to fit into one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import LANDING_LINES
from tillroll.sources.landing import TABLES
from tillroll.sources.star import conform

_MARK = "﻿"


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the customer, product and sales files anywhere below ``folder``.

    The columns are those of the landing table. ``file_name`` is the path below
    ``folder``, ``received_at`` the file's modification time, and ``batch_id`` NULL.
    """
    inside = re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "{" + ",".join(f"{t}.csv" for t in TABLES) + "}").text(folder)
           .select(F.col("value").alias("line"), path.alias("path"),
                   F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"),
                   F.col("_metadata.file_modification_time").alias("received_at"),
                   F.monotonically_increasing_id().alias("place")))
    splits = raw.groupBy("path", "start").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    file, before = Window.partitionBy("path"), Window.partitionBy("path").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1)
    # The text reader swallows a byte-order mark; the file is then longer than its lines.
    offsets = splits.select(
        "path", "start", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.max("size").over(file) - F.sum("bytes").over(file) >= 2).alias("marked"))
    number = F.col("place") + F.col("shift")
    return conform(raw.join(offsets, ["path", "start"]).select(
        F.lit(None).alias("batch_id"), F.expr(f"substr(path, {len(inside)} + instr(path, '{_quoted(inside)}'))").alias("file_name"),
        number.alias("line_no"), "received_at",
        F.when(F.col("marked") & (number == 1), F.concat(F.lit(_MARK), "line")).otherwise(F.col("line")).alias("line")),
        LANDING_LINES)


def _quoted(text: str) -> str:
    """``text`` for use between single quotes in a SQL expression."""
    return text.replace("\\", "\\\\").replace("'", "\\'")
