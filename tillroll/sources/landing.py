"""Parsing delivered CSV lines into typed star rows.

Deliveries arrive as three comma-separated files (customers, products and
sales) and are stored one line per row: ``batch_id, file_name, line_no,
received_at, line``. The rules of the typed load:

* line 1 of every file is a header and is skipped, whatever it says;
* one trailing carriage return is removed, then the line is split at every
  comma; there is no quoting, so double quotes are ordinary text;
* fields map to the table's columns by position, never by header name;
* an empty field is NULL; integers are an optional minus sign and digits
  within the column's range (``quantity`` 0 to 255); dates are real calendar
  dates written ``YYYY-MM-DD``; text is kept byte for byte and has at most
  50 characters.

A line that breaks a rule is not loaded; it keeps its file name and line
number and gets the first reason found: ``field_count``, else the leftmost
failing field's ``bad_integer``, ``bad_date`` or ``too_long``.

Everything is a column expression, so parsing runs inside the scan's code-
generated stage and splits across tasks like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import spread
from tillroll.schemas import MAX_TEXT_LENGTH, STAR_SCHEMAS

#: Tables a delivery holds, each as ``<anything>/<table>.csv``.
TABLES = tuple(STAR_SCHEMAS)

#: Inclusive range of ``quantity``; other integers are bounded by their type.
QUANTITY_RANGE = (0, 255)

# Anchored with \z: in Java regex, $ also matches before a final line break.
_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def table_of(file_name: Column) -> Column:
    """The star table a delivered file belongs to, or NULL for other files."""
    expr = None
    for t in TABLES:
        cond = file_name.endswith(f"/{t}.csv")
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def _strip_cr(line: Column) -> Column:
    """``line`` without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _field(field: Column, dtype: T.DataType, name: str) -> tuple[Column, Column]:
    """(typed value, failure reason or NULL) of one raw field."""
    empty = field == F.lit("")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # try_cast gives NULL outside the type's range.
        target = "long" if isinstance(dtype, T.LongType) else "int"
        parsed = F.when(field.rlike(_INT_PATTERN), field.try_cast(target))
        ok = parsed.isNotNull()
        if name == "quantity":
            lo, hi = QUANTITY_RANGE
            ok = ok & (parsed >= lo) & (parsed <= hi)
        value = parsed.cast(dtype)
        reason = F.when(~empty & ~F.coalesce(ok, F.lit(False)), F.lit("bad_integer"))
        return F.when(~empty & ok, value), reason
    if isinstance(dtype, T.DateType):
        # The pattern fixes the shape; the cast rejects impossible days and months.
        parsed = F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))
        ok = parsed.isNotNull()
        reason = F.when(~empty & ~F.coalesce(ok, F.lit(False)), F.lit("bad_date"))
        return F.when(~empty, parsed), reason
    long_text = F.char_length(field) > MAX_TEXT_LENGTH
    return F.when(~empty, field), F.when(long_text, F.lit("too_long"))


def parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Every line of ``table``'s delivered files, parsed.

    Returns ``batch_id, file_name, line_no, received_at, line, is_header,
    reason``, the table's typed columns and a column ``resent`` if ``lines`` has
    one. ``reason`` is NULL for a valid data line; header lines have ``is_header``
    true and no typed values.
    """
    schema = STAR_SCHEMAS[table]
    mine = spread(lines.where(F.col("file_name").endswith(f"/{table}.csv")))
    fields = F.split(_strip_cr(F.col("line")), ",", -1)
    n = len(schema.fields)
    staged = mine.select("*", fields.alias("__f"))
    typed, reasons = [], []
    for i, f in enumerate(schema.fields):
        value, reason = _field(F.get(F.col("__f"), i), f.dataType, f.name)
        typed.append(value.alias(f.name))
        reasons.append(reason)
    count_ok = F.size("__f") == n
    first_reason = F.when(~count_ok, F.lit("field_count")).otherwise(F.coalesce(*reasons))
    is_header = F.col("line_no") == 1
    return staged.select(
        "batch_id", "file_name", "line_no", "received_at", "line",
        is_header.alias("is_header"),
        F.when(~is_header, first_reason).alias("reason"),
        *[F.when(~is_header & count_ok, t).alias(f.name) for t, f in zip(typed, schema.fields)],
        *[c for c in lines.columns if c == "resent"])


def keep(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the ``parsed`` lines where ``condition`` holds.

    Written as a generator, not a filter: Catalyst pushes a filter below
    the parsing projection (and below :func:`spread`) and repeats the line
    split for every field the condition names. Emitting a one-element array
    for kept lines and NULL for the others keeps one parse per line.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.when(condition, F.array(row))))


def _valid(parsed: DataFrame) -> Column:
    return ~F.col("is_header") & F.col("reason").isNull()


def _rejected(parsed: DataFrame) -> Column:
    return ~F.col("is_header") & F.col("reason").isNotNull()


def load_file_rows(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of every valid data line of ``table``'s files, with ``batch_id, line_no``."""
    parsed = parse_table_lines(lines, table)
    return keep(parsed, _valid(parsed), ["batch_id", "line_no", *STAR_SCHEMAS[table].fieldNames()])


REJECTED_COLUMNS = ["file_name", "batch_id", "line_no", "line", "reason"]


def rejected_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of ``table``'s files that fail the typed load, with the reason."""
    parsed = parse_table_lines(lines, table)
    return keep(parsed, _rejected(parsed), REJECTED_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every data line of the three file kinds that fails the typed load, with its reason."""
    out = None
    for table in TABLES:
        bad = rejected_lines(lines, table)
        out = bad if out is None else out.unionByName(bad)
    return out


def file_validation(lines: DataFrame) -> DataFrame:
    """Per delivered file: data, valid and invalid lines, and whether its delivery loads.

    A delivery (batch) is loadable when it has exactly one file for each
    table and none of them has an invalid line.
    """
    per_file = None
    for table in TABLES:
        parsed = parse_table_lines(lines, table)
        data = ~F.col("is_header")
        files = (parsed.groupBy("file_name")
                 .agg(F.min("batch_id").alias("batch_id"),
                      F.min("received_at").alias("received_at"),
                      F.count(F.when(data, 1)).alias("data_lines"),
                      F.count(F.when(data & F.col("reason").isNull(), 1)).alias("valid_lines"))
                 .select("file_name", F.lit(table).alias("table_name"), "batch_id", "received_at",
                         "data_lines", "valid_lines",
                         (F.col("data_lines") - F.col("valid_lines")).alias("invalid_lines")))
        per_file = files if per_file is None else per_file.unionByName(files)
    batch = Window.partitionBy("batch_id")
    files_per_table = [F.count(F.when(F.col("table_name") == t, 1)).over(batch) for t in TABLES]
    complete = F.lit(True)
    for c in files_per_table:
        complete = complete & (c == 1)
    clean = F.sum("invalid_lines").over(batch) == 0
    return per_file.withColumn("delivery_loadable", complete & clean)


def _field_check_sql(i: int, f: T.StructField) -> str:
    """DuckDB condition that field ``i`` (1-based) breaks the load rule of column ``f``."""
    v = f"f[{i}]"
    if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
        sql_type = "BIGINT" if isinstance(f.dataType, T.LongType) else "INTEGER"
        ok = f"regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS {sql_type}) IS NOT NULL"
        if f.name == "quantity":
            ok += f" AND try_cast({v} AS INTEGER) BETWEEN {QUANTITY_RANGE[0]} AND {QUANTITY_RANGE[1]}"
        return f"WHEN {v} <> '' AND NOT ({ok}) THEN 'bad_integer'"
    if isinstance(f.dataType, T.DateType):
        ok = (f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL")
        return f"WHEN {v} <> '' AND NOT ({ok}) THEN 'bad_date'"
    return f"WHEN length({v}) > {MAX_TEXT_LENGTH} THEN 'too_long'"


def _field_value_sql(i: int, f: T.StructField) -> str:
    v = f"f[{i}]"
    if isinstance(f.dataType, T.DateType):
        return f"CAST(try_strptime(nullif({v}, ''), '%Y-%m-%d') AS DATE) AS {f.name}"
    sql_type = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.ShortType: "SMALLINT"}.get(
        type(f.dataType), "VARCHAR")
    return f"CAST(nullif({v}, '') AS {sql_type}) AS {f.name}"


def parsed_lines_sql(table: str) -> str:
    """DuckDB SQL of every data line of ``table``'s files with its reason (NULL if valid)."""
    fields = STAR_SCHEMAS[table].fields
    checks = "\n           ".join(_field_check_sql(i + 1, f) for i, f in enumerate(fields))
    return f"""
SELECT batch_id, file_name, line_no, received_at, line, f,
       CASE WHEN len(f) <> {len(fields)} THEN 'field_count'
            ELSE CASE {checks} END END AS reason
FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
      FROM landing_lines WHERE suffix(file_name, '/{table}.csv') AND line_no <> 1)
"""


def load_rows_sql(table: str) -> str:
    """DuckDB SQL of :func:`load_file_rows` for ``table``."""
    values = ", ".join(_field_value_sql(i + 1, f) for i, f in enumerate(STAR_SCHEMAS[table].fields))
    return f"SELECT batch_id, line_no, {values} FROM ({parsed_lines_sql(table)}) WHERE reason IS NULL"


LOAD_CUSTOMERS_FILE_SQL = load_rows_sql("dim_customers")
LOAD_PRODUCTS_FILE_SQL = load_rows_sql("dim_products")
LOAD_SALES_FILE_SQL = load_rows_sql("fact_sales")

QUARANTINE_BAD_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, batch_id, line_no, line, reason FROM ({parsed_lines_sql(t)}) "
    f"WHERE reason IS NOT NULL" for t in TABLES)

LANDING_FILE_VALIDATION_SQL = "WITH files AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT l.file_name, '{t}' AS table_name, min(l.batch_id) AS batch_id,
       min(l.received_at) AS received_at, count(p.line_no) AS data_lines,
       count(p.line_no) FILTER (WHERE p.reason IS NULL) AS valid_lines,
       count(p.line_no) FILTER (WHERE p.reason IS NOT NULL) AS invalid_lines
FROM landing_lines l LEFT JOIN ({parsed_lines_sql(t)}) p
  ON p.file_name = l.file_name AND p.line_no = l.line_no
WHERE suffix(l.file_name, '/{t}.csv') GROUP BY l.file_name""" for t in TABLES) + """),
b AS (
  SELECT batch_id, bool_and(n = 1) AND count(*) = 3 AND sum(bad) = 0 AS ok
  FROM (SELECT batch_id, table_name, count(*) AS n, sum(invalid_lines) AS bad FROM files GROUP BY 1, 2)
  GROUP BY 1)
SELECT files.*, b.ok AS delivery_loadable FROM files JOIN b USING (batch_id)
"""
