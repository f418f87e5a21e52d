"""tillroll: sales analytics on Apache Spark.

The package loads a retail sales star schema (one fact table of order lines and
two dimensions, customers and products) from delivered CSV lines and runs the
analyses a sales team asks for: monthly trends, running totals, year-on-year
performance, part-to-whole contributions, cost, age and customer segments, and
per-customer, per-product and per-category reports.

Every analysis is a pure function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation; nothing runs row by row in Python.

Sub-packages:

* ``functions`` - column builders whose meaning differs from the Spark function
  of the same name (calendar-boundary month counts, truncating division,
  half-up rounding, ``%g``-style percent text) and the segment rules.
* ``sources`` - reading the star tables and parsing delivered CSV lines.
* ``operators`` - joins of facts to dimensions with a checked broadcast.
* ``plans`` - the analyses, data-quality reports and warehouse jobs.
* ``streaming`` - Structured Streaming versions of ingest and key reports.
* ``jobs`` - one ``(spark, folder)`` entry point per analysis or job.
* ``session`` - session settings and the shared folder for state.
"""

from tillroll.sources.star import StarTables, read_star

__all__ = ["StarTables", "read_star"]
