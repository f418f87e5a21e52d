"""Tables left behind by the warehouse jobs, checked against DuckDB on the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tillroll.plans import warehouse
from tillroll.schemas import STAR_SCHEMAS
from tillroll.sources import landing
from tillroll.sources.star import read_landing


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landing_lines AS SELECT * FROM read_parquet('{folder}/landing_lines.parquet')")
    return con


def rows(values):
    return sorted((tuple(v) for v in values), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_refreshed_tables_hold_the_chosen_delivery(spark, folder, duck, tmp_path):
    root = str(tmp_path)
    out = warehouse.full_refresh(spark, read_landing(spark, folder), root).collect()
    batch = out[0].batch_id
    tables = warehouse.read_warehouse(spark, root)
    for name, df in (("fact_sales", tables.fact_sales), ("dim_customers", tables.dim_customers),
                     ("dim_products", tables.dim_products)):
        cols = ", ".join(STAR_SCHEMAS[name].fieldNames())
        expected = duck.execute(
            f"SELECT {cols} FROM ({landing.load_rows_sql(name)}) WHERE batch_id = {batch}").fetchall()
        assert rows(df.collect()) == rows(expected), name


def test_silver_layer_against_brute_force(spark, folder, duck, tmp_path):
    root = str(tmp_path)
    sizes = {r.table_name: r.rows_written
             for r in warehouse.build_silver(spark, read_landing(spark, folder), root).collect()}
    received = "(SELECT DISTINCT batch_id, file_name, line_no, received_at FROM landing_lines)"
    for silver, table, key in (("customers", "dim_customers", "customer_key"),
                               ("products", "dim_products", "product_key")):
        cols = ", ".join(STAR_SCHEMAS[table].fieldNames())
        newest = duck.execute(f"""
            SELECT {cols} FROM (
              SELECT r.*, row_number() OVER (PARTITION BY r.{key}
                       ORDER BY l.received_at DESC, r.batch_id DESC, r.line_no DESC) AS n
              FROM ({landing.load_rows_sql(table)}) r
              JOIN {received} l ON l.batch_id = r.batch_id AND l.line_no = r.line_no
                AND suffix(l.file_name, '/{table}.csv')
              WHERE r.{key} IS NOT NULL) WHERE n = 1""").fetchall()
        got = warehouse.read_current(spark, root, silver).select(*STAR_SCHEMAS[table].fieldNames())
        assert rows(got.collect()) == rows(newest), silver
        assert sizes[silver] == len(newest)
    sales = warehouse.read_current(spark, root, "sales").select(
        "batch_id", "line_no", *STAR_SCHEMAS["fact_sales"].fieldNames())
    assert rows(sales.collect()) == rows(duck.execute(landing.load_rows_sql("fact_sales")).fetchall())
    rejected = duck.execute(f"SELECT count(*) FROM ({landing.QUARANTINE_BAD_LINES_SQL})").fetchall()[0][0]
    assert sizes["rejected_lines"] == rejected
