"""Reading the star tables.

Each table is read from Parquet and projected onto its declared schema, so a
file with extra columns or wider types still yields exactly the declared
columns. The projection is lazy: Catalyst prunes it to the columns a query
uses and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import LANDING_LINES, STAR_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class StarTables:
    """The three star tables as DataFrames."""

    fact_sales: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in STAR_SCHEMAS:
        return conform(df, STAR_SCHEMAS[name])
    if name == "landing_lines":
        return conform(df, LANDING_LINES)
    return df


def read_star(spark: SparkSession, folder: str) -> StarTables:
    """Read the three star tables stored as Parquet under ``folder``."""
    return StarTables(
        fact_sales=read_table(spark, folder, "fact_sales"),
        dim_customers=read_table(spark, folder, "dim_customers"),
        dim_products=read_table(spark, folder, "dim_products"),
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered CSV lines stored as Parquet under ``folder``."""
    return read_table(spark, folder, "landing_lines")
