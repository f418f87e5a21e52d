"""Tables that a job writes to shared storage and reads again.

A job that uses an intermediate result twice, or loops over it, writes it as
Parquet below the session's checkpoint folder. That cuts the lineage, so a lost
executor costs one re-read and not the whole job, and it works with any
storage that Spark can reach. :meth:`Stage.drop` removes the tables of a stage
that no later result reads; only folders that the same object wrote are removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import fresh_path


class Stage:
    """A new folder on shared storage for the tables of one run."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = fresh_path(spark, name)
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this stage and return it as stored."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def write_buckets(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Like :meth:`write`, but cut by ``column`` into buckets.

        Grouping or joining the stored table by ``column`` then needs no shuffle
        of it. There are as many buckets as a shuffle has partitions.
        """
        path, table = f"{self.root}/{name}", f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(table)
        self._written[name] = path
        stored = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # only the name: files at a path of their own stay
        return stored

    def drop(self, *names: str) -> None:
        """Remove tables that this stage wrote and nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
