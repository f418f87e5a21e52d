"""Spark session settings and the shared work folder.

The analyses need nothing unusual from Spark, but a few settings matter at
scale: adaptive execution (to coalesce small shuffle partitions and split
skewed join partitions at run time), UTC session time, and Arrow for the rare
conversion to pandas in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. Callers on a cluster override
#: ``spark.sql.shuffle.partitions`` to suit the data size.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Sketches per product or month are aggregated by hash; Spark would sort after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000",
    # Streaming state (distinct pairs of the live reports) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints, staged tables and results.

    This is the folder that ``spark.checkpoint.dir`` names, which on a cluster
    is storage that every executor can reach. Spark's own checkpoints go to a
    new subfolder of it in every application, so durable state is kept in the
    folder itself, where the next application finds it again. Only a local
    session without the setting, as in a test, gets a fresh temporary folder.
    A cluster session without it is an error, because a folder on one machine
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below :func:`shared_dir`; a stable name so reruns find it again."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below :func:`shared_dir` for one run's output."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
