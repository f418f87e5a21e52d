"""Streaming sources and the run-to-completion trigger.

A stream reads a folder of Parquet files, picking up every new file that
appears there. A table stored as a single file, ``<folder>/<name>.parquet``,
is streamed by watching its folder with a file-name filter; a table stored
as a folder of part files is streamed by watching that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: Files per micro-batch unless the caller says otherwise, so a large backlog
#: is worked off in bounded steps rather than in one huge batch.
DEFAULT_FILES_PER_TRIGGER = 256


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of the Parquet table at ``path`` with the declared ``schema``.

    A new file counts however old its date is: copied, renamed and restored
    files often keep an old one, and Spark would skip those after a week.
    """
    files = max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files)).option("maxFileAge", "36500d")
    if _is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of them."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isFile()


def start_catching_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start the streaming query to process all input present now, then stop.

    Progress is recorded in ``checkpoint``, so the next run resumes after
    the last completed micro-batch and processes only new input.
    """
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def wait_for(*queries: StreamingQuery) -> None:
    """Wait until every query has caught up; raise if any failed."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run one streaming query until all input present now is processed."""
    wait_for(start_catching_up(writer, checkpoint))
