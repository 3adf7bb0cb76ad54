"""Sinks and run helpers for the streaming jobs.

Two sink shapes are used:

* **append sinks** -- Spark's Parquet file sink, exactly-once through its
  ``_spark_metadata`` log; used when every emitted row is final.
* **changelog sinks** -- ``foreachBatch`` writes each micro-batch's updated
  rows to ``<path>/batch_id=<n>`` (overwriting that folder if the batch is
  replayed after a failure); :func:`read_changelog` returns the latest row
  per key.  Used for aggregates in update mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_append(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream of final rows to Parquet at ``path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True,
                    prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Write each micro-batch's rows to ``path/batch_id=<n>``, idempotently.

    A replayed batch whose folder is complete is skipped; an incomplete
    folder left by a failed attempt of the same batch is written again.
    ``prepare`` gets each micro-batch and its number, and returns what to write.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        jvm = batch.sparkSession.sparkContext._jvm
        conf = batch.sparkSession.sparkContext._jsc.hadoopConfiguration()
        done = jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
        if done.getFileSystem(conf).exists(done):
            return
        (prepare(batch, batch_id) if prepare else batch).write.mode("overwrite").parquet(folder)

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key of a changelog sink (the highest batch id wins)."""
    log = spark.read.option("basePath", path).parquet(path)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("__rn", F.row_number().over(latest)).filter("__rn = 1")
            .drop("__rn", "batch_id"))
