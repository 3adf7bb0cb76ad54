"""Hourly summaries of stored series that outlive their raw rows.

A summary row can be merged with later ones of the same hour, so each ingest
adds summaries of its own rows only, and no raw row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_KEY = ("table_name", "data_type", "metric", "bucket_start")


def summarise(rows: DataFrame) -> DataFrame:
    """Mergeable summaries per series, numeric payload key and UTC hour of stored ``rows``."""
    values = rows.select("table_name", "data_type", F.date_trunc("hour", "event_date").alias("bucket_start"), "event_date",
                         F.explode("metrics").alias("metric", "value"))
    return values.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("value").alias("total"), F.max(F.struct("event_date", "value")).alias("last"))


def append_summaries(rows: DataFrame, path: str) -> None:
    """Add the summaries of newly stored ``rows`` to the table at ``path``."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (summarise(rows).withColumn("event_day", F.to_date("bucket_start")).repartitionByRange(tasks, "table_name", "event_day", "data_type")
     .write.mode("append").partitionBy("table_name", "event_day").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per hour: the summaries of all appends merged."""
    return (spark.read.option("basePath", path).parquet(path)
            .groupBy(F.col("table_name").cast("string").alias("table_name"), *HOUR_KEY[1:])
            .agg(F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                 (F.sum("total") / F.sum("n")).alias("mean_value"), F.max("last")["value"].alias("last_value")))
