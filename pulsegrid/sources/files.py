"""Text exports and imports of readings and reports.

All writers are plain Spark writers partitioned by meter (and day), so each
meter's lines land in its own folder and many tasks write in parallel.
Readers take a declared schema; the meter comes back from the folder name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import units as U

CSV_TIME = "yyyy-MM-dd HH:mm:ss"
_INT = r"^[+-]?\d+$"
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def csv_lines(pulse_log: DataFrame) -> DataFrame:
    """``meter_id, line``: time to the second (UTC), pulses and span."""
    line = F.concat_ws(",", F.date_format("ts", CSV_TIME), F.col("pulse_count").cast("string"),
                       F.col("time_span").cast("string"))
    return pulse_log.select("meter_id", line.alias("line"))


def clustered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` in ranges of ``order``, one after the other.

    Each folder of a partitioned export is then written by one task, or by a few
    if it is large, instead of by every task that holds some of its rows.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def csv_export(pulse_log: DataFrame, path: str) -> None:
    """Headerless CSV of the pulse log, one folder per meter."""
    csv_lines(clustered(pulse_log, "meter_id", "ts")).write.mode("errorifexists").partitionBy("meter_id").text(path)


def read_lines(spark: SparkSession, path: str, partitions: str = "meter_id string") -> DataFrame:
    """Text lines of a partitioned export with the partition values as text."""
    return spark.read.schema(f"value string, {partitions}").text(path)


def csv_import(spark: SparkSession, path: str, pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Read exported pulse CSV and derive narrow ``ws`` rows.

    Lines with exactly three fields -- a ``yyyy-MM-dd HH:mm:ss`` time and
    two integers -- give one row; other lines are dropped.
    """
    raw = spark.read.schema("t string, pulses string, span string, extra string, meter_id string") \
        .option("header", "false").option("mode", "PERMISSIVE").csv(path)
    ok = (raw.filter(F.col("extra").isNull() & F.col("t").rlike(_TIME)
                     & F.col("pulses").rlike(_INT) & F.col("span").rlike(_INT))
          .select("meter_id", F.try_to_timestamp("t", F.lit(CSV_TIME)).alias("event_date"),
                  F.col("pulses").try_cast("long").alias("pulses"), F.col("span").try_cast("long").alias("span")))
    return ok.dropna(subset=["event_date", "pulses", "span"]).select(
        "meter_id", "event_date", F.lit("ws").alias("data_type"),
        U.energy_rate_ws(F.col("pulses"), F.col("span"), pulses_per_kwh).alias("value"))


def local_day(ts: Column, tz: str) -> Column:
    """The calendar day of an instant in the zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def archive_lines(pulse_log: DataFrame, tz: str = "UTC") -> DataFrame:
    """``meter_id, day, line``: tab-separated ns time, pulses and span, by day in ``tz``."""
    ns = (F.unix_micros("ts") * F.lit(1000)).cast("string")
    line = F.concat_ws("\t", ns, F.col("pulse_count").cast("string"), F.col("time_span").cast("string"))
    return pulse_log.select("meter_id", local_day(F.col("ts"), tz).alias("day"), line.alias("line"))


def restore_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pulse log back from an archive, with the ``day`` each line was filed under."""
    part = F.split("value", "\t")
    return read_lines(spark, path, "meter_id string, day date").select(
        "meter_id", F.timestamp_micros(F.expr("cast(split(value, '\\t')[0] AS bigint) div 1000")).alias("ts"),
        part[1].cast("long").alias("pulse_count"), part[2].cast("long").alias("time_span"), "day")


def daily_archive(pulse_log: DataFrame, path: str, tz: str = "UTC") -> None:
    """Append tab-separated archive lines split by meter and day in ``tz``."""
    archive_lines(clustered(pulse_log, "meter_id", "ts"), tz).write.mode("append").partitionBy("meter_id", "day").text(path)


def _json_scalar(col):
    """JSON text of one scalar value (``null`` for NULL)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def report_lines(history: DataFrame, column: str = "watts") -> DataFrame:
    """History rows as a TSV line (3 decimals, 'NULL' when empty) and a
    JSON ``[label, value]`` pair (label to the minute, 2 decimals; the value
    is null when the bucket has no power)."""
    v = F.col(column)
    tsv = F.concat(F.date_format("bucket_start", CSV_TIME), F.lit("\t"),
                   F.when(v.isNotNull(), F.format_string("%.3f", F.bround(v, 3)))
                   .otherwise(F.lit("NULL")))
    label = F.date_format("bucket_start", "yyyy-MM-dd HH:mm")
    json_pair = F.concat(F.lit("["), _json_scalar(label), F.lit(","),
                         F.coalesce(F.nullif(_json_scalar(F.bround(v, 2)), F.lit("")), F.lit("null")), F.lit("]"))
    return history.select("meter_id", "bucket_start", tsv.alias("tsv_line"), json_pair.alias("json_pair"))


def report_export(lines: DataFrame, path: str) -> None:
    """Write the TSV and JSON reports, one folder per meter."""
    lines = clustered(lines, "meter_id", "bucket_start")
    lines.select("meter_id", F.col("tsv_line").alias("value")) \
        .write.mode("errorifexists").partitionBy("meter_id").text(path + "/tsv")
    lines.select("meter_id", F.col("json_pair").alias("value")) \
        .write.mode("errorifexists").partitionBy("meter_id").text(path + "/json")
