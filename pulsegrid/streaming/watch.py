"""Warnings about meters that are silent now.

The clock is the newest reading of any meter.  Spark keeps each meter's own
newest reading in the query's checkpoint and hands all of them, one row per
meter, to every micro-batch, so a meter is found silent without a reading of
its own.  Each micro-batch writes which warnings it raised, which still stand
and which it withdrew; the last one written is the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.operators.pulses import SILENCE_SECONDS
from pulsegrid.streaming.sinks import start_changelog

#: One row per meter with a warning, and one without a meter whose ``silent_from`` is the clock.
CHANGE_SCHEMA = "meter_id string, state string, silent_from timestamp, batch_id long"


def _last_written(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The rows of the newest micro-batch, or of the newest one before ``before``."""
    log = spark.read.schema(CHANGE_SCHEMA).option("basePath", path).parquet(path)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(newest))


def silence_changes(newest: DataFrame, standing: DataFrame, threshold_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Warnings after a micro-batch, from each meter's ``newest`` reading and the warnings ``standing`` so far.

    A meter is silent while the clock is more than the threshold past its newest
    reading.  A warning is raised anew if the meter has reported, but long ago.
    """
    clock = F.lit(newest.agg(F.unix_micros(F.max("ts"))).first()[0])
    silent = (newest.filter(clock - F.unix_micros("ts") > int(threshold_seconds * 1_000_000))
              .select("meter_id", F.col("ts").alias("since")))
    now = F.col("since").isNotNull()
    same = F.col("since") == F.col("silent_from")
    warned = standing.select("meter_id", "silent_from").join(silent, "meter_id", "full").select(
        "meter_id", F.when(~now, "withdrawn").when(F.coalesce(same, F.lit(False)), "standing").otherwise("raised").alias("state"),
        F.coalesce("since", "silent_from").alias("silent_from"))
    time = newest.sparkSession.range(1).select(F.lit(None).cast("string").alias("meter_id"), F.lit("clock").alias("state"),
                                               F.timestamp_micros(clock).alias("silent_from"))
    return warned.unionByName(time)


def start_silence_watch(readings: DataFrame, path: str, checkpoint: str, threshold_seconds: float = SILENCE_SECONDS,
                        available_now: bool = True) -> StreamingQuery:
    """Watch a stream of readings and write its warnings to ``path``."""

    def changes(newest: DataFrame, batch_id: int) -> DataFrame:
        spark = newest.sparkSession
        standing = (_last_written(spark, path, batch_id).filter(F.col("state").isin("raised", "standing")) if batch_id
                    else spark.createDataFrame([], CHANGE_SCHEMA))
        return silence_changes(newest, standing, threshold_seconds)

    newest = readings.groupBy("meter_id").agg(F.max("ts").alias("ts"))
    return start_changelog(newest, path, checkpoint, "complete", available_now, changes)


def latest_changes(spark: SparkSession, path: str) -> DataFrame:
    """``meter_id, state, silent_from`` of the warnings that the last micro-batch raised, left standing or withdrew."""
    return _last_written(spark, path).filter("meter_id IS NOT NULL").select("meter_id", "state", "silent_from")


def silent_meters(spark: SparkSession, path: str) -> DataFrame:
    """Meters silent now: ``meter_id, silent_from, silent_seconds``, up to the clock."""
    last = _last_written(spark, path)
    clock = last.filter("state = 'clock'").select(F.unix_micros("silent_from")).first()[0]
    return last.filter(F.col("state").isin("raised", "standing")).select(
        "meter_id", "silent_from", ((F.lit(clock) - F.unix_micros("silent_from")) / F.lit(1e6)).alias("silent_seconds"))
