"""Stream operators over device rows that arrive in any order.

Each gives what its batch counterpart gives on the rows read so far.  A late
row, however late, corrects earlier results: outputs are changes, and the latest
row per key counts (see :func:`pulsegrid.streaming.sinks.read_changelog`).
State is kept per device in the query's checkpoint, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import units as U
from pulsegrid.functions.sequence import MICROS_PER_DAY, NANOS_PER_HOUR
from pulsegrid.operators.hosts import COUNTER_SCALES, rates_since_previous
from pulsegrid.operators.pulses import DEBOUNCE_NS, SILENCE_SECONDS, WINDOW_NS, readings_from_windows
from pulsegrid.streaming.series import closed_windows_stream, with_neighbour_stream

# -- counter rates ------------------------------------------------------------

_COUNTERS = ("bytes_recv", "bytes_sent", "read_bytes", "write_bytes")
#: Changelog key: a distinct host sample.
RATE_KEYS = ("host", "sampled_at", "c", "vm", *_COUNTERS)


def counter_rates_stream(samples: DataFrame) -> DataFrame:
    """Counter rates per host sample, equal to :func:`pulsegrid.operators.hosts.counter_rates`.

    A late sample gets its own rates and changes those of the sample after it.
    The raw counters are returned as part of the key, :data:`RATE_KEYS`.
    """
    rows = samples.withColumn("t", F.unix_micros("sampled_at"))
    linked = with_neighbour_stream(rows, "host", ["t", *_COUNTERS, "cpu_pct", "mem_pct"], MICROS_PER_DAY)
    return rates_since_previous(linked.withColumns({
        "sampled_at": F.timestamp_micros("t"), "prev_sampled_at": F.timestamp_micros("prev_t")}), COUNTER_SCALES, True)


def current_rates(changes: DataFrame) -> DataFrame:
    """The columns of the batch operator from the latest row per sample."""
    return changes.drop(*_COUNTERS)


# -- pulse capture --------------------------------------------------------------

#: Changelog key: the pulse that closes a reading.
READING_KEYS = ("meter_id", "close_ns")


def pulse_capture_stream(edges: DataFrame, debounce_ns: int = DEBOUNCE_NS, min_span_ns: int = WINDOW_NS,
                         pulses_per_kwh: int = U.PULSES_PER_KWH, chunk_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Readings from raw edges, equal to :func:`pulsegrid.operators.pulses.capture_readings`.

    A reading is given as soon as its closing pulse is read.  Late edges may
    move windows; readings that no longer hold come again with ``removed`` true.
    """
    windows = closed_windows_stream(edges, debounce_ns, min_span_ns, chunk_ns)
    return readings_from_windows(windows, pulses_per_kwh, keep=("close_ns", "removed"))


def current_readings(changes: DataFrame) -> DataFrame:
    """The readings that hold, from the latest row per closing pulse."""
    return changes.filter(~F.col("removed")).drop("close_ns", "removed")


# -- silences ---------------------------------------------------------------------

#: Changelog key: the reading that ends a gap.
GAP_KEYS = ("meter_id", "silent_until")


def silence_alerts_stream(readings: DataFrame) -> DataFrame:
    """The gap before each reading of a meter, given again when a late reading shortens it."""
    times = readings.select("meter_id", F.unix_micros("ts").alias("t"))
    return with_neighbour_stream(times, "meter_id", ["t"], MICROS_PER_DAY).select(
        "meter_id", F.timestamp_micros("prev_t").alias("silent_from"), F.timestamp_micros("t").alias("silent_until"),
        ((F.col("t") - F.col("prev_t")) / F.lit(1e6)).alias("gap_seconds"))


def closed_silences(changes: DataFrame, threshold_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """Gaps longer than the threshold, from the latest row per reading; equal to the rows of
    :func:`pulsegrid.operators.pulses.silence_alerts` that are not open."""
    return changes.filter(F.col("gap_seconds") > float(threshold_seconds))


# -- live history -------------------------------------------------------------

#: Changelog key: a bucket's slot is its start; the current reading has no slot.
LIVE_KEYS = ("meter_id", "kind", "slot")


def live_history_stream(readings: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Updated 10-minute bucket sums and current reading per meter, in update mode.

    No reading is ever too late: the state is one row per meter and bucket, and
    one with the meter's current reading (newest time; ties: more pulses, then
    shorter span).  Each micro-batch emits the rows it changed, with their full
    values, so the latest row per :data:`LIVE_KEYS` is the live view.  ``kind``
    is ``bucket`` or ``current`` (whose ``bucket_start`` is the reading's time).
    """
    start = F.window("ts", f"{int(bucket_seconds)} seconds")["start"]
    newest = F.max(F.struct("ts", "pulse_count", (-F.col("time_span")).alias("short")))
    is_bucket = F.col("kind") == "bucket"
    return (readings.select("meter_id", "ts", "pulse_count", "time_span", start.alias("start"))
            .withColumn("kind", F.explode(F.array(F.lit("bucket"), F.lit("current"))))
            .groupBy("meter_id", "kind", F.when(is_bucket, F.col("start")).alias("slot"))
            .agg(F.sum("pulse_count").alias("pulses"), F.sum("time_span").alias("span_ns"), newest.alias("r"))
            .select("meter_id", "kind", "slot", F.coalesce("slot", "r.ts").alias("bucket_start"),
                    F.when(is_bucket, F.col("pulses")).otherwise(F.col("r.pulse_count")).alias("pulses"),
                    F.when(is_bucket, F.col("span_ns")).otherwise(-F.col("r.short")).alias("span_ns")))
