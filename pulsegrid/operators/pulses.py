"""From raw meter pin edges to one-minute readings.

A meter's pin gives a falling edge per pulse, plus contact bounce and edges
read while the pin had already risen.  The capture chain is: debounce (ignore
edges within 20 ms of the last accepted one), keep real falling edges
(level 0), and close a reading on the first pulse more than 60 s after the
window opened.  Debounce and windowing are sequential per meter; both run as
:func:`pulsegrid.functions.sequence.threshold_chain`, which splits every meter
into hourly chunks so no meter is processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import units as U
from pulsegrid.functions.sequence import (NANOS_PER_HOUR, chunk_of_long, threshold_chain,
                                          with_neighbour)

DEBOUNCE_NS = 20_000_000
WINDOW_NS = 60_000_000_000
SILENCE_SECONDS = 90


def falling_edges(edges: DataFrame) -> DataFrame:
    """Edges whose level is not 1 (the pin had not yet risen); repeats kept."""
    return edges.filter(F.col("level") != 1)


def debounce(edges: DataFrame, window_ns: int = DEBOUNCE_NS,
             chunk_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Accepted edges: the first edge of a meter, then every edge at least
    ``window_ns`` after the last accepted one.  An ignored edge does not move
    the reference point, which is why this is a chain and not a ``lag``."""
    chain = threshold_chain(edges.select("meter_id", "edge_ns", "level"), ["meter_id"], "edge_ns",
                            window_ns, strict=False, chunk_width=chunk_ns, payload=["level"],
                            keep_lowest="level")
    return chain.select("meter_id", "edge_ns", "level")


def pulses(edges: DataFrame) -> DataFrame:
    """Falling-edge times per meter (repeats are removed by the operators
    that need distinct times)."""
    return edges.filter(F.col("level") == 0).select("meter_id", "edge_ns")


def windows(pulse_times: DataFrame, min_span_ns: int = WINDOW_NS, counting: str = "logger",
            chunk_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Readings closed by pulses: ``close_ns, pulse_count, time_span``.

    A reading closes on the first pulse strictly more than ``min_span_ns``
    after the window opened, and that pulse opens the next window.  The open
    window is never emitted.  ``counting='exact'`` counts the pulse
    intervals of the window; ``'logger'`` counts as the original logger
    did: the first reading of a meter says one more, later ones one less.
    """
    if counting not in ("logger", "exact"):
        raise ValueError("counting must be 'logger' or 'exact'")
    chain = threshold_chain(pulse_times, ["meter_id"], "edge_ns", min_span_ns, strict=True,
                            chunk_width=chunk_ns)
    closes = chain.filter(F.col("prev_t").isNotNull())
    intervals = F.col("rank") - F.col("prev_rank")
    if counting == "exact":
        count = intervals
    else:
        count = F.when(F.col("prev_rank") == 0, intervals + 1).otherwise(intervals - 1)
    return closes.select("meter_id", F.col("edge_ns").alias("close_ns"),
                         count.cast("long").alias("pulse_count"),
                         (F.col("edge_ns") - F.col("prev_t")).alias("time_span"))


def pulse_windows(edges: DataFrame, min_span_s: int = 60, counting: str = "logger") -> DataFrame:
    """Readings from the falling edges of ``edges`` (no debounce)."""
    return windows(pulses(edges), int(min_span_s) * 1_000_000_000, counting)


def pulse_intervals(edges: DataFrame, chunk_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Zero-based pulse number and seconds since the previous pulse.

    A threshold chain with no gap visits every distinct pulse and carries
    its position and predecessor across chunk borders.
    """
    chain = threshold_chain(pulses(edges), ["meter_id"], "edge_ns", 0, strict=True,
                            chunk_width=chunk_ns)
    return chain.select("meter_id", "edge_ns", F.col("rank").alias("pulse_no"),
                        ((F.col("edge_ns") - F.col("prev_t")) / F.lit(1e9)).alias("gap_s"))


def level_changes(edges: DataFrame, initial: int = 0, chunk_ns: int = NANOS_PER_HOUR) -> DataFrame:
    """Samples whose level differs from the sample before (the first is
    compared with ``initial``); exact repeats count once."""
    rows = edges.withColumn("__chunk", chunk_of_long(F.col("edge_ns"), chunk_ns))
    linked = with_neighbour(rows, ["meter_id"], ["edge_ns", "level"], "__chunk", ["level"],
                            distinct=True)
    return (linked.filter(F.col("level") != F.coalesce(F.col("prev_level"), F.lit(initial)))
            .select("meter_id", "edge_ns", "level"))


def silence_alerts(pulse_log: DataFrame, as_of, threshold_s: int = SILENCE_SECONDS,
                   chunk_us: int = 86_400_000_000) -> DataFrame:
    """Stretches longer than ``threshold_s`` in which a meter closed no
    reading; the last stretch runs to ``as_of`` and is marked open.

    Closed stretches pair each distinct reading time with the one before
    (a gap-free threshold chain); the open stretch starts at each meter's
    latest reading, found with a plain aggregate.
    """
    as_of_c = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
    times = pulse_log.select("meter_id", F.unix_micros("ts").alias("t"))
    chain = threshold_chain(times, ["meter_id"], "t", 0, strict=True, chunk_width=chunk_us)
    closed = chain.filter(F.col("prev_t").isNotNull()).select(
        "meter_id", F.timestamp_micros("prev_t").alias("silent_from"),
        F.timestamp_micros("t").alias("silent_until"),
        ((F.col("t") - F.col("prev_t")) / F.lit(1e6)).alias("gap_seconds"),
        F.lit(False).alias("open"))
    last = pulse_log.groupBy("meter_id").agg(F.max("ts").alias("silent_from"))
    open_ = last.select("meter_id", "silent_from", F.lit(None).cast("timestamp").alias("silent_until"),
                        ((F.unix_micros(as_of_c) - F.unix_micros("silent_from")) / F.lit(1e6))
                        .alias("gap_seconds"), F.lit(True).alias("open"))
    return closed.unionByName(open_).filter(F.col("gap_seconds") > F.lit(float(threshold_s)))


def readings_from_windows(win: DataFrame, pulses_per_kwh: int = U.PULSES_PER_KWH,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Pulse-log rows from closed windows: the closing second as a UTC
    timestamp, counts, spans and the energy rate ``ws``.  ``keep`` names
    columns of the windows to return as well."""
    ts = F.timestamp_seconds(F.floor(F.col("close_ns") / F.lit(1_000_000_000)))
    return win.select("meter_id", ts.alias("ts"), "pulse_count", "time_span",
                      U.energy_rate_ws(F.col("pulse_count"), F.col("time_span"),
                                       pulses_per_kwh).alias("ws"), *keep)


def capture_readings(edges: DataFrame, debounce_ns: int = DEBOUNCE_NS,
                     min_span_ns: int = WINDOW_NS, counting: str = "logger",
                     pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Debounce, keep falling edges, window: readings from raw edges."""
    accepted = debounce(edges, debounce_ns)
    return readings_from_windows(windows(pulses(accepted), min_span_ns, counting), pulses_per_kwh)


def pulse_capture(edges: DataFrame, pulse_log: DataFrame, **kwargs) -> DataFrame:
    """Readings from raw edges that are not yet in the pulse log
    (same meter and closing second)."""
    new = capture_readings(edges, **kwargs)
    return new.join(pulse_log, on=["meter_id", "ts"], how="left_anti")
