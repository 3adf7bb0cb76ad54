"""Power, energy and cost from meter readings.

Every function takes the pulse log (``meter_id, ts, pulse_count, time_span``
with spans in nanoseconds) or a result derived from it, and returns a
DataFrame.  Buckets are computed in UTC unless ``tz`` names another zone, in
which case bucket labels are local wall-clock times.  A reading belongs
wholly to the bucket of its closing time; empty buckets give no row.

Three measures of use are kept apart on purpose, because they differ on
partial hours and uneven spans: the duration-weighted mean power of
:func:`history`, the metered energy of :func:`bucket_energy`, and the
unweighted mean of stored energy rates (see :mod:`pulsegrid.operators.series`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions import units as U

GRAINS = ("1min", "10min", "hourly", "daily")

#: Gauge bands of current power: lower bounds in watts, inclusive.
DEFAULT_BANDS = (("green", None), ("amber", 3000.0), ("red", 5000.0))

#: How a history bucket opens into finer buckets: finer grain, how far back
#: from the bucket start the finer view starts, and how long it runs.
DRILL_RULES = {
    "daily": ("hourly", dt.timedelta(hours=72), dt.timedelta(days=7)),
    "hourly": ("10min", dt.timedelta(hours=12), dt.timedelta(hours=24)),
    "10min": ("1min", dt.timedelta(minutes=90), dt.timedelta(hours=3)),
    "1min": ("1min", dt.timedelta(minutes=90), dt.timedelta(hours=3)),
}


def _local(ts: Column, tz: str) -> Column:
    return ts if tz.upper() == "UTC" else F.from_utc_timestamp(ts, tz)


def _ts_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def readings(pulse_log: DataFrame, pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Per-reading seconds, watts and energy rate (``ws``)."""
    return pulse_log.select(
        "*",
        U.span_seconds(F.col("time_span")).alias("span_s"),
        U.reading_watts(F.col("pulse_count"), F.col("time_span"), pulses_per_kwh).alias("watts"),
        U.energy_rate_ws(F.col("pulse_count"), F.col("time_span"), pulses_per_kwh).alias("ws"))


def time_range(df: DataFrame, span_minutes: int, start=None, as_of=None,
               ts_col: str = "ts") -> DataFrame:
    """Rows with ``lo <= ts < lo + span``.

    ``start`` loses its seconds (a bare date means midnight).  Without a
    start the range is the trailing span ending at ``as_of``.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(span_minutes)))
    if start is not None:
        lo = F.date_trunc("minute", _ts_lit(start))
        hi = lo + span
    elif as_of is not None:
        hi = _ts_lit(as_of)
        lo = hi - span
    else:
        raise ValueError("time_range needs a start or an as_of time")
    return df.filter((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def power_detail(pulse_log: DataFrame, since=None,
                 pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Per reading strictly after ``since``: seconds per pulse, watts, Wh."""
    rows = pulse_log if since is None else pulse_log.filter(F.col("ts") > _ts_lit(since))
    s = U.span_seconds(F.col("time_span"))
    sec_per_pulse = F.when(F.col("pulse_count") != 0, s / F.col("pulse_count"))
    watts = F.try_divide(F.lit(U.joules_per_pulse(pulses_per_kwh)), sec_per_pulse)
    return rows.select("meter_id", "ts", "pulse_count", "time_span",
                       sec_per_pulse.alias("sec_per_pulse"), watts.alias("watts"),
                       (s / F.lit(3600.0) * watts).alias("wh"))


def power_events(pulse_log: DataFrame, pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """``power_usage`` events stamped with the reading's closing second.

    ``metrics`` holds ``ws`` (Wh/s, 0 without pulses), ``pc`` and ``ts`` (the
    span), so the pulse count and span can be read back exactly.
    """
    ws = U.energy_rate_ws(F.col("pulse_count"), F.col("time_span"), pulses_per_kwh)
    metrics = F.create_map(F.lit("ws"), ws,
                           F.lit("pc"), F.col("pulse_count").cast("double"),
                           F.lit("ts"), F.col("time_span").cast("double"))
    return pulse_log.select(F.lit("power_usage").alias("table_name"),
                            F.date_trunc("second", F.col("ts")).alias("event_date"),
                            F.col("meter_id").alias("data_type"),
                            metrics.alias("metrics"))


def history(pulse_log: DataFrame, grain: str, tz: str = "UTC", rounded: bool = True,
            pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Duration-weighted mean power per meter and bucket.

    ``watts = 1125 * sum(pulses) / sum(span seconds)``; NULL when the bucket
    has no pulses; rounded half-even to 2 decimals unless ``rounded`` is off.
    ``1min`` buckets are per second label of the reading time.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    agg = (pulse_log
           .groupBy("meter_id", U.bucket_start(_local(F.col("ts"), tz), grain).alias("bucket_start"))
           .agg(F.sum("pulse_count").alias("pulses"), F.sum("time_span").alias("span_ns")))
    watts = U.mean_watts(F.col("pulses"), F.col("span_ns"), pulses_per_kwh)
    if rounded:
        watts = U.round_half_even(watts, 2)
    return agg.select("meter_id", "bucket_start", watts.alias("watts"))


def history_daily(pulse_log: DataFrame, tz: str = "UTC",
                  pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Daily energy per meter: the sum of that day's hourly mean power.

    An hour with any reading counts as a full hour, so ``wh`` is the sum of
    the unrounded hourly means, rounded half-even to 2 decimals at the end.
    """
    hourly = history(pulse_log, "hourly", tz, rounded=False, pulses_per_kwh=pulses_per_kwh)
    return (hourly.groupBy("meter_id", F.to_date("bucket_start").alias("day"))
            .agg(U.round_half_even(F.sum("watts"), 2).alias("wh")))


def daily_energy_cost(pulse_log: DataFrame, price: float = U.PRICE_PER_KWH, tz: str = "UTC",
                      pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """:func:`history_daily` with the cost of each day's energy."""
    daily = history_daily(pulse_log, tz, pulses_per_kwh)
    return daily.select("meter_id", "day", "wh", U.cost(F.col("wh"), price).alias("cost"))


def energy_cost(history_df: DataFrame, column: str = "watts",
                price: float | Column = U.PRICE_PER_KWH) -> DataFrame:
    """Add ``cost = value / 1000 * price`` (unrounded; NULL stays NULL)."""
    return history_df.withColumn("cost", U.cost(F.col(column), price))


def threshold_band(df: DataFrame, column: str = "watts", bands=DEFAULT_BANDS,
                   name: str = "band") -> DataFrame:
    """Classify ``column`` into named bands by inclusive lower bounds."""
    value = F.col(column)
    expr = None
    for label, lower in sorted(bands, key=lambda b: -1e308 if b[1] is None else b[1], reverse=True):
        cond = value.isNotNull() if lower is None else (value >= F.lit(lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def peak_power(pulse_log: DataFrame, pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Highest per-reading watts per meter, truncated, plus one."""
    watts = U.reading_watts(F.col("pulse_count"), F.col("time_span"), pulses_per_kwh)
    return (pulse_log.filter(F.col("pulse_count") != 0)
            .groupBy("meter_id")
            .agg((F.floor(F.max(watts)) + 1).cast("long").alias("peak")))


def coverage_report(pulse_log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per meter and day: readings, pulses, covered seconds minus a full day,
    shortest and longest span in seconds."""
    return (pulse_log
            .groupBy("meter_id", F.to_date(_local(F.col("ts"), tz)).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("pulse_count").alias("pulses"),
                 F.sum(F.col("time_span").cast("decimal(38,0)")).alias("span_ns"),
                 F.min("time_span").alias("min_ns"), F.max("time_span").alias("max_ns"))
            .select("meter_id", "day", "readings", "pulses",
                    (F.col("span_ns").cast("double") / F.lit(U.NS_PER_SECOND)
                     - F.lit(86400.0)).alias("covered_minus_day"),
                    (F.col("min_ns") / F.lit(U.NS_PER_SECOND)).alias("min_span_s"),
                    (F.col("max_ns") / F.lit(U.NS_PER_SECOND)).alias("max_span_s")))


def bucket_energy(pulse_log: DataFrame, grain: str = "hourly", tz: str = "UTC",
                  pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Metered energy: the sum of per-reading Wh per meter and bucket."""
    s = U.span_seconds(F.col("time_span"))
    wh = s / F.lit(3600.0) * U.reading_watts(F.col("pulse_count"), F.col("time_span"),
                                             pulses_per_kwh)
    return (pulse_log
            .groupBy("meter_id", U.bucket_start(_local(F.col("ts"), tz), grain).alias("bucket_start"))
            .agg(F.sum(wh).alias("wh")))


def bucket_detail(pulse_log: DataFrame, since=None, grain: str = "10min", tz: str = "UTC",
                  pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Per bucket after ``since``: summed pulses and span, seconds per pulse,
    mean watts and Wh from those sums."""
    rows = pulse_log if since is None else pulse_log.filter(F.col("ts") > _ts_lit(since))
    agg = (rows
           .groupBy("meter_id", U.bucket_start(_local(F.col("ts"), tz), grain).alias("bucket_start"))
           .agg(F.sum("pulse_count").alias("pulses"), F.sum("time_span").alias("span_ns")))
    span_s = U.span_seconds(F.col("span_ns"))
    sec_per_pulse = F.when(F.col("pulses") != 0, span_s / F.col("pulses"))
    watts = F.try_divide(F.lit(U.joules_per_pulse(pulses_per_kwh)), sec_per_pulse)
    return agg.select("meter_id", "bucket_start", "pulses", span_s.alias("span_s"),
                      sec_per_pulse.alias("sec_per_pulse"), watts.alias("watts"),
                      (span_s / F.lit(3600.0) * watts).alias("wh"))


def _age_text(age: Column) -> Column:
    days = F.floor(age / 86400).cast("long")
    rest = age - days * 86400
    clock = F.format_string("%d:%02d:%02d", F.floor(rest / 3600).cast("long"),
                            F.floor((rest % 3600) / 60).cast("long"), (rest % 60).cast("long"))
    prefix = (F.when(days == 1, F.lit("1 day, "))
              .when(days > 1, F.concat(days.cast("string"), F.lit(" days, ")))
              .otherwise(F.lit("")))
    return F.concat(prefix, clock)


def current_power(pulse_log: DataFrame, as_of, stale_seconds: int = 65,
                  pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Each meter's latest reading at ``as_of``: watts (2 decimals), age in
    whole seconds, age as ``[N day(s), ]H:MM:SS`` and a stale flag.

    The latest reading is found with a ``max_by`` aggregate, which combines
    partially before the shuffle, so a busy meter costs no more than others.
    Ties on ``ts`` go to the larger pulse count, then the smaller span.
    """
    as_of_col = _ts_lit(as_of)
    latest = (pulse_log.filter(F.col("ts") <= as_of_col)
              .groupBy("meter_id")
              .agg(F.max_by(F.struct("ts", "pulse_count", "time_span"),
                            F.struct(F.col("ts"), F.col("pulse_count"),
                                     (-F.col("time_span")).alias("neg_span"))).alias("r")))
    watts = U.round_half_even(
        U.reading_watts(F.col("r.pulse_count"), F.col("r.time_span"), pulses_per_kwh), 2)
    age = F.floor((F.unix_micros(as_of_col) - F.unix_micros(F.col("r.ts"))) / 1_000_000).cast("long")
    return (latest.select("meter_id", F.col("r.ts").alias("ts"), watts.alias("watts"),
                          age.alias("age_seconds"))
            .withColumn("age_text", _age_text(F.col("age_seconds")))
            .withColumn("stale", F.col("age_seconds") > F.lit(stale_seconds)))


def share_of_peak(history_df: DataFrame, column: str = "watts",
                  keys: tuple[str, ...] = ("meter_id",)) -> DataFrame:
    """Each bucket's value as a share of the largest value of its meter.

    The window is partitioned by meter over bucketed history, whose size is
    bounded by the time range (one row per bucket), not by raw readings.
    """
    peak = F.max(F.col(column)).over(Window.partitionBy(*keys))
    return history_df.withColumn(
        "share", F.when(peak != 0, F.col(column) / peak))


def drill_down(pulse_log: DataFrame, anchors: DataFrame, tz: str = "UTC",
               pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Finer history around chosen buckets.

    ``anchors`` holds ``meter_id, grain, bucket_start``.  Each anchor opens
    into the finer grain of :data:`DRILL_RULES` over its range.  The range
    join is an equi-join on ``(meter_id, day)``: each anchor is repeated for
    the (few) days its range touches, so readings are never compared with
    every anchor of their meter.
    """
    rules = F.create_map(*[x for g, (fine, back, span) in DRILL_RULES.items()
                           for x in (F.lit(g), F.struct(F.lit(fine).alias("fine"),
                                                        F.lit(int(back.total_seconds())).alias("back"),
                                                        F.lit(int(span.total_seconds())).alias("span")))])
    a = anchors.select("meter_id", "grain", F.col("bucket_start").alias("anchor"),
                       rules[F.col("grain")].alias("rule"))
    a = a.select("meter_id", "grain", "anchor", F.col("rule.fine").alias("fine"),
                 (F.col("anchor") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                       F.col("rule.back"))).alias("lo"),
                 F.col("rule.span").alias("span"))
    a = a.withColumn("hi", F.col("lo") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                            F.col("span")))
    a = a.withColumn("day", F.explode(F.sequence(
        F.to_date(_local(F.col("lo"), tz)),
        F.to_date(_local(F.col("hi"), tz) - F.expr("INTERVAL 1 MICROSECOND")))))
    local_ts = _local(F.col("ts"), tz)
    rows = pulse_log.select("meter_id", "ts", "pulse_count", "time_span",
                            F.to_date(local_ts).alias("day"))
    fine_bucket = (F.when(F.col("fine") == "hourly", F.date_trunc("hour", local_ts))
                   .when(F.col("fine") == "10min", F.window(local_ts, "10 minutes").start)
                   .otherwise(F.date_trunc("second", local_ts)))
    joined = (rows.join(a, on=["meter_id", "day"])
              .withColumn("bucket_start", fine_bucket)
              .filter((F.col("bucket_start") >= _local(F.col("lo"), tz))
                      & (F.col("bucket_start") < _local(F.col("hi"), tz))))
    agg = (joined.groupBy("meter_id", "grain", "anchor", "bucket_start")
           .agg(F.sum("pulse_count").alias("pulses"), F.sum("time_span").alias("span_ns")))
    watts = U.round_half_even(U.mean_watts(F.col("pulses"), F.col("span_ns"), pulses_per_kwh), 2)
    return agg.select("meter_id", "grain", "anchor", "bucket_start", watts.alias("watts"))


def latest_hour_anchors(pulse_log: DataFrame, grain: str = "hourly") -> DataFrame:
    """One anchor per meter: the ``grain`` bucket of its newest reading."""
    return (pulse_log.groupBy("meter_id").agg(F.max("ts").alias("ts"))
            .select("meter_id", F.lit(grain).alias("grain"),
                    U.bucket_start(F.col("ts"), grain).alias("bucket_start")))


def energy_measure_comparison(pulse_log: DataFrame, grain: str = "hourly", tz: str = "UTC",
                              pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """The three usage measures side by side per meter and bucket."""
    wh_pulse = U.wh_per_pulse(pulses_per_kwh)
    pc = F.col("pulse_count")
    rate_w = U.energy_rate_ws(pc, F.col("time_span"), pulses_per_kwh) * F.lit(3600.0)
    agg = (pulse_log
           .groupBy("meter_id", U.bucket_start(_local(F.col("ts"), tz), grain).alias("bucket_start"))
           .agg(F.sum(pc).alias("pulses"), F.sum("time_span").alias("span_ns"),
                F.sum(F.when(pc > 0, F.lit(wh_pulse) * pc)).alias("metered_wh"),
                F.avg(rate_w).alias("unweighted_w")))
    return agg.select("meter_id", "bucket_start",
                      U.mean_watts(F.col("pulses"), F.col("span_ns"), pulses_per_kwh).alias("weighted_w"),
                      "metered_wh", "unweighted_w")


def drill_down_daily(hourly: DataFrame, days_before: int = 3, days_after: int = 3) -> DataFrame:
    """Every day of each meter opened into the hours of the days around it.

    ``hourly`` is an hourly :func:`history`.  Each day with any hour is an
    ``anchor``; hours appear once under each anchor near them.  An hour names its
    possible anchors itself, so days and hours meet in an equality join.
    """
    day = F.date_trunc("day", "bucket_start")
    anchors = hourly.select("meter_id", day.alias("anchor")).distinct()
    offsets = F.explode(F.sequence(F.lit(-days_after), F.lit(days_before)))
    near = (hourly.select("*", offsets.alias("__days"))
            .withColumn("anchor", F.date_add(F.to_date("bucket_start"), F.col("__days")).cast("timestamp")))
    return near.join(anchors, ["meter_id", "anchor"], "left_semi").select("meter_id", "anchor", "bucket_start", "watts")


def peak_demand(pulse_log: DataFrame, bucket_seconds: int = 600,
                pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Each UTC day's bucket with the highest combined power of all meters.

    A reading's pulses are spread evenly over the time it covers, so every bucket
    it crosses gets its share.  A meter's power in a bucket is its mean over the
    time covered there; readings that overlap are averaged.  ``watts`` is the sum
    over meters, rounded half-even to 2 decimals; the earliest bucket wins a tie.
    """
    width = F.lit(bucket_seconds * 1_000_000_000)
    end = F.unix_micros("ts") * 1000
    spans = pulse_log.filter("time_span > 0").select(
        "meter_id", "pulse_count", "time_span", (end - F.col("time_span")).alias("start"), end.alias("end"))
    first = F.col("start") - F.pmod("start", width)
    shares = spans.select("*", F.explode(F.sequence(first, F.col("end") - 1, width)).alias("bucket")).select(
        "meter_id", "bucket", "pulse_count", "time_span",
        (F.least("end", F.col("bucket") + width) - F.greatest("start", "bucket")).alias("covered"))
    power = shares.groupBy("meter_id", "bucket").agg(
        (F.lit(U.joules_per_pulse(pulses_per_kwh)) * F.sum(F.col("pulse_count") * (F.col("covered") / F.col("time_span")))
         / U.span_seconds(F.sum("covered"))).alias("watts"))
    loads = power.groupBy(F.timestamp_micros(F.expr("bucket div 1000")).alias("bucket_start")).agg(
        U.round_half_even(F.sum("watts"), 2).alias("watts"), F.count(F.lit(1)).alias("meters"))
    best = F.max_by(F.struct("bucket_start", "watts", "meters"), F.struct(F.col("watts"), -F.unix_micros("bucket_start")))
    return loads.groupBy(F.to_date("bucket_start").alias("day")).agg(best.alias("best")).select("day", "best.*")


def unusual_usage(hourly: DataFrame, times: int = 5) -> DataFrame:
    """Hours whose power is far from what the meter usually uses at that time of day.

    ``hourly`` is an hourly :func:`history`.  ``usual`` is the median over all days
    of the same meter and hour of day, ``spread`` the median distance from it.  An
    hour is reported when it is more than ``times`` spreads away.  Power is compared
    as whole hundredths of a watt, so a distance of exactly that many is never
    reported.  A group holds one hour per day at most.
    """
    peers = Window.partitionBy("meter_id", F.hour("bucket_start"))
    half = F.lit(0.5)
    hours = (hourly.filter("watts IS NOT NULL")
             .withColumn("__w", F.round(F.col("watts") * 100).cast("long") * 4)
             .withColumn("__usual", F.percentile("__w", half).over(peers))
             .withColumn("__off", F.abs(F.col("__w") - F.col("__usual")))
             .withColumn("__spread", F.percentile("__off", half).over(peers)))
    return hours.filter(F.col("__off") > times * F.col("__spread")).select(
        "meter_id", "bucket_start", "watts", (F.col("__usual") / 400).alias("usual"), (F.col("__spread") / 400).alias("spread"))


def approx_power_percentiles(pulse_log: DataFrame, tz: str = "UTC", accuracy: int = 1000,
                             pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """Approximate median and 95th percentile of per-reading watts per meter
    and day, from mergeable quantile sketches (rank error about n/accuracy)."""
    watts = U.reading_watts(F.col("pulse_count"), F.col("time_span"), pulses_per_kwh)
    return (pulse_log.filter(F.col("pulse_count") != 0)
            .groupBy("meter_id", F.to_date(_local(F.col("ts"), tz)).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(watts, [0.5, 0.95], accuracy).alias("q"))
            .select("meter_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def power_history_report(pulse_log: DataFrame, grain: str, span_minutes: int, start=None,
                         as_of=None, price: float = U.PRICE_PER_KWH, tz: str = "UTC",
                         pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """A history request: range filter, bucketed mean power, share of the
    largest bucket and cost, as one plan."""
    rows = time_range(pulse_log, span_minutes, start=start, as_of=as_of)
    hist = history(rows, grain, tz, rounded=True, pulses_per_kwh=pulses_per_kwh)
    return energy_cost(share_of_peak(hist), "watts", price)
