"""Host and media-server operators.

Linux agents report cumulative counters that become rates; Windows agents
report gauges plus per-interface network and per-engine GPU values that are
totalled per poll; media servers report session lists that become five
counts.  Per-host ordered work uses the chunked helpers of
:mod:`pulsegrid.functions.sequence`, so a host reported by many collectors
does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.sequence import chunk_of_timestamp, with_neighbour, with_running_max
from pulsegrid.functions.timeparse import parse_fractional_iso

#: Counter columns and their scale: network counters become bits per second,
#: disk counters bytes per second.
COUNTER_SCALES = (("ni", "bytes_recv", 8.0), ("no", "bytes_sent", 8.0),
                  ("dr", "read_bytes", 1.0), ("dw", "write_bytes", 1.0))

#: GPU engine types that are tracked, by instance-name suffix (any case).
TRACKED_ENGINES = ("engtype_3d", "engtype_videodecode", "engtype_videoprocessing")

ACTIVE_SECONDS = 300
#: Longest time between two polls of one sitting.
SITTING_SECONDS = 300


def _empty_metrics() -> Column:
    return F.expr("cast(map() as map<string,double>)")


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def counter_rates(host_counters: DataFrame, scales=COUNTER_SCALES,
                  keep_counters: bool = False) -> DataFrame:
    """Rates per host sample from cumulative counters.

    Exact repeated rows count once.  Samples are ordered by time, ties by
    the counters.  Each rate is the counter difference times its scale over
    the elapsed seconds; all rates are 0 when no time has passed, and NULL on
    a host's first sample.  Negative rates (counter resets) are kept and
    flagged in ``reset``.  ``keep_counters`` also returns the raw counters.
    """
    counters = [c for _, c, _ in scales]
    order = ["sampled_at", "bytes_recv", "bytes_sent", "read_bytes", "write_bytes"]
    rows = host_counters.withColumn("__chunk", chunk_of_timestamp(F.col("sampled_at")))
    prev = with_neighbour(rows, ["host"], order, "__chunk", ["sampled_at", *counters], distinct=True)
    return rates_since_previous(prev, scales, keep_counters)


def rates_since_previous(samples: DataFrame, scales=COUNTER_SCALES, keep_counters: bool = False) -> DataFrame:
    """Rates from each sample and the ``prev_`` columns of the one before it,
    as :func:`counter_rates` describes them."""
    elapsed = (_micros(F.col("sampled_at")) - _micros(F.col("prev_sampled_at"))) / F.lit(1e6)
    out = [F.col("host"), F.col("sampled_at"), F.col("cpu_pct").alias("c"),
           F.col("mem_pct").alias("vm")]
    diffs = []
    for name, counter, scale in scales:
        diff = F.col(counter) - F.col("prev_" + counter)
        diffs.append(diff < 0)
        rate = F.when(elapsed == 0, F.lit(0.0)).otherwise(
            diff.cast("double") * F.lit(scale) / elapsed)
        out.append(F.when(F.col("prev_sampled_at").isNotNull(), rate).alias(name))
    reset = diffs[0]
    for d in diffs[1:]:
        reset = reset | d
    out.append(F.coalesce(reset, F.lit(False)).alias("reset"))
    if keep_counters:
        out.extend(F.col(counter) for _, counter, _ in scales)
    return samples.select(*out)


def _lad_active(session: Column, polled_at: Column, active_seconds: int) -> Column:
    lad = parse_fractional_iso(session["LastActivityDate"])
    return F.coalesce(_micros(polled_at) - _micros(lad) < F.lit(active_seconds * 1_000_000),
                      F.lit(False))


def _clients(sessions: Column) -> Column:
    """The sessions other than the server's own."""
    return F.filter(sessions, lambda s: ~F.coalesce(s["DeviceId"] == s["ServerId"], F.lit(False)))


def _playing(s: Column) -> Column:
    item = s["NowPlayingItem"]
    return item.isNotNull() & (F.size(item) > 0) & F.coalesce(s["PlayState"]["IsPaused"] == F.lit(False), F.lit(False))


def _transcoding_video(s: Column) -> Column:
    return _playing(s) & F.coalesce(s["TranscodingInfo"]["IsVideoDirect"] == F.lit(False), F.lit(False))


def session_counts(session_polls: DataFrame, active_seconds: int = ACTIVE_SECONDS) -> DataFrame:
    """Five counts per media-server poll.

    ``t`` sessions other than the server's own; ``a`` active within
    ``active_seconds`` (a future time counts); ``p`` playing and not paused;
    ``vt``/``at`` playing with video/audio transcoded.  Computed with array
    functions on each poll row, so no shuffle beyond removing repeated polls.
    """
    polls = session_polls.dropDuplicates(["host", "sampled_at"])
    clients = _clients(F.col("sessions"))

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter(clients, pred)), F.lit(0)).cast("int")

    return polls.select(
        "host", "sampled_at",
        F.coalesce(F.size(clients), F.lit(0)).cast("int").alias("t"),
        count(lambda s: _lad_active(s, F.col("sampled_at"), active_seconds)).alias("a"),
        count(_playing).alias("p"),
        count(_transcoding_video).alias("vt"),
        count(lambda s: _playing(s) & F.coalesce(
            s["TranscodingInfo"]["IsAudioDirect"] == F.lit(False), F.lit(False))).alias("at"),
    )


def viewing_sessions(session_polls: DataFrame, max_gap_seconds: int = SITTING_SECONDS) -> DataFrame:
    """Who watched when: one row per host, device and sitting.

    A sitting is a run of successive polls of a host in all of which the device
    plays something, each at most ``max_gap_seconds`` after the one before.
    ``transcoded_polls`` counts those in which its video is transcoded.  Repeated
    polls count once; sessions without a device id are left out.
    """
    clients = _clients(F.col("sessions"))

    def devices(pred) -> Column:
        found = F.transform(F.filter(clients, pred), lambda s: s["DeviceId"])
        return F.coalesce(F.array_distinct(F.array_compact(found)), F.array().cast("array<string>"))

    polls = session_polls.dropDuplicates(["host", "sampled_at"]).select(
        "host", "sampled_at", chunk_of_timestamp(F.col("sampled_at")).alias("__chunk"),
        devices(_playing).alias("playing"), devices(_transcoding_video).alias("transcoding"))
    polls = with_neighbour(polls, ["host"], ["sampled_at"], "__chunk", ["sampled_at", "playing"])
    near = _micros(F.col("sampled_at")) - _micros(F.col("prev_sampled_at")) <= F.lit(max_gap_seconds * 1_000_000)
    device = F.col("device_id")
    watched = polls.select("*", F.explode("playing").alias("device_id")).select(
        "host", "device_id", "sampled_at", "__chunk", F.array_contains("transcoding", device).alias("transcoded"),
        F.when(~F.coalesce(near & F.array_contains("prev_playing", device), F.lit(False)), F.col("sampled_at")).alias("begins"))
    sittings = with_running_max(watched, ["host", "device_id"], ["sampled_at"], "__chunk", "begins", "started")
    return sittings.groupBy("host", "device_id", "started").agg(
        F.max("sampled_at").alias("ended"), F.count(F.lit(1)).alias("polls"),
        F.count_if("transcoded").alias("transcoded_polls"))


def transcode_load(events: DataFrame) -> DataFrame:
    """Mean processor and network load of a media host per number of video transcodes.

    ``events`` holds ``event_date, data_type, metrics``, with a host's own samples
    under its name and its media polls under the name followed by ``-media``.
    Samples and polls of the same time are paired; those without a partner, without
    a whole number ``vt`` or without ``c`` are left out.
    """
    value = F.col("metrics")
    samples = events.select(F.col("data_type").alias("host"), "event_date", value["c"].alias("c"), value["no"].alias("no"))
    media = events.filter(F.col("data_type").endswith("-media") & (value["vt"] == F.floor(value["vt"]))).select(
        F.regexp_replace("data_type", r"-media\z", "").alias("host"), "event_date", value["vt"].cast("long").alias("vt"))
    return samples.filter("c IS NOT NULL").join(media, ["host", "event_date"]).groupBy("host", "vt").agg(
        F.count(F.lit(1)).alias("polls"), F.avg("c").alias("mean_c"), F.avg("no").alias("mean_no"))


def nic_totals(nic_samples: DataFrame) -> DataFrame:
    """Bytes/s in and out per host poll over non-loopback interfaces (0 when
    only loopbacks report)."""
    real = ~F.lower(F.col("nic")).contains("loopback")
    return (nic_samples.dropDuplicates(["host", "sampled_at", "nic"])
            .groupBy("host", "sampled_at")
            .agg(F.coalesce(F.sum(F.when(real, F.col("bytes_in_s"))), F.lit(0.0)).alias("bytes_in"),
                 F.coalesce(F.sum(F.when(real, F.col("bytes_out_s"))), F.lit(0.0)).alias("bytes_out")))


def tracked_instance(instance: Column) -> Column:
    """True when a GPU instance name ends with a tracked engine type (any case)."""
    lowered = F.lower(instance)
    cond = None
    for suffix in TRACKED_ENGINES:
        c = lowered.endswith(suffix)
        cond = c if cond is None else (cond | c)
    return cond


def gpu_totals(gpu_samples: DataFrame) -> DataFrame:
    """GPU utilisation per host poll summed by engine key ``g_<type>``.

    Only tracked instances whose name holds the lower-case tag ``engtype_``
    and whose utilisation (NULL read as 0) is above 0 count.
    """
    util = F.coalesce(F.col("utilisation"), F.lit(0.0))
    tag = F.instr(F.col("instance"), "engtype_")
    engine = F.concat(F.lit("g_"), F.lower(F.expr("substring(instance, instr(instance, 'engtype_') + 8)")))
    return (gpu_samples.dropDuplicates()
            .filter(tracked_instance(F.col("instance")) & (tag > 0) & (util > 0))
            .groupBy("host", "sampled_at", engine.alias("engine"))
            .agg(F.sum(util).alias("value")))


def instance_churn(gpu_samples: DataFrame, perf_samples: DataFrame) -> DataFrame:
    """Tracked GPU instances added and removed between consecutive polls.

    A host's polls are its distinct times in either table; the set before a
    host's first poll is empty.  Both directions are anti-joins on
    ``(host, poll time, instance)``, which spread evenly over the cluster.
    """
    polls = (gpu_samples.select("host", "sampled_at")
             .unionByName(perf_samples.select("host", "sampled_at"))
             .withColumn("__chunk", chunk_of_timestamp(F.col("sampled_at"))))
    polls = with_neighbour(polls, ["host"], ["sampled_at"], "__chunk", ["sampled_at"], distinct=True)
    links = polls.select("host", "sampled_at", F.col("prev_sampled_at"))
    tracked = (gpu_samples.filter(tracked_instance(F.col("instance")))
               .select("host", "sampled_at", "instance").distinct())
    # Added: in this poll's set but not in the previous poll's set.
    current = tracked.join(links, on=["host", "sampled_at"])
    earlier = tracked.select("host", F.col("sampled_at").alias("prev_sampled_at"), "instance")
    added = (current.join(earlier, on=["host", "prev_sampled_at", "instance"], how="left_anti")
             .select("host", "sampled_at", "instance", F.lit("added").alias("change")))
    # Removed: in the previous poll's set but not in this one.
    carried = (tracked.withColumnRenamed("sampled_at", "prev_sampled_at")
               .join(links.filter(F.col("prev_sampled_at").isNotNull()),
                     on=["host", "prev_sampled_at"]))
    removed = (carried.join(tracked, on=["host", "sampled_at", "instance"], how="left_anti")
               .select("host", "sampled_at", "instance", F.lit("removed").alias("change")))
    return added.unionByName(removed)


def _metric_map(pairs: list[tuple[str, Column]]) -> Column:
    """``map<string,double>`` of the pairs whose value is not NULL."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("double").alias("value"))
                        for k, v in pairs])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def host_monitor_events(host_counters: DataFrame, session_polls: DataFrame) -> DataFrame:
    """The Linux collector's ``events`` rows: counter rates per host sample
    (first samples, without rates, give none) and session counts per poll.

    When two rate rows share a host and time, the first in sample order wins.
    """
    rates = counter_rates(host_counters, keep_counters=True)
    keyed = rates.filter(F.col("ni").isNotNull())
    first = Window.partitionBy("host", "sampled_at").orderBy(
        "bytes_recv", "bytes_sent", "read_bytes", "write_bytes")
    host_rows = (keyed.withColumn("__rn", F.row_number().over(first)).filter("__rn = 1")
                 .select(F.lit("events").alias("table_name"), F.col("sampled_at").alias("event_date"),
                         F.col("host").alias("data_type"),
                         _metric_map([(k, F.col(k)) for k in ("c", "vm", "ni", "no", "dr", "dw")])
                         .alias("metrics")))
    counts = session_counts(session_polls)
    media_rows = counts.select(F.lit("events").alias("table_name"),
                               F.col("sampled_at").alias("event_date"),
                               F.col("host").alias("data_type"),
                               _metric_map([(k, F.col(k)) for k in ("t", "a", "p", "vt", "at")])
                               .alias("metrics"))
    return host_rows.unionByName(media_rows)


def host_snapshot_events(perf_samples: DataFrame, nic_samples: DataFrame,
                         gpu_samples: DataFrame, network_digits: int = 1,
                         network_scale: float = 1.0) -> DataFrame:
    """The Windows agent's ``server_stats`` rows: one snapshot per host poll.

    Gauges ``c pfs dr dw`` are rounded half-even to 1 decimal, ``am`` is kept
    as is, each left out when NULL; ``ni``/``no`` are the poll's network
    totals rounded the same way (absent without interface rows), times
    ``network_scale`` (8 gives bits per second, like the Linux collector);
    GPU keys appear only for engine types with a total.
    """
    perf = perf_samples.dropDuplicates(["host", "sampled_at"])
    nic = nic_totals(nic_samples)
    gpu = (gpu_totals(gpu_samples).groupBy("host", "sampled_at")
           .agg(F.map_from_entries(F.collect_list(F.struct(F.col("engine").alias("key"),
                                                          F.col("value").alias("value"))))
                .alias("gpu")))
    joined = (perf.join(nic, on=["host", "sampled_at"], how="left")
              .join(gpu, on=["host", "sampled_at"], how="left"))
    base = _metric_map([
        ("c", F.bround("c", 1)), ("am", F.col("am")), ("pfs", F.bround("pfs", 1)),
        ("ni", F.bround(F.col("bytes_in") * F.lit(network_scale), network_digits)),
        ("no", F.bround(F.col("bytes_out") * F.lit(network_scale), network_digits)),
        ("dr", F.bround("dr", 1)), ("dw", F.bround("dw", 1))])
    metrics = F.map_concat(base, F.coalesce(F.col("gpu"), _empty_metrics()))
    return joined.select(F.lit("server_stats").alias("table_name"),
                         F.col("sampled_at").alias("event_date"), F.col("host").alias("data_type"),
                         metrics.alias("metrics"))
