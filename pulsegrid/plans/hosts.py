"""Host and media-server jobs over a data folder.

``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import hosts as H
from pulsegrid.session import work_dir
from pulsegrid.sources import store as ST
from pulsegrid.sources.tables import read_table


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Network (bits/s) and disk (bytes/s) rates per host sample, resets flagged."""
    return H.counter_rates(read_table(spark, root, "host_counters"))


COUNTER_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_counters),
p AS (
  SELECT *,
    lag(sampled_at) OVER w AS p_at, lag(bytes_recv) OVER w AS p_recv, lag(bytes_sent) OVER w AS p_sent,
    lag(read_bytes) OVER w AS p_read, lag(write_bytes) OVER w AS p_write
  FROM d
  WINDOW w AS (PARTITION BY host ORDER BY sampled_at, bytes_recv, bytes_sent, read_bytes, write_bytes)),
e AS (SELECT *, (epoch_us(sampled_at) - epoch_us(p_at)) / 1e6 AS el FROM p)
SELECT host, sampled_at, cpu_pct AS c, mem_pct AS vm,
  CASE WHEN p_at IS NULL THEN NULL WHEN el = 0 THEN 0.0 ELSE (bytes_recv - p_recv) * 8.0 / el END AS ni,
  CASE WHEN p_at IS NULL THEN NULL WHEN el = 0 THEN 0.0 ELSE (bytes_sent - p_sent) * 8.0 / el END AS no,
  CASE WHEN p_at IS NULL THEN NULL WHEN el = 0 THEN 0.0 ELSE (read_bytes - p_read) * 1.0 / el END AS dr,
  CASE WHEN p_at IS NULL THEN NULL WHEN el = 0 THEN 0.0 ELSE (write_bytes - p_write) * 1.0 / el END AS dw,
  coalesce(bytes_recv < p_recv OR bytes_sent < p_sent OR read_bytes < p_read
           OR write_bytes < p_write, false) AS reset
FROM e
"""


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, active, playing and transcoding session counts per media-server poll."""
    return H.session_counts(read_table(spark, root, "session_polls"))


_LAD = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z?$"

SESSION_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (host, sampled_at) host, sampled_at, sessions FROM session_polls),
c AS (SELECT host, sampled_at,
             list_filter(coalesce(sessions, []), lambda s: NOT coalesce(s.DeviceId = s.ServerId, false)) AS cl
      FROM p),
playing AS (SELECT *, list_filter(cl, lambda s: s.NowPlayingItem IS NOT NULL
                                           AND cardinality(s.NowPlayingItem) > 0
                                           AND coalesce(s.PlayState.IsPaused = false, false)) AS pl
            FROM c)
SELECT host, sampled_at, CAST(len(cl) AS INT) AS t,
  CAST(len(list_filter(cl, lambda s: coalesce(
    epoch_us(sampled_at) - epoch_us(try_strptime(
      regexp_extract(s.LastActivityDate, '{_LAD}', 1) || ' ' ||
      regexp_extract(s.LastActivityDate, '{_LAD}', 2) || '.' ||
      rpad(substr(regexp_extract(s.LastActivityDate, '{_LAD}', 3), 1, 6), 6, '0'),
      '%Y-%m-%d %H:%M:%S.%f')) < 300000000, false))) AS INT) AS a,
  CAST(len(pl) AS INT) AS p,
  CAST(len(list_filter(pl, lambda s: coalesce(s.TranscodingInfo.IsVideoDirect = false, false))) AS INT) AS vt,
  CAST(len(list_filter(pl, lambda s: coalesce(s.TranscodingInfo.IsAudioDirect = false, false))) AS INT) AS at
FROM playing
"""


def nic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes/s in and out per Windows host poll over non-loopback interfaces."""
    return H.nic_totals(read_table(spark, root, "nic_samples"))


NIC_TOTALS_SQL = """
SELECT host, sampled_at,
       coalesce(sum(CASE WHEN lower(nic) NOT LIKE '%loopback%' THEN bytes_in_s END), 0.0) AS bytes_in,
       coalesce(sum(CASE WHEN lower(nic) NOT LIKE '%loopback%' THEN bytes_out_s END), 0.0) AS bytes_out
FROM (SELECT DISTINCT ON (host, sampled_at, nic) * FROM nic_samples)
GROUP BY host, sampled_at
"""


def gpu_totals(spark: SparkSession, root: str) -> DataFrame:
    """GPU utilisation per Windows host poll, summed by tracked engine type."""
    return H.gpu_totals(read_table(spark, root, "gpu_samples"))


_TRACKED_SQL = ("(suffix(lower(instance), 'engtype_3d') OR suffix(lower(instance), 'engtype_videodecode') "
                "OR suffix(lower(instance), 'engtype_videoprocessing'))")

GPU_TOTALS_SQL = f"""
SELECT host, sampled_at,
       'g_' || lower(substr(instance, strpos(instance, 'engtype_') + 8)) AS engine,
       sum(coalesce(utilisation, 0.0)) AS value
FROM (SELECT DISTINCT * FROM gpu_samples)
WHERE {_TRACKED_SQL}
  AND strpos(instance, 'engtype_') > 0 AND coalesce(utilisation, 0.0) > 0
GROUP BY ALL
"""


def instance_churn(spark: SparkSession, root: str) -> DataFrame:
    """Tracked GPU instances added and removed between consecutive host polls."""
    return H.instance_churn(read_table(spark, root, "gpu_samples"),
                            read_table(spark, root, "perf_samples"))


INSTANCE_CHURN_SQL = """
WITH polls AS (
  SELECT host, sampled_at, lag(sampled_at) OVER (PARTITION BY host ORDER BY sampled_at) AS prev_at
  FROM (SELECT host, sampled_at FROM gpu_samples UNION SELECT host, sampled_at FROM perf_samples)),
tr AS (
  SELECT DISTINCT host, sampled_at, instance FROM gpu_samples
  WHERE suffix(lower(instance), 'engtype_3d') OR suffix(lower(instance), 'engtype_videodecode')
     OR suffix(lower(instance), 'engtype_videoprocessing'))
SELECT t.host, t.sampled_at, t.instance, 'added' AS change
FROM tr t JOIN polls p ON t.host = p.host AND t.sampled_at = p.sampled_at
WHERE NOT EXISTS (SELECT 1 FROM tr o WHERE o.host = t.host AND o.sampled_at = p.prev_at
                  AND o.instance = t.instance)
UNION ALL
SELECT p.host, p.sampled_at, o.instance, 'removed' AS change
FROM polls p JOIN tr o ON o.host = p.host AND o.sampled_at = p.prev_at
WHERE NOT EXISTS (SELECT 1 FROM tr t WHERE t.host = p.host AND t.sampled_at = p.sampled_at
                  AND t.instance = o.instance)
"""


def _stored(spark: SparkSession, events: DataFrame, job: str) -> DataFrame:
    """``events`` appended to this run's store and read back from it."""
    store = work_dir(spark, job) + "/store"
    ST.keyed_append(spark, events, None, store, store + "-batch-0", F.to_json("metrics"))
    return ST.read_store(spark, store).select("table_name", "event_date", "data_type", "metrics")


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Who watched what host when, for how long, and in how many polls transcoded."""
    return H.viewing_sessions(read_table(spark, root, "session_polls"))


def transcode_load(spark: SparkSession, root: str) -> DataFrame:
    """Load of media hosts by running video transcodes, over stored and newly ingested events."""
    base = work_dir(spark, "transcode-load")
    telemetry = read_table(spark, root, "telemetry")
    added = ST.ingest_batch(spark, read_table(spark, root, "messages"), base + "/store", base + "/batch-0",
                            base + "/quarantine", existing=telemetry)
    columns = ["event_date", "data_type", "metrics"]
    events = ST.to_store_rows(telemetry.filter("table_name = 'events'")).select(columns)
    return H.transcode_load(events.unionByName(added.filter("table_name = 'events'").select(columns)))


def host_monitor_events(spark: SparkSession, root: str) -> DataFrame:
    """The Linux collector's events rows, as stored: counter rates and session counts."""
    return _stored(spark, H.host_monitor_events(read_table(spark, root, "host_counters"),
                                                read_table(spark, root, "session_polls")), "host-monitor")


def host_snapshot_events(spark: SparkSession, root: str) -> DataFrame:
    """The Windows agent's server_stats rows, as stored: gauges, network and GPU totals per poll."""
    return _stored(spark, H.host_snapshot_events(read_table(spark, root, "perf_samples"),
                                                 read_table(spark, root, "nic_samples"),
                                                 read_table(spark, root, "gpu_samples")), "host-snapshot")
