"""Edge and reading jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import power as P
from pulsegrid.operators import pulses as PU
from pulsegrid.schemas import PULSE_LOG
from pulsegrid.session import work_dir
from pulsegrid.sources import store as ST
from pulsegrid.sources.tables import read_table

AS_OF = "2025-07-05 00:00:00"


def _edges(spark, root):
    return read_table(spark, root, "edges")


def falling_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose level reads low (real falling edges)."""
    return PU.falling_edges(_edges(spark, root))


FALLING_EDGES_SQL = "SELECT * FROM edges WHERE level <> 1"


def debounce(spark: SparkSession, root: str) -> DataFrame:
    """Edges accepted after the 20 ms debounce, per meter."""
    return PU.debounce(_edges(spark, root))


def pulse_windows(spark: SparkSession, root: str) -> DataFrame:
    """Readings closed by falling edges under the 60 s window rule."""
    return PU.pulse_windows(_edges(spark, root))


def pulse_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Pulse number and seconds since the previous pulse, per meter."""
    return PU.pulse_intervals(_edges(spark, root))


PULSE_INTERVALS_SQL = """
SELECT meter_id, edge_ns, row_number() OVER w - 1 AS pulse_no,
       (edge_ns - lag(edge_ns) OVER w) / 1e9 AS gap_s
FROM (SELECT DISTINCT meter_id, edge_ns FROM edges WHERE level = 0)
WINDOW w AS (PARTITION BY meter_id ORDER BY edge_ns)
"""


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pin samples whose level differs from the sample before."""
    return PU.level_changes(_edges(spark, root))


LEVEL_CHANGES_SQL = """
SELECT meter_id, edge_ns, level FROM (
  SELECT *, lag(level) OVER (PARTITION BY meter_id ORDER BY edge_ns, level) AS prev
  FROM (SELECT DISTINCT * FROM edges))
WHERE level <> coalesce(prev, 0)
"""


def silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches longer than 90 s without a reading, up to AS_OF."""
    return PU.silence_alerts(read_table(spark, root, "pulse_log"), AS_OF)


SILENCE_ALERTS_SQL = f"""
SELECT meter_id, ts AS silent_from, nxt AS silent_until,
       (epoch_us(coalesce(nxt, TIMESTAMPTZ '{AS_OF}+00')) - epoch_us(ts)) / 1e6 AS gap_seconds,
       nxt IS NULL AS open
FROM (SELECT meter_id, ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS nxt
      FROM (SELECT DISTINCT meter_id, ts FROM pulse_log))
WHERE (epoch_us(coalesce(nxt, TIMESTAMPTZ '{AS_OF}+00')) - epoch_us(ts)) / 1e6 > 90
"""


def pulse_capture(spark: SparkSession, root: str) -> DataFrame:
    """Readings from raw edges that the pulse log lacks, appended to this
    run's pulse-log segment and, as power_usage events, to its store.

    New readings are checked against the given pulse log (same meter and
    closing second); the segment and store folders hold what this run adds.
    """
    base = work_dir(spark, "pulse-capture")
    existing = read_table(spark, root, "pulse_log")
    new = PU.pulse_capture(_edges(spark, root), existing)
    batch_path = base + "/batch-0"
    new.write.parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    readings = batch.select(*[f.name for f in PULSE_LOG.fields])
    readings.write.mode("append").parquet(base + "/pulse_log")
    ST.write_rows(ST.to_store_rows(P.power_events(readings)), base + "/store")
    return batch.select("meter_id", "ts", "pulse_count", "time_span", "ws")
