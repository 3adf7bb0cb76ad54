"""Ingest, store and dashboard jobs over a data folder.

Jobs that write (quarantine, store appends, rewrites) put their output in a
new folder under the session's checkpoint root (see
:func:`pulsegrid.session.work_dir`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import ingest as I
from pulsegrid.operators import logs as L
from pulsegrid.operators import power as P
from pulsegrid.operators import rollup as R
from pulsegrid.operators import series as S
from pulsegrid.operators.ranks import exact_percentiles
from pulsegrid.schemas import TABLES
from pulsegrid.session import work_dir
from pulsegrid.sources import store as ST
from pulsegrid.sources.tables import read_table

AS_OF = "2025-07-05 00:00:00"
SCAN_TABLE, SCAN_LO, SCAN_HI = "environment", "2025-02-01 00:00:00", "2025-03-01 00:00:00"
SERIES_TABLE, SERIES_KEYS = "environment", ("t", "rh", "hpa")
SERIES_LO, SERIES_HI = "2025-01-06 00:00:00", "2025-07-05 00:00:00"
PREVIEW_TABLE, PREVIEW_KEY, PREVIEW_ROWS = "environment", "t", 100


def _json_number_sql(key: str) -> str:
    """DuckDB: the numeric top-level ``key`` of the checked JSON column ``j``."""
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) END")


# DuckDB: telemetry with ``j`` holding ``data`` when it is a JSON object.
_TELEMETRY_JSON = """(SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                      THEN data END AS j FROM telemetry)"""


def _messages(spark, root):
    return read_table(spark, root, "messages")


def _telemetry(spark, root):
    return read_table(spark, root, "telemetry")


# -- envelopes ---------------------------------------------------------------

def envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per envelope item with its raw text fields."""
    return I.envelope_decode(_messages(spark, root))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Resolved event time of each envelope item."""
    return I.event_time(_messages(spark, root))


def payload_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Numeric payload values of each item, rounded to 4 decimals."""
    return I.payload_normalise(_messages(spark, root), digits=4)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Rejects with reasons, also written to a quarantine folder by reason."""
    rejects = I.validate_events(_messages(spark, root))
    quarantine = work_dir(spark, "quarantine") + "/rejects"
    rejects.write.partitionBy("reason").parquet(quarantine)
    written = spark.read.schema("message_id bigint, received_at timestamp, table_name string, "
                                "item_pos int, reason string").parquet(quarantine)
    return written.select("message_id", "table_name", "item_pos", "reason")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected bodies and items per receipt day and reason."""
    return I.quarantine_summary(I.validate_events(_messages(spark, root)))


def envelope_encode(spark: SparkSession, root: str) -> DataFrame:
    """Stored telemetry packed into envelopes per table, series and day."""
    return S.envelope_encode(_telemetry(spark, root))


# -- store -------------------------------------------------------------------

def telemetry_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode, validate and de-duplicate messages against the stored
    telemetry, append the new rows to this run's store, quarantine the
    rejects; returns the appended rows."""
    store = work_dir(spark, "batch-ingest") + "/store"
    return ST.ingest_batch(spark, _messages(spark, root), store, store + "-batch-0",
                           store + "-quarantine", existing=_telemetry(spark, root))


def whole_second_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all messages into a new store of whole seconds and four decimals; returns the store.

    Rejects go to the quarantine, valid items whose key is taken to a folder of their own.
    """
    base = work_dir(spark, "whole-second-ingest")
    ST.ingest_batch(spark, _messages(spark, root), base + "/store", base + "/batch-0", base + "/quarantine",
                    stage=I.whole_second_items)
    staged = spark.read.parquet(base + "/batch-0/items")
    I.later_arrivals(I.candidates_of(staged)).write.parquet(base + "/set-aside")
    return ST.read_store(spark, base + "/store").select("table_name", "event_date", "data_type", "metrics", "event_day")


def routed_write(spark: SparkSession, root: str) -> DataFrame:
    """Write telemetry into a partitioned store; rows per table and day."""
    path = work_dir(spark, "routed-write") + "/store"
    ST.routed_write(_telemetry(spark, root), path)
    return (ST.read_store(spark, path).groupBy(*ST.PARTITIONS)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """One stored table over a time range, pruned by day."""
    return ST.scan_telemetry_table(_telemetry(spark, root), SCAN_TABLE, SCAN_LO, SCAN_HI)


TABLE_SCAN_SQL = f"""
SELECT * FROM telemetry WHERE table_name = '{SCAN_TABLE}'
  AND event_date >= TIMESTAMPTZ '{SCAN_LO}+00' AND event_date < TIMESTAMPTZ '{SCAN_HI}+00'
"""


def keyed_append(spark: SparkSession, root: str) -> DataFrame:
    """Append power events built from the pulse log; first write wins."""
    store = work_dir(spark, "keyed-append") + "/store"
    events = P.power_events(read_table(spark, root, "pulse_log"))
    order = F.struct((-F.col("metrics")["pc"]).alias("pc"), F.col("metrics")["ts"].alias("ts"))
    appended = ST.keyed_append(spark, events.withColumn("__o", order), _telemetry(spark, root),
                               store, store + "-batch-0", F.col("__o"))
    return appended.select("table_name", "event_date", "data_type", "metrics")


def climate_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Climate samples as environment rows appended to the store."""
    store = work_dir(spark, "climate-ingest") + "/store"
    samples = read_table(spark, root, "climate_samples").filter("temperature IS NOT NULL AND humidity IS NOT NULL")
    rows = samples.select(
        F.lit("environment").alias("table_name"), F.col("sampled_at").alias("event_date"),
        F.col("sensor_id").alias("data_type"),
        F.create_map(F.lit("t"), F.col("temperature"), F.lit("rh"), F.col("humidity")).alias("metrics"),
        F.struct((-F.col("temperature")).alias("t"), (-F.col("humidity")).alias("rh")).alias("__o"))
    appended = ST.keyed_append(spark, rows, _telemetry(spark, root), store,
                               store + "-batch-0", F.col("__o"))
    return appended.select("table_name", "event_date", "data_type", "metrics", "event_day")


def retention(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows kept by the retention policy at AS_OF."""
    return ST.retention(_telemetry(spark, root), read_table(spark, root, "retention_policy"), AS_OF)


RETENTION_SQL = f"""
SELECT t.* FROM telemetry t LEFT JOIN retention_policy p ON t.table_name = p.table_name
WHERE p.keep_days IS NULL
   OR t.event_date >= TIMESTAMPTZ '{AS_OF}+00' - to_days(p.keep_days)
"""


def retention_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Expire stored rows by policy, compact the rest in place and report per table."""
    base = work_dir(spark, "retention-sweep")
    store = base + "/store"
    ST.write_rows(ST.to_store_rows(_telemetry(spark, root)), store)
    return ST.retention_sweep(spark, store, read_table(spark, root, "retention_policy"), AS_OF)


def compact(spark: SparkSession, root: str) -> DataFrame:
    """Write telemetry as a store of many small files, then compact it."""
    base = work_dir(spark, "compact")
    store = base + "/store"
    rows = ST.to_store_rows(_telemetry(spark, root))
    ST.write_rows(rows.repartition(8), store)
    return ST.compact(spark, store)


def pulse_log_view(spark: SparkSession, root: str) -> DataFrame:
    """The legacy pulse log read back from stored power_usage events."""
    return S.pulse_log_view(_telemetry(spark, root))


PULSE_LOG_VIEW_SQL = f"""
SELECT data_type AS meter_id, event_date AS ts, CAST(trunc(pc) AS BIGINT) AS pulse_count,
       CAST(trunc(span) AS BIGINT) AS time_span
FROM (SELECT data_type, event_date, {_json_number_sql('pc')} AS pc, {_json_number_sql('ts')} AS span
      FROM {_TELEMETRY_JSON} WHERE table_name = 'power_usage')
WHERE pc IS NOT NULL AND span IS NOT NULL
"""


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late items reached the collector, per table and day of receipt: exact median, 95th percentile and maximum."""
    path = work_dir(spark, "ingest-lag") + "/lags"
    I.item_lags(_messages(spark, root)).withColumn("day", F.to_date("received_at")).drop("received_at").write.parquet(path)
    lags = spark.read.schema("table_name string, lag long, day date").parquet(path)
    ranks = exact_percentiles(lags, ["table_name", "day"], "lag", [50, 95, 100])
    return ranks.select("table_name", "day", F.col("n").alias("items"),
                        *[(F.col(p) / F.lit(1e6)).alias(name) for p, name in (("p50", "p50_s"), ("p95", "p95_s"), ("p100", "max_s"))])


def telemetry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly summaries of all stored series, extended by what an ingest of the messages adds."""
    base = work_dir(spark, "telemetry-rollup")
    telemetry = _telemetry(spark, root)
    R.append_summaries(ST.to_store_rows(telemetry), base + "/hourly")
    added = ST.ingest_batch(spark, _messages(spark, root), base + "/store", base + "/batch-0", base + "/quarantine", existing=telemetry)
    R.append_summaries(added, base + "/hourly")
    return R.read_summaries(spark, base + "/hourly")


def envelope_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Whether every stored row comes back from the envelopes it is packed into."""
    path = work_dir(spark, "envelope-roundtrip") + "/bodies"
    S.envelope_encode(_telemetry(spark, root)).select(
        F.lit(0).cast("long").alias("message_id"), F.lit(None).cast("timestamp").alias("received_at"), "body").write.parquet(path)
    return S.roundtrip_report(_telemetry(spark, root), I.envelope_decode(spark.read.schema(TABLES["messages"]).parquet(path)))


# -- dashboard series ----------------------------------------------------------

def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Payload keys of one table as numeric series, in time order."""
    return S.metric_series(_telemetry(spark, root), SERIES_TABLE, SERIES_KEYS, SERIES_LO, SERIES_HI)


METRIC_SERIES_SQL = f"""
SELECT event_date, data_type, {', '.join(_json_number_sql(k) + ' AS ' + k for k in SERIES_KEYS)}
FROM {_TELEMETRY_JSON}
WHERE table_name = '{SERIES_TABLE}'
  AND event_date BETWEEN TIMESTAMPTZ '{SERIES_LO}+00' AND TIMESTAMPTZ '{SERIES_HI}+00'
"""


def hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean energy rate per meter series and hour, in watts."""
    return S.hourly_usage(_telemetry(spark, root))


HOURLY_USAGE_SQL = f"""
SELECT data_type, date_trunc('hour', event_date) AS bucket_start, avg(ws) * 3600 AS usage,
       count(*) AS n
FROM (SELECT data_type, event_date, {_json_number_sql('ws')} AS ws FROM {_TELEMETRY_JSON}
      WHERE table_name = 'power_usage')
WHERE ws IS NOT NULL GROUP BY ALL
"""


def hourly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted hourly usage priced at the dashboard tariff."""
    return S.hourly_cost(S.hourly_usage(_telemetry(spark, root)))


HOURLY_COST_SQL = f"""
SELECT data_type, bucket_start, usage / 1000 * 0.2547 AS cost FROM ({HOURLY_USAGE_SQL})
"""


def pivot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Narrow climate rows folded back to one row per sensor and time."""
    return S.pivot_readings(S.narrow_readings(read_table(spark, root, "climate_samples")))


PIVOT_READINGS_SQL = """
WITH n AS (
  SELECT sensor_id, sampled_at, 't' AS metric, temperature AS value FROM climate_samples
  WHERE temperature IS NOT NULL
  UNION ALL
  SELECT sensor_id, sampled_at, 'rh', humidity FROM climate_samples WHERE humidity IS NOT NULL)
SELECT sensor_id, sampled_at,
       max(CASE WHEN metric = 't' THEN value ELSE -1000 END) AS t,
       max(CASE WHEN metric = 'rh' THEN value ELSE -1000 END) AS rh
FROM n GROUP BY ALL
"""


def latest_metric(spark: SparkSession, root: str) -> DataFrame:
    """Gauge values from each table's newest stored row."""
    return S.latest_metric(_telemetry(spark, root))


LATEST_METRIC_SQL = f"""
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name
                                             ORDER BY event_date DESC, data_type) AS rn
                 FROM {_TELEMETRY_JSON}) WHERE rn = 1),
gauges(g_table, metric, scale) AS (VALUES {', '.join(f"('{t}', '{k}', {sc})" for t, k, sc in S.GAUGES)})
SELECT g.g_table AS table_name, g.metric, n.event_date, n.data_type,
       CASE g.metric {' '.join(f"WHEN '{k}' THEN {_json_number_sql(k)}" for k in sorted({k for _, k, _ in S.GAUGES}))}
       END * g.scale AS value
FROM gauges g LEFT JOIN newest n ON n.table_name = g.g_table
"""


def latest_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored row of every series, with its age at AS_OF."""
    return S.latest_per_series(_telemetry(spark, root), AS_OF)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first rows of a table's first series with one payload key."""
    return S.preview(_telemetry(spark, root), PREVIEW_TABLE, PREVIEW_KEY, PREVIEW_ROWS)


PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_date, data) AS INT) AS rank, event_date, data_type, data,
       {_json_number_sql(PREVIEW_KEY)} AS value
FROM (SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS j
      FROM telemetry
      WHERE table_name = '{PREVIEW_TABLE}'
        AND data_type = (SELECT min(data_type) FROM telemetry WHERE table_name = '{PREVIEW_TABLE}')
      ORDER BY event_date, data LIMIT {PREVIEW_ROWS})
"""


def approx_active_series(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct series and exact rows per table and day."""
    return S.approx_active_series(_telemetry(spark, root))


# -- logs --------------------------------------------------------------------

def log_metric(spark: SparkSession, root: str) -> DataFrame:
    """The numeric cpu field of monitor log lines."""
    return L.log_metric(read_table(spark, root, "log_lines"))


LOG_METRIC_SQL = r"""
WITH l AS (SELECT ts, labels, line FROM log_lines WHERE labels['sys'] = 'monitor'),
p AS (SELECT ts, labels,
             list_filter(regexp_extract_all(line, '(?:^|\s)([^\s="]+=(?:"[^"]*"|\S*))', 1),
                         lambda x: starts_with(x, 'cpu='))[1] AS pair FROM l),
v AS (SELECT ts, labels, substr(pair, 5) AS raw FROM p WHERE pair IS NOT NULL),
u AS (SELECT ts, labels,
             CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                  THEN substr(raw, 2, length(raw) - 2) ELSE raw END AS val FROM v)
SELECT ts,
       '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                                             lambda e: e.key || '="' || e.value || '"'), ', ') || '}'
         AS stream,
       CAST(val AS DOUBLE) AS cpu
FROM u WHERE regexp_matches(val, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
"""

_INTERVAL_END_SQL = "to_timestamp((floor((epoch_us(ts) - 1) / 60000000) + 1) * 60)"

MAX_OVER_TIME_SQL = f"""
SELECT {_INTERVAL_END_SQL} AS interval_end, max(cpu) AS value FROM ({LOG_METRIC_SQL}) GROUP BY 1
"""

FIRST_OVER_TIME_SQL = f"""
WITH s AS (SELECT stream, {_INTERVAL_END_SQL} AS interval_end,
                  arg_min(cpu, struct_pack(ts := ts, neg := -cpu)) AS first
           FROM ({LOG_METRIC_SQL}) GROUP BY ALL)
SELECT interval_end, max(first) AS value FROM s GROUP BY 1
"""


def max_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Highest cpu value per minute across monitor streams."""
    return L.max_over_time(L.log_metric(read_table(spark, root, "log_lines")))


def first_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Largest of the streams' earliest cpu values per minute."""
    return L.first_over_time(L.log_metric(read_table(spark, root, "log_lines")))
