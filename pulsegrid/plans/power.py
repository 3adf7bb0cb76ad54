"""Power jobs over a data folder holding ``pulse_log.parquet``.

Each job takes ``(spark, root)`` and returns a DataFrame.  The parameters a
job applies (as-of time, range, tariff) are module constants so a caller can
see and change them.  Beside a job, ``*_SQL`` states the same result in
DuckDB SQL over a view named ``pulse_log``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions import units as U
from pulsegrid.operators import power as P
from pulsegrid.sources.tables import read_table

AS_OF = "2025-07-05 00:00:00"
SINCE = "2025-06-01 00:00:00"
RANGE_START = "2025-03-10 14:37:52"
RANGE_MINUTES = 1440
REPORT_START = "2025-03-01 00:00:00"
REPORT_MINUTES = 10080


def _pulse_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pulse_log")


# Shared DuckDB fragment: per-meter hourly sums.
_HOURLY_SUMS = """
  SELECT meter_id, date_trunc('hour', ts) AS bucket_start,
         sum(pulse_count) AS pulses, sum(time_span) AS span_ns
  FROM pulse_log GROUP BY ALL
"""


def history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy per meter: sum of hourly mean power, 2 decimals."""
    return P.history_daily(_pulse_log(spark, root))


HISTORY_DAILY_SQL = f"""
WITH h AS ({_HOURLY_SUMS}),
w AS (SELECT meter_id, bucket_start,
             CASE WHEN pulses <> 0 THEN 1125.0 * pulses / (span_ns / 1e9) END AS watts FROM h)
SELECT meter_id, CAST(bucket_start AS DATE) AS day, round_even(sum(watts), 2) AS wh
FROM w GROUP BY ALL
"""


def daily_energy_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and its cost at the history-page tariff."""
    return P.daily_energy_cost(_pulse_log(spark, root), U.PRICE_PER_KWH)


DAILY_ENERGY_COST_SQL = f"""
SELECT meter_id, day, wh, wh / 1000 * {U.PRICE_PER_KWH} AS cost FROM ({HISTORY_DAILY_SQL})
"""


def _history_sql(bucket: str) -> str:
    return f"""
SELECT meter_id, {bucket} AS bucket_start,
       round_even(CASE WHEN sum(pulse_count) <> 0
                  THEN 1125.0 * sum(pulse_count) / (sum(time_span) / 1e9) END, 2) AS watts
FROM pulse_log GROUP BY ALL
"""


def history_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Duration-weighted mean power per meter and hour (2 decimals)."""
    return P.history(_pulse_log(spark, root), "hourly")


HISTORY_HOURLY_SQL = _history_sql("date_trunc('hour', ts)")


def history_10min(spark: SparkSession, root: str) -> DataFrame:
    """Duration-weighted mean power per meter and 10-minute bucket (2 decimals)."""
    return P.history(_pulse_log(spark, root), "10min")


HISTORY_10MIN_SQL = _history_sql("time_bucket(INTERVAL 10 MINUTE, ts)")


def history_1min(spark: SparkSession, root: str) -> DataFrame:
    """Mean power per meter and second label of reading time (2 decimals)."""
    return P.history(_pulse_log(spark, root), "1min")


HISTORY_1MIN_SQL = _history_sql("date_trunc('second', ts)")


def time_range(spark: SparkSession, root: str) -> DataFrame:
    """Pulse-log rows in the half-open range of RANGE_MINUTES from RANGE_START."""
    return P.time_range(_pulse_log(spark, root), RANGE_MINUTES, start=RANGE_START)


TIME_RANGE_SQL = f"""
SELECT * FROM pulse_log
WHERE ts >= date_trunc('minute', TIMESTAMPTZ '{RANGE_START}+00')
  AND ts < date_trunc('minute', TIMESTAMPTZ '{RANGE_START}+00') + INTERVAL {RANGE_MINUTES} MINUTE
"""


def power_detail(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per pulse, watts and Wh of each reading after SINCE."""
    return P.power_detail(_pulse_log(spark, root), SINCE)


POWER_DETAIL_SQL = f"""
SELECT meter_id, ts, pulse_count, time_span, spp AS sec_per_pulse, 1125.0 / spp AS watts,
       time_span / 1e9 / 3600 * (1125.0 / spp) AS wh
FROM (SELECT *, CASE WHEN pulse_count <> 0 THEN time_span / 1e9 / pulse_count END AS spp
      FROM pulse_log WHERE ts > TIMESTAMPTZ '{SINCE}+00')
"""


def energy_cost(spark: SparkSession, root: str) -> DataFrame:
    """Hourly history priced at the history-page tariff."""
    return P.energy_cost(P.history(_pulse_log(spark, root), "hourly"), "watts", U.PRICE_PER_KWH)


ENERGY_COST_SQL = f"""
SELECT meter_id, bucket_start, watts, watts / 1000 * {U.PRICE_PER_KWH} AS cost
FROM ({HISTORY_HOURLY_SQL})
"""


def current_power(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's latest reading at AS_OF: watts, age and staleness."""
    return P.current_power(_pulse_log(spark, root), AS_OF)


CURRENT_POWER_SQL = f"""
WITH latest AS (
  SELECT meter_id, arg_max(struct_pack(ts, pulse_count, time_span),
                           struct_pack(ts, pulse_count, neg := -time_span)) AS r
  FROM pulse_log WHERE ts <= TIMESTAMPTZ '{AS_OF}+00' GROUP BY meter_id),
aged AS (
  SELECT meter_id, r.ts AS ts,
         round_even(CASE WHEN r.pulse_count <> 0
                    THEN 1125.0 * r.pulse_count / (r.time_span / 1e9) END, 2) AS watts,
         CAST(floor(epoch_us(TIMESTAMPTZ '{AS_OF}+00') - epoch_us(r.ts)) // 1000000 AS BIGINT)
           AS age_seconds
  FROM latest)
SELECT meter_id, ts, watts, age_seconds,
       CASE WHEN age_seconds // 86400 = 1 THEN '1 day, '
            WHEN age_seconds // 86400 > 1 THEN CAST(age_seconds // 86400 AS VARCHAR) || ' days, '
            ELSE '' END
       || printf('%d:%02d:%02d', (age_seconds % 86400) // 3600, (age_seconds % 3600) // 60,
                 age_seconds % 60) AS age_text,
       age_seconds > 65 AS stale
FROM aged
"""


def threshold_band(spark: SparkSession, root: str) -> DataFrame:
    """Current power per meter classified into gauge bands."""
    current = P.current_power(_pulse_log(spark, root), AS_OF)
    return P.threshold_band(current.select("meter_id", "watts"), "watts")


THRESHOLD_BAND_SQL = f"""
SELECT meter_id, watts,
       CASE WHEN watts >= 5000 THEN 'red' WHEN watts >= 3000 THEN 'amber'
            WHEN watts IS NOT NULL THEN 'green' END AS band
FROM ({CURRENT_POWER_SQL})
"""


def peak_power(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's highest per-reading watts, truncated, plus one."""
    return P.peak_power(_pulse_log(spark, root))


PEAK_POWER_SQL = """
SELECT meter_id, CAST(floor(max(1125.0 * pulse_count / (time_span / 1e9))) AS BIGINT) + 1 AS peak
FROM pulse_log WHERE pulse_count <> 0 GROUP BY meter_id
"""


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings, pulses, covered time and span range per meter and day."""
    return P.coverage_report(_pulse_log(spark, root))


COVERAGE_REPORT_SQL = """
SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       CAST(sum(pulse_count) AS BIGINT) AS pulses,
       CAST(sum(time_span) AS DOUBLE) / 1e9 - 86400 AS covered_minus_day,
       min(time_span) / 1e9 AS min_span_s, max(time_span) / 1e9 AS max_span_s
FROM pulse_log GROUP BY ALL
"""


def bucket_energy(spark: SparkSession, root: str) -> DataFrame:
    """Metered energy per meter and hour: the sum of per-reading Wh."""
    return P.bucket_energy(_pulse_log(spark, root), "hourly")


BUCKET_ENERGY_SQL = """
SELECT meter_id, date_trunc('hour', ts) AS bucket_start,
       sum(CASE WHEN pulse_count <> 0
           THEN time_span / 1e9 / 3600 * (1125.0 * pulse_count / (time_span / 1e9)) END) AS wh
FROM pulse_log GROUP BY ALL
"""


def bucket_detail(spark: SparkSession, root: str) -> DataFrame:
    """Pulse and span sums, seconds per pulse, watts and Wh per 10 minutes after SINCE."""
    return P.bucket_detail(_pulse_log(spark, root), SINCE, "10min")


BUCKET_DETAIL_SQL = f"""
WITH b AS (
  SELECT meter_id, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket_start,
         CAST(sum(pulse_count) AS BIGINT) AS pulses, sum(time_span) / 1e9 AS span_s
  FROM pulse_log WHERE ts > TIMESTAMPTZ '{SINCE}+00' GROUP BY ALL)
SELECT meter_id, bucket_start, pulses, span_s,
       CASE WHEN pulses <> 0 THEN span_s / pulses END AS sec_per_pulse,
       1125.0 / (CASE WHEN pulses <> 0 THEN span_s / pulses END) AS watts,
       span_s / 3600 * (1125.0 / (CASE WHEN pulses <> 0 THEN span_s / pulses END)) AS wh
FROM b
"""


def share_of_peak(spark: SparkSession, root: str) -> DataFrame:
    """Hourly power as a share of each meter's largest hour."""
    return P.share_of_peak(P.history(_pulse_log(spark, root), "hourly"))


SHARE_OF_PEAK_SQL = f"""
SELECT meter_id, bucket_start, watts,
       CASE WHEN max(watts) OVER (PARTITION BY meter_id) <> 0
            THEN watts / max(watts) OVER (PARTITION BY meter_id) END AS share
FROM ({HISTORY_HOURLY_SQL})
"""


def drill_down(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's newest hour opened into 10-minute history for 24 hours."""
    log = _pulse_log(spark, root)
    out = P.drill_down(log, P.latest_hour_anchors(log, "hourly"))
    return out.select("meter_id", "anchor", "bucket_start", "watts")


DRILL_DOWN_SQL = f"""
WITH a AS (SELECT meter_id, date_trunc('hour', max(ts)) AS anchor FROM pulse_log GROUP BY 1),
h AS ({HISTORY_10MIN_SQL})
SELECT h.meter_id, a.anchor, h.bucket_start, h.watts
FROM h JOIN a ON h.meter_id = a.meter_id
WHERE h.bucket_start >= a.anchor - INTERVAL 12 HOUR AND h.bucket_start < a.anchor + INTERVAL 12 HOUR
"""


def energy_measure_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean power, metered energy and unweighted mean per meter and hour."""
    return P.energy_measure_comparison(_pulse_log(spark, root))


ENERGY_MEASURE_COMPARISON_SQL = """
SELECT meter_id, date_trunc('hour', ts) AS bucket_start,
       CASE WHEN sum(pulse_count) <> 0
            THEN 1125.0 * sum(pulse_count) / (sum(time_span) / 1e9) END AS weighted_w,
       sum(CASE WHEN pulse_count > 0 THEN 0.3125 * pulse_count END) AS metered_wh,
       avg(0.3125 * pulse_count / (time_span / 1e9) * 3600) AS unweighted_w
FROM pulse_log GROUP BY ALL
"""


def approx_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of reading power per meter and day."""
    return P.approx_power_percentiles(_pulse_log(spark, root))


def power_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute history for one week from the report start, with share of
    the largest bucket and cost."""
    return P.power_history_report(_pulse_log(spark, root), "10min", REPORT_MINUTES,
                                  start=REPORT_START, price=U.PRICE_PER_KWH)


POWER_HISTORY_REPORT_SQL = f"""
WITH h AS (
  SELECT meter_id, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket_start,
         round_even(CASE WHEN sum(pulse_count) <> 0
                    THEN 1125.0 * sum(pulse_count) / (sum(time_span) / 1e9) END, 2) AS watts
  FROM pulse_log
  WHERE ts >= TIMESTAMPTZ '{REPORT_START}+00'
    AND ts < TIMESTAMPTZ '{REPORT_START}+00' + INTERVAL {REPORT_MINUTES} MINUTE
  GROUP BY ALL)
SELECT meter_id, bucket_start, watts,
       CASE WHEN max(watts) OVER (PARTITION BY meter_id) <> 0
            THEN watts / max(watts) OVER (PARTITION BY meter_id) END AS share,
       watts / 1000 * {U.PRICE_PER_KWH} AS cost
FROM h
"""


def power_events(spark: SparkSession, root: str) -> DataFrame:
    """power_usage events (ws, pc, ts) built from pulse-log readings."""
    return P.power_events(_pulse_log(spark, root))


def drill_down_daily(spark: SparkSession, root: str) -> DataFrame:
    """The hourly power of the week around every bar of the daily chart."""
    return P.drill_down_daily(P.history(_pulse_log(spark, root), "hourly"))


DRILL_DOWN_DAILY_SQL = f"""
WITH h AS ({HISTORY_HOURLY_SQL}),
a AS (SELECT DISTINCT meter_id, date_trunc('day', ts) AS anchor FROM pulse_log)
SELECT h.meter_id, a.anchor, h.bucket_start, h.watts
FROM h JOIN a ON h.meter_id = a.meter_id
WHERE h.bucket_start >= a.anchor - INTERVAL 72 HOUR AND h.bucket_start < a.anchor + INTERVAL 96 HOUR
"""


def peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each day's highest combined load of all meters, and when it was."""
    return P.peak_demand(_pulse_log(spark, root))


PEAK_DEMAND_SQL = """
WITH r AS (SELECT meter_id, pulse_count, time_span, epoch_us(ts) * 1000 AS e, epoch_us(ts) * 1000 - time_span AS s
           FROM pulse_log WHERE time_span > 0),
b AS (SELECT *, unnest(range(s // 600000000000, (e - 1) // 600000000000 + 1)) * 600000000000 AS b FROM r),
c AS (SELECT *, least(e, b + 600000000000) - greatest(s, b) AS covered FROM b),
p AS (SELECT meter_id, b, 1125.0 * sum(pulse_count * (covered / time_span)) / (sum(covered) / 1e9) AS w
      FROM c GROUP BY ALL),
l AS (SELECT make_timestamptz(b // 1000) AS bucket_start, round_even(sum(w), 2) AS watts, count(*) AS meters
      FROM p GROUP BY ALL)
SELECT CAST(bucket_start AS DATE) AS day, bucket_start, watts, meters FROM l
QUALIFY row_number() OVER (PARTITION BY CAST(bucket_start AS DATE) ORDER BY watts DESC, bucket_start) = 1
"""


def unusual_usage(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a meter used far more or less power than usual at that time of day."""
    return P.unusual_usage(P.history(_pulse_log(spark, root), "hourly"))


UNUSUAL_USAGE_SQL = f"""
WITH h AS (SELECT meter_id, bucket_start, watts, CAST(round(watts * 100) AS BIGINT) * 4 AS w
           FROM ({HISTORY_HOURLY_SQL}) WHERE watts IS NOT NULL),
u AS (SELECT *, median(w) OVER (PARTITION BY meter_id, hour(bucket_start)) AS usual FROM h),
d AS (SELECT *, median(abs(w - usual)) OVER (PARTITION BY meter_id, hour(bucket_start)) AS spread FROM u)
SELECT meter_id, bucket_start, watts, usual / 400 AS usual, spread / 400 AS spread
FROM d WHERE abs(w - usual) > 5 * spread
"""
