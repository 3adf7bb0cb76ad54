"""Telemetry and session jobs against their DuckDB statements (sf0.01)."""

import pytest

from pulsegrid.plans import hosts, telemetry
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("table_scan", telemetry.table_scan, telemetry.TABLE_SCAN_SQL),
    ("retention", telemetry.retention, telemetry.RETENTION_SQL),
    ("pivot_readings", telemetry.pivot_readings, telemetry.PIVOT_READINGS_SQL),
    ("hourly_usage", telemetry.hourly_usage, telemetry.HOURLY_USAGE_SQL),
    ("hourly_cost", telemetry.hourly_cost, telemetry.HOURLY_COST_SQL),
    ("metric_series", telemetry.metric_series, telemetry.METRIC_SERIES_SQL),
    ("pulse_log_view", telemetry.pulse_log_view, telemetry.PULSE_LOG_VIEW_SQL),
    ("session_counts", hosts.session_counts, hosts.SESSION_COUNTS_SQL),
    ("latest_metric", telemetry.latest_metric, telemetry.LATEST_METRIC_SQL),
    ("preview", telemetry.preview, telemetry.PREVIEW_SQL),
    ("log_metric", telemetry.log_metric, telemetry.LOG_METRIC_SQL),
    ("max_over_time", telemetry.max_over_time, telemetry.MAX_OVER_TIME_SQL),
    ("first_over_time", telemetry.first_over_time, telemetry.FIRST_OVER_TIME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, job, sql):
    cols, got = spark_rows(job(spark, sf001))
    assert_same_rows(got, duck_rows(duck, sql, cols))
