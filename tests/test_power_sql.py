"""Power jobs against their DuckDB statements over the sf0.01 tables."""

import pytest

from pulsegrid.plans import power as jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("history_daily", jobs.history_daily, jobs.HISTORY_DAILY_SQL),
    ("daily_energy_cost", jobs.daily_energy_cost, jobs.DAILY_ENERGY_COST_SQL),
    ("history_hourly", jobs.history_hourly, jobs.HISTORY_HOURLY_SQL),
    ("history_10min", jobs.history_10min, jobs.HISTORY_10MIN_SQL),
    ("history_1min", jobs.history_1min, jobs.HISTORY_1MIN_SQL),
    ("time_range", jobs.time_range, jobs.TIME_RANGE_SQL),
    ("power_detail", jobs.power_detail, jobs.POWER_DETAIL_SQL),
    ("energy_cost", jobs.energy_cost, jobs.ENERGY_COST_SQL),
    ("current_power", jobs.current_power, jobs.CURRENT_POWER_SQL),
    ("threshold_band", jobs.threshold_band, jobs.THRESHOLD_BAND_SQL),
    ("peak_power", jobs.peak_power, jobs.PEAK_POWER_SQL),
    ("coverage_report", jobs.coverage_report, jobs.COVERAGE_REPORT_SQL),
    ("bucket_energy", jobs.bucket_energy, jobs.BUCKET_ENERGY_SQL),
    ("bucket_detail", jobs.bucket_detail, jobs.BUCKET_DETAIL_SQL),
    ("share_of_peak", jobs.share_of_peak, jobs.SHARE_OF_PEAK_SQL),
    ("drill_down", jobs.drill_down, jobs.DRILL_DOWN_SQL),
    ("energy_measure_comparison", jobs.energy_measure_comparison,
     jobs.ENERGY_MEASURE_COMPARISON_SQL),
    ("power_history_report", jobs.power_history_report, jobs.POWER_HISTORY_REPORT_SQL),
    ("drill_down_daily", jobs.drill_down_daily, jobs.DRILL_DOWN_DAILY_SQL),
    ("peak_demand", jobs.peak_demand, jobs.PEAK_DEMAND_SQL),
    ("unusual_usage", jobs.unusual_usage, jobs.UNUSUAL_USAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, job, sql):
    cols, got = spark_rows(job(spark, sf001))
    want = duck_rows(duck, sql, cols)
    assert_same_rows(got, want)
