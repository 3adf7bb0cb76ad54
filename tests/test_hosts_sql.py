"""Host jobs against their DuckDB statements over the sf0.01 tables."""

import pytest

from pulsegrid.plans import hosts as jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("counter_rates", jobs.counter_rates, jobs.COUNTER_RATES_SQL),
    ("nic_totals", jobs.nic_totals, jobs.NIC_TOTALS_SQL),
    ("gpu_totals", jobs.gpu_totals, jobs.GPU_TOTALS_SQL),
    ("instance_churn", jobs.instance_churn, jobs.INSTANCE_CHURN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, job, sql):
    cols, got = spark_rows(job(spark, sf001))
    want = duck_rows(duck, sql, cols)
    assert_same_rows(got, want)


def test_event_builders_run(spark, sf001):
    for job in (jobs.session_counts, jobs.host_monitor_events, jobs.host_snapshot_events):
        assert job(spark, sf001).count() > 0
