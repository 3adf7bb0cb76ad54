"""Meter arithmetic and argument checks."""

import pytest

from pulsegrid.functions import units as U
from pulsegrid.operators import power as P
from pulsegrid.operators import pulses as PU


def test_pulse_energy():
    assert U.wh_per_pulse() == 0.3125
    assert U.joules_per_pulse() == 1125.0
    assert U.wh_per_pulse(1000) == 1.0


def test_unknown_grain_is_an_error(spark):
    log = spark.createDataFrame([], "meter_id string, ts timestamp, pulse_count long, time_span long")
    with pytest.raises(ValueError):
        P.history(log, "weekly")
    with pytest.raises(ValueError):
        U.bucket_start(log["ts"], "5min")


def test_unknown_counting_is_an_error(spark):
    edges = spark.createDataFrame([], "meter_id string, edge_ns long, level int")
    with pytest.raises(ValueError):
        PU.pulse_windows(edges, counting="other")


def test_empty_log_gives_no_rows(spark):
    log = spark.createDataFrame([], "meter_id string, ts timestamp, pulse_count long, time_span long")
    assert P.peak_power(log).count() == 0
    assert P.current_power(log, "2024-01-01 00:00:00").count() == 0
