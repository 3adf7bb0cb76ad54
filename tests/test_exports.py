"""Exports, imports and JDBC transfers: exact round trips on built rows."""

import datetime as dt

from pulsegrid.operators import power as P
from pulsegrid.session import work_dir
from pulsegrid.sources import files as FI

S = 1_000_000_000
BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def pulse_rows(spark):
    rows = [("m1", BASE + dt.timedelta(seconds=10), 64, 72 * S),
            ("m1", BASE + dt.timedelta(seconds=599), 32, 144 * S),
            ("m1", BASE + dt.timedelta(seconds=599), 32, 144 * S),  # repeated row
            ("m1", BASE + dt.timedelta(hours=1), 0, 90 * S),         # no pulses
            ("m/2 x", BASE + dt.timedelta(hours=2, microseconds=5), 320, 72 * S)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, pulse_count long, time_span long")


def test_csv_round_trip(spark):
    log = pulse_rows(spark)
    path = work_dir(spark, "t-csv") + "/csv"
    FI.csv_export(log, path)
    lines = FI.read_lines(spark, path).collect()
    assert sorted(r.value for r in lines if r.meter_id == "m1")[0] == "2024-01-01 10:00:10,64,72000000000"
    back = FI.csv_import(spark, path)
    assert back.count() == 5
    want = {(r.meter_id, r.ts.replace(microsecond=0), r.ws)
            for r in P.readings(log).collect()}
    got = {(r.meter_id, r.event_date, r.value) for r in back.collect()}
    assert got == want


def test_csv_import_drops_bad_lines(spark):
    path = work_dir(spark, "t-csv-bad") + "/csv/meter_id=m9"
    # Made-up damaged export lines for the test.
    spark.createDataFrame([("2024-01-01 10:00:00,10,60000000000",), ("2024-01-01 10:00:00,10",),
                           ("2024-01-01 10:00:00,10,60,7",), ("yesterday,1,2",),
                           ("2024-01-01 10:00:00,x,60",)], "value string").write.text(path)
    rows = FI.csv_import(spark, path.rsplit("/", 1)[0]).collect()
    assert len(rows) == 1 and rows[0].meter_id == "m9"


def test_archive_and_report(spark):
    log = pulse_rows(spark)
    lines = {r.line for r in FI.archive_lines(log).collect()}
    assert "1704103210000000000\t64\t72000000000" in lines
    hist = P.history(log, "hourly", rounded=False)
    rep = {r.bucket_start: r for r in FI.report_lines(hist).collect()}
    first = rep[BASE]
    assert first.tsv_line == "2024-01-01 10:00:00\t400.000"  # 128 pulses over 360 s
    assert first.json_pair == '["2024-01-01 10:00",400.0]'
    assert rep[BASE + dt.timedelta(hours=1)].tsv_line.endswith("\tNULL")
    assert rep[BASE + dt.timedelta(hours=1)].json_pair == '["2024-01-01 11:00",null]'
