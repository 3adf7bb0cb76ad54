"""Pulse operators: worked examples and a brute-force check on real edges."""

import datetime as dt

import pytest

from pulsegrid.operators import pulses as PU
from pulsegrid.sources.tables import read_table

S = 1_000_000_000
MS = 1_000_000


def edges_df(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, edge_ns long, level int")


def test_windows_logger_and_exact(spark):
    rows = [("m", t * S, 0) for t in range(0, 211, 10)]
    # An odd meter: a level-1 edge and a repeated edge must not change counts.
    rows += [("m", 5 * S, 1), ("m", 10 * S, 0)]
    e = edges_df(spark, rows)
    ref = sorted(PU.pulse_windows(e).select("close_ns", "pulse_count", "time_span").collect())
    assert [tuple(r) for r in ref] == [(70 * S, 8, 70 * S), (140 * S, 6, 70 * S), (210 * S, 6, 70 * S)]
    exact = sorted(PU.pulse_windows(e, counting="exact").select("pulse_count").collect())
    assert [r[0] for r in exact] == [7, 7, 7]


def test_windows_sparse_pulses(spark):
    e = edges_df(spark, [("m", 0, 0), ("m", 100 * S, 0), ("m", 200 * S, 0)])
    got = sorted(tuple(r) for r in PU.pulse_windows(e).select("close_ns", "pulse_count").collect())
    assert got == [(100 * S, 2), (200 * S, 0)]


def test_debounce_keeps_reference_point(spark):
    e = edges_df(spark, [("m", t * MS, 0) for t in (0, 15, 30, 45, 60)] + [("m", 15 * MS, 1)])
    got = sorted(r[0] for r in PU.debounce(e).select("edge_ns").collect())
    assert got == [0, 30 * MS, 60 * MS]


def test_pulse_intervals(spark):
    e = edges_df(spark, [("m", 0, 0), ("m", 2 * S, 0), ("m", 5 * S, 0), ("m", 3 * S, 1)])
    got = sorted(tuple(r) for r in PU.pulse_intervals(e).select("edge_ns", "pulse_no", "gap_s").collect())
    assert got == [(0, 0, None), (2 * S, 1, 2.0), (5 * S, 2, 3.0)]


def test_level_changes(spark):
    levels = [0, 1, 1, 0, 0, 1]
    e = edges_df(spark, [("m", i * S, lv) for i, lv in enumerate(levels)] + [("m", 0, 0)])
    got = sorted(r[0] for r in PU.level_changes(e).select("edge_ns").collect())
    assert got == [1 * S, 3 * S, 5 * S]


def test_silence_alerts(spark):
    base = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [("m", base + dt.timedelta(seconds=s), 1, 60 * S) for s in (0, 90, 181, 181)],
        "meter_id string, ts timestamp, pulse_count long, time_span long")
    got = PU.silence_alerts(log, base + dt.timedelta(seconds=300)).collect()
    got = sorted((r.silent_from, r.gap_seconds, r.open) for r in got)
    assert got == [(base + dt.timedelta(seconds=90), 91.0, False),
                   (base + dt.timedelta(seconds=181), 119.0, True)]


# -- brute force ---------------------------------------------------------------

def brute_debounce(times, gap):
    out, last = [], None
    for t in times:
        if last is None or t - last >= gap:
            out.append(t)
            last = t
    return out


def brute_windows(times, gap):
    out, start, count = [], None, 0
    for p in times:
        if start is None:
            start, count = p, 2
        elif p - start > gap:
            out.append((p, count, p - start))
            start, count = p, 0
        else:
            count += 1
    return out


@pytest.mark.parametrize("chunk_ns", [45 * S, 3_600 * S])
def test_chain_matches_brute_force(spark, sf001, chunk_ns):
    edges = read_table(spark, sf001, "edges")
    pdf = edges.toPandas()
    dedup = pdf.groupby(["meter_id", "edge_ns"], as_index=False)["level"].min()
    want_deb, want_win = set(), set()
    for meter, g in dedup.sort_values("edge_ns").groupby("meter_id"):
        for t in brute_debounce(g["edge_ns"].tolist(), 20 * MS):
            want_deb.add((meter, t))
        pulses = sorted(set(g.loc[g["level"] == 0, "edge_ns"].tolist()))
        for close, count, span in brute_windows(pulses, 60 * S):
            want_win.add((meter, close, count, span))
    got_deb = {tuple(r) for r in PU.debounce(edges, chunk_ns=chunk_ns)
               .select("meter_id", "edge_ns").collect()}
    assert got_deb == want_deb
    got_win = {tuple(r) for r in PU.windows(PU.pulses(edges), chunk_ns=chunk_ns).collect()}
    assert got_win == want_win


def test_capture_matches_brute_force_on_odd_edges(spark):
    import os

    from tests.conftest import DATA_ROOT
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    edges = read_table(spark, os.path.join(DATA_ROOT, "odd"), "edges")
    pdf = edges.toPandas()
    dedup = pdf.groupby(["meter_id", "edge_ns"], as_index=False)["level"].min()
    want = set()
    for meter, g in dedup.sort_values("edge_ns").groupby("meter_id"):
        levels = dict(zip(g["edge_ns"], g["level"]))
        accepted = brute_debounce(g["edge_ns"].tolist(), 20 * MS)
        pulses = [t for t in accepted if levels[t] == 0]
        for close, count, span in brute_windows(pulses, 60 * S):
            want.add((meter, close // S, count, span))
    got = {(r.meter_id, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp()), r.pulse_count, r.time_span)
           for r in PU.capture_readings(edges).collect()}
    assert got == want


def test_capture_hands_python_single_edges(spark):
    """Both chains of the capture give Python bounded batches, not whole meter-hours."""
    from tests.test_chain_properties import python_inputs
    edges = spark.createDataFrame([("m", 1, 0)], "meter_id string, edge_ns long, level int")
    inputs = list(python_inputs(PU.capture_readings(edges)._jdf.queryExecution().optimizedPlan()))
    assert len(inputs) >= 4 and not any("array<" in schema for schema in inputs)
