"""Peak demand, unusual hours, sittings, transcode load and whole-second ingest.

Messages, polls and readings are made up for the tests.
"""

import datetime as dt
import json
from collections import defaultdict

from pulsegrid.operators import hosts as H
from pulsegrid.operators import ingest as I
from pulsegrid.operators import power as P
from pulsegrid.schemas import TABLES
from pulsegrid.sources import store as ST
from pulsegrid.sources.tables import read_table

SEC = 1_000_000_000
BASE = dt.datetime(2024, 1, 10)
READINGS = "meter_id string, ts timestamp, pulse_count long, time_span long"


def at(**parts):
    return BASE + dt.timedelta(**parts)


def naive(time):
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def test_a_reading_is_spread_over_the_buckets_it_crosses(spark):
    rows = [("a", at(minutes=5), 60, 600 * SEC),  # half of it the day before
            ("b", at(minutes=4), 10, 60 * SEC), ("b", at(minutes=4), 10, 60 * SEC), ("b", at(minutes=8), 0, 0),
            ("a", at(minutes=30), 0, 60 * SEC)]
    got = {r.day: r for r in P.peak_demand(spark.createDataFrame(rows, READINGS)).collect()}
    assert {d.day: (r.watts, r.meters) for d, r in got.items()} == {9: (112.5, 1), 10: (300.0, 2)}
    assert got[dt.date(2024, 1, 10)].bucket_start == BASE


def test_unusual_hours_are_more_than_five_spreads_away(spark):
    watts = [100.0, 100.1, 99.9, 100.2, 100.5, 100.51]
    rows = [("m", at(days=n), w) for n, w in enumerate(watts)] + [("m", at(hours=5), 7.0), ("m", at(hours=6), None)]
    rows += [("flat", at(days=n), 50.0 + (n == 3) / 100) for n in range(5)]
    got = P.unusual_usage(spark.createDataFrame(rows, "meter_id string, bucket_start timestamp, watts double")).collect()
    assert [(r.meter_id, r.watts, r.usual, r.spread) for r in got] == [("flat", 50.01, 50.0, 0.0)]
    edge = [("m", at(days=n), w) for n, w in enumerate([10.0, 10.1, 9.9, 10.5, 10.0, 9.9, 10.51])]
    got = P.unusual_usage(spark.createDataFrame(edge, "meter_id string, bucket_start timestamp, watts double")).collect()
    assert [(r.watts, r.usual, r.spread) for r in got] == [(10.51, 10.0, 0.1)]  # 10.5 is exactly five spreads away

def sittings(polls, gap):
    """Walk over the polls of each host in order."""
    found, hosts = [], defaultdict(dict)
    for r in polls:
        hosts[r.host][naive(r.sampled_at)] = r.sessions or []
    for host, times in hosts.items():
        running, last = {}, None
        for time in sorted(times):
            playing = defaultdict(bool)
            for s in times[time]:
                own = s.DeviceId is not None and s.DeviceId == s.ServerId
                if s.DeviceId is not None and not own and s.NowPlayingItem and s.PlayState and s.PlayState.IsPaused is False:
                    playing[s.DeviceId] |= bool(s.TranscodingInfo) and s.TranscodingInfo.IsVideoDirect is False
            for device in list(running):
                if device not in playing or (time - last).total_seconds() > gap:
                    found.append((host, device, *running.pop(device)))
            for device, transcoded in playing.items():
                start, _, n, m = running.get(device, (time, time, 0, 0))
                running[device] = (start, time, n + 1, m + transcoded)
            last = time
        found += [(host, device, *row) for device, row in running.items()]
    return sorted(found)


def test_sittings_match_a_walk_over_the_polls(spark, sf001):
    polls = read_table(spark, sf001, "session_polls")
    rows = polls.collect()
    for gap in (300, 20):
        got = sorted((r.host, r.device_id, naive(r.started), naive(r.ended), r.polls, r.transcoded_polls)
                     for r in H.viewing_sessions(polls.repartition(5), gap).collect())
        assert got == sittings(rows, gap)
    assert any(start.date() != end.date() or n > 1 for _, _, start, end, n, _ in sittings(rows, 300))


def test_sitting_over_midnight_and_empty_poll(spark):
    def poll(time, *devices):
        return ("h", time, [(d, "server", None, {"Name": "film"}, (False,), (n > 0, True)) for n, d in enumerate(devices)])

    rows = [poll(at(minutes=m), "tv") for m in (-4, -2, 0, 2)] + [poll(at(minutes=4)), poll(at(minutes=6), "tv", "pad"),
            ("h", at(minutes=8), None), poll(at(minutes=10), None, "pad"), poll(at(minutes=10), None, "pad"), poll(at(minutes=16), "pad")]
    got = H.viewing_sessions(spark.createDataFrame(rows, TABLES["session_polls"])).collect()
    assert sorted((r.device_id, naive(r.started), r.polls, r.transcoded_polls) for r in got) == [
        ("pad", at(minutes=6), 1, 0), ("pad", at(minutes=10), 1, 0), ("pad", at(minutes=16), 1, 1),
        ("tv", at(minutes=-4), 4, 4), ("tv", at(minutes=6), 1, 1)]


def test_transcode_load_pairs_samples_with_polls(spark):
    rows = [("h", 0, {"c": 10.0, "no": 5.0}), ("h-media", 0, {"vt": 2.0}), ("h", 1, {"c": 20.0}), ("h-media", 1, {"vt": 2.0}),
            ("h", 2, {"no": 1.0}), ("h-media", 2, {"vt": 2.0}), ("h", 3, {"c": 1.0}), ("h-media", 3, {"vt": 1.5}),
            ("H", 4, {"c": 1.0}), ("h-media", 4, {"vt": 0.0}), ("h", 5, None), ("h-media", 5, None),
            ("h-media-media", 0, {"vt": 1.0}), ("h-media", 6, {"vt": 3.0, "c": 4.0}), ("h-media-media", 6, {"vt": 1.0})]
    events = spark.createDataFrame([(n, at(seconds=s), m) for n, s, m in rows],
                                   "data_type string, event_date timestamp, metrics map<string,double>")
    got = {(r.host, r.vt): (r.polls, r.mean_c, r.mean_no) for r in H.transcode_load(events).collect()}
    assert got == {("h", 2): (2, 15.0, 5.0), ("h-media", 1): (1, 4.0, None)}


def test_whole_seconds_keep_the_first_item_of_a_key(spark, tmp_path):
    def item(time, value):
        return {"event_date": time, "event_type": "s", "event_data": {"v": value, "note": "x"}}

    bodies = [{"t.sqlite": [item("2024-01-10T00:00:01.9", 1)], "t": [item("2024-01-10T00:00:01.2", 2.00005)]},
              {"t": [item("2024-01-10T00:00:01", 3), item("2024-01-10T00:00:02.999", 0.12345)]}, {"t": [{"event_type": "s"}]}]
    messages = spark.createDataFrame([(n, at(hours=n), json.dumps(b)) for n, b in enumerate(bodies)] * 2,
                                     "message_id long, received_at timestamp, body string")
    root = str(tmp_path / "store")
    for run in range(2):
        added = ST.ingest_batch(spark, messages, root, f"{root}-{run}", f"{root}-bad-{run}", stage=I.whole_second_items)
        assert added.count() == (0 if run else 2)
    got = {naive(r.event_date): r.metrics for r in ST.read_store(spark, root).collect()}
    assert got == {at(seconds=1): {"v": 2.0}, at(seconds=2): {"v": 0.1234}}
    aside = I.later_arrivals(I.candidates_of(spark.read.parquet(root + "-0/items"))).dropDuplicates(["arrival"]).collect()
    assert sorted(r.metrics["v"] for r in aside) == [1.0, 3.0]
