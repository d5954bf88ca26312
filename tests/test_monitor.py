"""Change-feed monitoring on a small feed built by the test: gaps, drops, staleness, replays, late versions."""

import datetime as dt

from accountlens.operators import quality
from accountlens.sources.tables import SCHEMAS

DAY1 = dt.datetime(2026, 3, 1, 12, 0)


def change(cid, account, day, modstamp_day=None):
    received = DAY1 + dt.timedelta(days=day - 1)
    modstamp = DAY1 + dt.timedelta(days=(modstamp_day or day) - 1)
    row = {"change_id": cid, "account_id": account, "op": "UPDATE", "modstamp": modstamp, "name": "n",
           "owner_id": "U1", "received_at": received}
    return tuple(row.get(f.name) for f in SCHEMAS["account_updates"].fields)


def test_alerts_replays_and_late_changes(spark):
    rows = [change(i, f"A{i}", d) for d in (1, 2, 3) for i in range(d * 100, d * 100 + 10)]
    rows += [change(100, "A100", 1)]                 # a replay of change 100
    rows += [change(900, "LATE", 2, modstamp_day=5), change(901, "LATE", 3, modstamp_day=4)]
    rows += [change(500, "B1", 5), change(501, "B2", 5)]
    feed = spark.createDataFrame(rows, SCHEMAS["account_updates"])
    got = {r.day.day: r for r in quality.feed_health(feed, dt.date(2026, 3, 10)).collect()}

    assert sorted(got) == list(range(1, 11))
    assert (got[1].changes, got[1].replays) == (10, 1)
    assert (got[2].changes, got[3].changes, got[3].late_changes) == (11, 11, 1)
    assert got[4].alerts == ["failed_feed"]
    assert got[5].alerts == ["volume_drop"]
    assert got[1].alerts == [] and got[3].alerts == []
    assert got[10].alerts == ["failed_feed", "stale_feed"]
    assert all("stale_feed" not in got[d].alerts for d in range(1, 10))


def test_late_flags_match_a_brute_force_scan(spark):
    base = dt.datetime(2026, 3, 1, 9, 0)
    # (change_id, account, minutes after base when received, minutes after base of its version)
    spec = [(1, "A", 0, 10), (2, "A", 5, 8), (3, "A", 5, 12), (4, "A", 70, 11), (5, "A", 130, 20),
            (6, "B", 1, 1), (7, "B", 200, 0), (8, "A", 131, 19)]
    rows = [{"change_id": c, "account_id": a, "received_at": base + dt.timedelta(minutes=r),
             "modstamp": base + dt.timedelta(minutes=m)} for c, a, r, m in spec]
    frame = spark.createDataFrame(rows, "change_id long, account_id string, received_at timestamp_ntz, "
                                        "modstamp timestamp_ntz")
    got = {r.change_id: r.late for r in quality.flag_late_changes(frame).collect()}
    want = {}
    for c, a, r, m in spec:
        earlier = [m2 for c2, a2, r2, m2 in spec if a2 == a and (r2, c2) < (r, c)]
        want[c] = bool(earlier) and max(earlier) > m
    assert got == want


def test_run_alerts(spark):
    at = lambda day: dt.datetime(2026, 3, day)
    rows = [(1, "match", at(1), "succeeded", 0.9, None), (2, "match", at(2), "succeeded", None, None),
            (3, "match", at(3), "succeeded", 0.8, None), (3, "match", at(3), "succeeded", 0.8, None),
            (4, "match", at(4), "failed", None, None), (5, "score", at(5), "succeeded", None, dt.date(2026, 2, 20)),
            (6, "score", at(6), "running", None, None), (7, "match", at(30), "failed", None, None)]
    runs = spark.createDataFrame(rows, "run_id long, job_name string, started_at timestamp_ntz, status string, "
                                       "match_rate double, metric_as_of date")
    got = {(r.alert, r.run_id): r.value for r in quality.run_alerts(runs, dt.date(2026, 3, 10)).collect()}
    assert got == {("match_rate_drop", 3): 0.1, ("failed_run", 4): None, ("stale_metric", 5): 18.0}
