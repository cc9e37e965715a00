"""Sessions and bursts on hand-worked calls."""

from __future__ import annotations

import datetime as dt

from skillpulse.operators.calls import burst_requests, key_sessions

START = dt.datetime(2026, 11, 30, 23, 30)


def calls(spark, times, key=1):
    """Calls at these numbers of seconds after half past eleven at night."""
    return spark.createDataFrame([(i, key, "/", START + dt.timedelta(seconds=t)) for i, t in enumerate(times)], "call_id long, key_id long, endpoint string, called_at timestamp")


def test_sessions_end_with_a_pause_and_span_days(spark):
    minutes = [0, 10, 10, 39, 68, 98, 127.99]  # midnight lies between the fourth and the fifth; 30 minutes before the sixth
    rows = calls(spark, [60 * m for m in minutes])
    found = key_sessions(rows.unionByName(rows.limit(3)).unionByName(calls(spark, [0], None))).orderBy("started_at").collect()
    assert [(r["calls"], round((r["ended_at"] - r["started_at"]).total_seconds() / 60, 6)) for r in found] == [(5, 68), (2, 29.99)]
    assert sum(r["calls"] for r in found) == len(minutes)


def test_bursts_count_a_sliding_minute(spark):
    times = [*range(0, 10), 59.999999, 60, 60, 119.5, 1795, 1799, 1800, 1801, 1802, 1855]
    rows = calls(spark, times)
    want = {i: n for i, t in enumerate(times) if (n := sum(t - 60 < u <= t for u in times)) > 3}
    for stretch in (60, 600, 3600):  # wherever time is cut, also in the middle of a burst
        found = burst_requests(rows.unionByName(rows), limit=3, stretch_seconds=stretch).collect()
        assert {r["call_id"]: r["calls_in_minute"] for r in found} == want and len(found) == len(want)
    assert want[10] == 11 and want[11] == 12
