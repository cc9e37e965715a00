"""Jobs that change stored tables: idempotent reruns, the history replay and the streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skillpulse import schemas
from skillpulse.operators import postings
from skillpulse.plans import accounting, ingest
from skillpulse.sources import feed
from skillpulse.sources.tables import load
from tests.helpers import bag


def _snapshot(wh, *tables):
    return {t: bag((accounting.current_keys(wh) if t == "api_keys" else wh.read(t)).collect()) for t in tables}


def _brute_force_replay(stored_rows, posting_rows, feed_days, keep_days):
    """The day loop itself, in plain Python: insert new first versions, then purge."""
    table = {r["external_id"]: dict(r) for r in stored_rows}
    by_day = {}
    for p in sorted(posting_rows, key=lambda r: (r["day"], r["snapshot"], r["page"], r["pos"])):
        by_day.setdefault(p["day"], []).append(p)
    for d in sorted(feed_days):
        for p in by_day.get(d, []):
            if p["external_id"] not in table:
                row = {c: p[c] for c in schemas.JOB_COLUMNS if c in p}
                row.update(currency="USD", scraped_at=d)
                table[p["external_id"]] = row
        cutoff = d - dt.timedelta(days=keep_days)
        table = {k: v for k, v in table.items()
                 if v["scraped_at"] is None or v["scraped_at"] >= cutoff}
    return table


@pytest.mark.parametrize("keep_days", [90, 10, 3])
def test_replay_matches_day_loop(spark, odd_dir, keep_days):
    items = load(spark, odd_dir, "feed_items")
    normalized = postings.normalize_postings(items)
    stored = load(spark, odd_dir, "jobs")
    got = ingest.replay_jobs(stored, normalized, items.select("day"), keep_days)
    expected = _brute_force_replay(
        [r.asDict() for r in stored.collect()], [r.asDict() for r in normalized.collect()],
        {r.day for r in items.select("day").distinct().collect()}, keep_days)
    got_rows = {r.external_id: r.asDict() for r in got.collect()}
    assert set(got_rows) == set(expected)
    for k, row in expected.items():
        assert {c: got_rows[k][c] for c in schemas.JOB_COLUMNS} == {c: row[c] for c in schemas.JOB_COLUMNS}


def test_json_validity(spark):
    from skillpulse.functions.json import parse_json

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = {'{"id":1}': True, '{"id":1} trailing': False, "1]": False, '{"a":1}}': False, '{"a":1,"a":2}': True, "1,2": False, "": False, "null": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["ok"] for r in rows.select("t", parse_json(rows["t"]).isNotNull().alias("ok")).collect()} == texts


def _posting(ident, **more):
    """A made-up feed element."""
    return {"id": ident, "position": "Data Engineer", "description": "Python and SQL", "tags": [], **more}


def test_repeated_keys_parse_in_a_fresh_session(spark):
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = ("2026-12-01T020000Z", 0, 0, dt.date(2026, 12, 1), None, None, '{"id": 1, "id": 2, "position": "SRE", "description": "end of the text"}')
    items = fresh.createDataFrame([row], schemas.FEED_ITEMS)
    assert [r["external_id"] for r in postings.normalize_postings(items).collect()] == ["remoteok-2"]
    assert feed.unreadable_pages(items).count() == 0
