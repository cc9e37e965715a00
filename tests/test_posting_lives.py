"""Posting versions and survival on hand-worked listings."""

from __future__ import annotations

import datetime as dt

import pytest

from skillpulse.operators.history import posting_history, posting_survival

SCHEMA = ("snapshot string, page int, pos long, day date, external_id string, title string, company string, location string, "
          "salary_min int, salary_max int, description string, url string")


def listed(spark, rows):
    """Rows of (day of September, id, title, salary), in page order."""
    return spark.createDataFrame([(f"2026-09-{d:02}T02", 0, i, dt.date(2026, 9, d), k, title, "A", None, pay, None, "text", "") for i, (d, k, title, pay) in enumerate(rows)], SCHEMA)


def test_versions_follow_content(spark):
    rows = [(1, "a", "Data Engineer", 10), (2, "a", "Data Engineer", 10), (5, "a", "Data Engineer", 10),  # a gap starts no version
            (6, "a", "Data Engineer", None), (7, "a", "Data Engineer", 10), (7, "a", "Data Engineer", 12),  # the last row of a snapshot counts
            (8, "a", "Data Engineer", None), (3, "b", "Analyst", 1), (4, "remoteok-", "x", 1), (4, "remoteok-None", "x", 1)]
    found = posting_history(listed(spark, rows)).orderBy("external_id", "version").collect()
    short = [(r["external_id"], r["version"], r["valid_from"][8:10], (r["valid_to"] or "")[8:10], r["last_listed"][8:10], r["salary_min"]) for r in found]
    assert short == [("a", 1, "01", "06", "05", 10), ("a", 2, "06", "07", "06", None), ("a", 3, "07", "08", "07", 12), ("a", 4, "08", "", "08", None), ("b", 1, "03", "", "03", 1)]


def test_open_postings_stay_at_risk(spark):
    spans = {"early": (1, 4), "a": (2, 2), "b": (2, 3), "c": (3, 4), "d": (5, 6), "e": (6, 6)}  # day 1 is left out; day 6 is the last
    rows = sorted((d, k, "Data Engineer", 1) for k, span in spans.items() for d in set(span))
    found = posting_survival(listed(spark, rows)).orderBy("age").collect()
    # five postings: a closes at age 1; b and c close at age 2, when d is open and e has left
    assert [(r["role"], r["age"], r["at_risk"], r["closed"]) for r in found] == [("data engineer", 1, 5, 1), ("data engineer", 2, 3, 2)]
    assert [r["share_listed"] for r in found] == pytest.approx([4 / 5, 4 / 5 / 3])


def test_no_postings(spark):
    none = listed(spark, [(1, "a", "x", 1)]).limit(0)
    assert posting_history(none).count() == posting_survival(none).count() == 0
