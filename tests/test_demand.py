"""Pay per skill, skill pairs, untracked tags and search texts, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skillpulse import schemas
from skillpulse.functions.text import like_escape, like_escape_column
from skillpulse.operators import demand, postings


@pytest.fixture(scope="module")
def items(spark):
    monday = dt.date(2024, 1, 29)
    rows = [  # day of the week, id, description, tags, lowest and highest salary
        (0, 1, "Python", [" Rust　", "Remote "], 100, 200), (2, 1, "Python and SQL", ["REMOTE"], 300, 100),
        (1, 2, "python", ["remote", "", "Crème"], 0, 500), (1, 3, "python", None, None, None),
        (7, 1, "sql", ["crème"], None, 70), (8, 4, None, ["lost"], None, None),
    ]
    out = []
    for k, (day, ident, text, tags, low, high) in enumerate(rows):
        body = {"id": ident, "position": "A", "description": text, "salary_min": low, "salary_max": high}
        day = monday + dt.timedelta(days=day)
        at = dt.datetime.combine(day, dt.time(2))
        out.append((f"{day}T020000Z", 0, k, day, at, at, json.dumps(body if tags is None else body | {"tags": tags})))
    return spark.createDataFrame(out, schemas.FEED_ITEMS)


def test_salary_trend_takes_the_last_listing_of_a_week(items):
    found = {(r.week.day, r.skill): tuple(r)[2:] for r in demand.salary_trend_by_skill(postings.normalize_postings(items)).collect()}
    assert found == {(29, "python"): (3, 2, 200.0), (29, "sql"): (1, 1, 200.0), (5, "sql"): (1, 1, 70.0)}


def test_untracked_tags_join_spellings(items):
    found = {r.tag: (r.postings, r.first_day.day, r.last_day.day) for r in demand.untracked_tags(items).collect()}
    assert found == {"remote": (2, 29, 31), "crème": (2, 30, 5)}


def test_skill_pairs(spark):
    texts = ["python sql sql", "sql python aws", "python", "nothing", None]
    jobs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "external_id string, description string")
    found = {(r.skill_a, r.skill_b): tuple(r)[2:] for r in demand.skill_pairs(jobs).collect()}
    assert found == {
        ("python", "sql"): (2, pytest.approx(2 / 3), 1.0, pytest.approx(2 * 5 / 6)),
        ("aws", "python"): (1, 1.0, pytest.approx(1 / 3), pytest.approx(5 / 3)), ("aws", "sql"): (1, 1.0, 0.5, 2.5)}


def test_backslashes_in_search_texts(spark):
    cases = {r"a\b": "ab", r"a\\b": r"a\\b", r"a\\\b": r"a\\b", "a\\": r"a\\", r"a\\": r"a\\", r"\%\_": r"\%\_", "50%": "50%", "": ""}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {t: like_escape(t) for t in cases} == cases
    assert {r.t: r.e for r in rows.select("t", like_escape_column(rows["t"]).alias("e")).collect()} == cases
