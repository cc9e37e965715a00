"""Reposted jobs, the second board, pay premiums and salary estimates. All listings here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest

from skillpulse import catalog, schemas
from skillpulse.operators import pay


def listed(spark, rows):
    """Rows of (id, day of September, title, company, description[, salary])."""
    return spark.createDataFrame([(i, dt.date(2026, 9, d), t, c, None, None, *(more * 2 or (None, 0)), text, None) for i, d, t, c, text, *more in rows], schemas.BOARD_LISTINGS)


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_reposts(rows):
    """The same by comparing every listing with all earlier ones."""
    found, seen = set(), []
    for r in sorted(rows, key=lambda r: (r["seen_on"], r["listing_id"])):
        maker = re.sub(r"[\W_]+", "", (r["company"] or "").lower())
        words = re.findall(r"[^\W_]+", f"{r['title']} {r['description']}".lower())
        if not maker or not re.search(r"[^\W_]", r["description"] or ""):
            continue
        for other, other_maker, other_words in reversed(seen):
            longer = max(len(words), len(other_words))
            if maker == other_maker and 5 * abs(len(words) - len(other_words)) <= longer and 5 * plain_edits(words, other_words) <= longer:
                found.add((r["listing_id"], other["listing_id"], (r["seen_on"] - other["seen_on"]).days))
                break
        seen.append((r, maker, words))
    return found


def shuffled_rows(plan) -> int:
    """Rows that a finished query sent through shuffles."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    own = plan.metrics().get("shuffleRecordsWritten") if "Exchange" in plan.getClass().getSimpleName() else None
    below = [plan.plan()] if "QueryStage" in plan.getClass().getSimpleName() else [plan.children().apply(i) for i in range(plan.children().size())]
    return (own.get().value() if own is not None and own.isDefined() else 0) + sum(map(shuffled_rows, below))


def test_reposts_on_sample(spark, small_dir):
    rows = catalog._t(spark, small_dir, "board_listings").collect()
    assert {tuple(r) for r in catalog.reposted_jobs(spark, small_dir).collect()} == plain_reposts(rows)


def test_premium_is_the_least_squares_solution(spark):
    rows = [(1, 1, "SRE", "a", "python", 100), (2, 1, "SRE", "a", "python sql", 150), (3, 1, "SRE", "a", None, 90),
            (4, 1, "Cook", "a", "sql", 40), (5, 1, "Cook", "a", "rust")]
    found = {r["skill"]: (r["listings"], r["premium"]) for r in pay.skill_pay_premium(listed(spark, rows)).collect()}
    # columns: two levels and two effects; the last two rows are the penalty
    x = np.array([[1, 0, 1, 0], [1, 0, 1, 1], [1, 0, 0, 0], [0, 1, 0, 1], [0, 0, 1, 0], [0, 0, 0, 1]])
    best = np.linalg.lstsq(x, np.array([math.log(v) for v in (100, 150, 90, 40)] + [0, 0]), rcond=None)[0]
    assert found == {"python": (2, pytest.approx(math.expm1(best[2]))), "sql": (2, pytest.approx(math.expm1(best[3])))}
    assert pay.skill_pay_premium(listed(spark, rows[4:])).count() == 0


def test_estimates_beat_the_median(spark, data_dir):
    row = catalog.salary_estimate_error(spark, f"{data_dir}/sf0.1").first()
    assert row["listings"] >= 300 and row["error"] <= 0.7 * row["error_of_median"]


def test_estimates_learn_from_earlier_listings_alone(spark):
    early = [(i, 1, ("Senior " if i % 2 else "") + "SRE", "a", "x", 100 + 100 * (i % 2)) for i in range(10)]
    late = [(20, 28, "Senior SRE", "a", "x"), (21, 28, "SRE", "a", "x", 120)]
    estimate = lambda rows: {r["listing_id"]: (r["stated"], r["estimated"]) for r in pay.estimate_salaries(listed(spark, rows), 5).collect()}
    found, changed = estimate(early + late), estimate(early + late[:1] + [(*late[1][:5], 9999)])
    assert set(found) == {20, 21} and found[20][1] > found[21][1] > 0 and found[21][0] == 120
    assert {k: v[1] for k, v in found.items()} == pytest.approx({k: v[1] for k, v in changed.items()})
    assert estimate(late) == {20: (None, None), 21: (120, None)}
    assert estimate([]) == {}
