"""Forecasts and level changes on series with known answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from skillpulse.operators import outlook

DAY = dt.date(2026, 9, 10)


def stored(spark, series):
    rows = [(s, "other", n, DAY - dt.timedelta(days=len(v) - 1 - i)) for s, v in series.items() for i, n in enumerate(v) if n is not None]
    return spark.createDataFrame(rows, "skill string, role string, count long, day date")


def test_forecast_of_steady_and_falling_skills(spark):
    skills = stored(spark, {"steady": [20] * 90, "falling": [180 - 2 * i for i in range(90)]})
    rows = outlook.forecast_skill_demand(skills, DAY, wanted=("steady", "falling", "unseen")).collect()
    assert len(rows) == len({(r["skill"], r["day"]) for r in rows}) == 3 * 60 and min(r["predicted"] for r in rows) == 0
    assert {round(r["predicted"], 6) for r in rows if r["skill"] == "steady"} == {20} and {r["predicted"] for r in rows if r["skill"] == "unseen"} == {0}
    assert {r["kind"] for r in rows if r["day"] > DAY} == {"forecast"} and {r["kind"] for r in rows if r["day"] <= DAY} == {"backtest"}
    assert next(r["predicted"] for r in rows if r["skill"] == "falling" and r["day"] == dt.date(2026, 8, 12)) == pytest.approx(62 - 2 * 0.9)


def test_backtest_sees_earlier_days_only(spark):
    known = [7, 9] * 30
    tested = lambda last: {(r["day"], r["predicted"]) for r in outlook.forecast_skill_demand(stored(spark, {"x": known + last}), DAY, wanted=("x",)).collect() if r["kind"] == "backtest"}
    assert tested([8] * 30) == tested([500] * 30)


def test_forecast_beats_the_weekly_mean_on_stored_counts(spark, small_dir):
    from skillpulse import catalog

    error = catalog.forecast_error(spark, small_dir).first()
    assert error["values"] > 1000 and error["error"] < error["error_of_mean"]


def plain_starts(x, least, price):
    """Every possible cut, the best by cost, then number of runs, then starts."""
    n, v = len(x), np.mean(np.diff(x) ** 2) / 2
    cuts = [(0, *c) for k in range(n // least) for c in itertools.combinations(range(least, n - least + 1), k) if all(b - a >= least for a, b in zip((0, *c), c, strict=False))]
    cost = lambda c: sum(float(((p - p.mean()) ** 2).sum()) for p in np.split(np.array(x, float), c[1:])) + price * v * math.log(n) * len(c)
    return list(min(cuts, key=lambda c: (round(cost(c), 6), len(c), c)))


def test_level_starts_equal_all_cuts():
    random = np.random.default_rng(1)
    for _ in range(60):
        x = np.concatenate([random.integers(0, 4, 6) + 5 * random.integers(0, 4) for _ in range(3)]).tolist()
        assert outlook.level_starts(x, least=4) == plain_starts(x, 4, 3.0)
    assert outlook.level_starts([5] * 100) == [0] == outlook.level_starts([1, 9] * 27) == outlook.level_starts([])


def test_breaks_count_missing_rows_as_none(spark):
    skills = stored(spark, {"up": [2, 3] * 20 + [30, 31] * 20, "new": [None] * 40 + [9] * 40, "calm": [4, 5] * 40})
    found = {r["skill"]: (r["day"], r["before"], r["after"]) for r in outlook.demand_breaks(skills).collect()}
    moved = DAY - dt.timedelta(days=39)
    assert found == {"up": (moved, 2.5, 30.5), "new": (moved, 0.0, 9.0)}
