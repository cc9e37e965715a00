"""Where demand for skills is heading: a forecast with its backtest, and lasting changes of level.

Both work on daily totals, a few hundred rows a skill and year, whatever the number of postings.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse import vocabulary
from skillpulse.functions.time import as_date

#: Known days that give the current level, calendar days that give the trend, and what is left of the trend from day to day.
LEVEL_DAYS, TREND_DAYS, DAMPING = 7, 28, 0.9
#: Fewest days of a level, and the price of a new one in units of the noise times the logarithm of the series' length.
LEAST_RUN, RUN_PRICE = 28, 3.0


def _daily_totals(skills: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """``skill, day, total`` for each wanted skill and known day; a skill without rows on one has 0."""
    sums = skills.where(F.col("skill").isin(*wanted)).groupBy("skill", "day").agg(F.sum("count").alias("total"))
    known = skills.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, wanted))).alias("skill"))
    return known.join(sums, ["skill", "day"], "left").select("skill", "day", F.coalesce("total", F.lit(0)).alias("total"))


def _predict(totals: DataFrame, cut: dt.date, horizon: int, kind: str) -> DataFrame:
    """Expected totals for the days after ``cut`` from those up to it: the level and a trend that fades."""
    past = totals.where(F.col("day") <= F.lit(cut)).withColumn("back", F.row_number().over(Window.partitionBy("skill").orderBy(F.desc("day"))))
    offset = F.datediff("day", F.lit(cut))
    recent = offset > -TREND_DAYS
    fitted = past.groupBy("skill").agg(
        F.avg(F.when(F.col("back") <= LEVEL_DAYS, F.col("total"))).alias("level"),
        F.regr_slope(F.when(recent, F.col("total")), F.when(recent, offset)).alias("slope"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    # the level stands for the middle of its days
    steps = (LEVEL_DAYS - 1) / 2 + DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("ahead"))) / (1 - DAMPING)
    expected = F.greatest(F.lit(0.0), F.col("level") + F.coalesce("slope", F.lit(0.0)) * steps)
    return totals.select("skill").distinct().join(fitted, "skill", "left").select("*", ahead).select(
        "skill", F.date_add(F.lit(cut), F.col("ahead")).alias("day"), F.lit(kind).alias("kind"),
        F.coalesce(expected, F.lit(0.0)).alias("predicted"), F.coalesce("level", F.lit(0.0)).alias("level"))


def _both(skills: DataFrame, as_of, horizon: int, wanted: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    totals = _daily_totals(skills.where(F.col("day") <= as_date(day)), wanted)
    tested = _predict(totals, day - dt.timedelta(days=horizon), horizon, "backtest")
    return totals, tested.unionByName(_predict(totals, day, horizon, "forecast"))


def forecast_skill_demand(skills: DataFrame, as_of, horizon: int = 30, wanted: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``skill, day, kind, predicted``: expected daily mentions of each skill.

    Kind ``forecast`` covers the ``horizon`` days after ``as_of``. Kind ``backtest`` covers as many
    up to it, predicted from earlier days only, so that :func:`forecast_error` can judge the method.
    """
    return _both(skills, as_of, horizon, wanted)[1].drop("level")


def forecast_error(skills: DataFrame, as_of, horizon: int = 30, wanted: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """One row: known backtest values, their total, the forecast's absolute error, and that of the last seven days' mean."""
    totals, predicted = _both(skills, as_of, horizon, wanted)
    tested = predicted.where("kind = 'backtest'").join(totals, ["skill", "day"])
    return tested.agg(
        F.count("*").alias("values"), F.sum("total").alias("mentions"),
        F.sum(F.abs(F.col("predicted") - F.col("total"))).alias("error"), F.sum(F.abs(F.col("level") - F.col("total"))).alias("error_of_mean"))


def level_starts(totals: Sequence[int], least: int = LEAST_RUN, price: float = RUN_PRICE) -> list[int]:
    """Where the levels of a series start, 0 included.

    The cut into runs of at least ``least`` values that minimises the squared distances to the
    runs' means plus a price for each run. Of equal cuts the one with the fewest runs counts, then
    the one with the earliest starts.
    """
    x = np.asarray(totals, np.float64)
    n = x.size
    if n < 2 * least:
        return [0]
    each = price * np.mean(np.diff(x) ** 2) / 2 * math.log(n)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    # from the right: the best cut of what starts at each place, its runs and where its second run starts
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        whole = spread(start, ends) + each + cost[ends]
        near = ends[whole <= whole.min() + 1e-9 * max(1.0, squares[-1])]
        best = near[np.argmin(runs[near])]
        cost[start], runs[start], following[start] = whole[ends == best][0], runs[best] + 1, best
    starts, at = [], 0
    while at < n:
        starts.append(int(at))
        at = following[at]
    return starts


def demand_breaks(skills: DataFrame) -> DataFrame:
    """``skill, day, before, after``: the days on which demand for a skill moved to a new level.

    ``before`` and ``after`` are the mean daily totals of the level that ended and the one that
    began. Each skill's series is one small group, a value a day.
    """
    days = skills.agg(F.array_sort(F.collect_set("day"))).scalar()
    sums = skills.groupBy("skill", "day").agg(F.sum("count").alias("total"))
    series = skills.select("skill").distinct().select("skill", F.explode(days).alias("day")).join(sums, ["skill", "day"], "left").select("skill", "day", F.coalesce("total", F.lit(0)).alias("total"))

    def breaks(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day", ignore_index=True)
        starts = level_starts(own["total"])
        means = [float(part.mean()) for part in np.split(own["total"].to_numpy(), starts[1:])]
        return pd.DataFrame({"skill": own["skill"].iloc[0], "day": own["day"][starts[1:]].to_numpy(), "before": means[:-1], "after": means[1:]})

    return series.groupBy("skill").applyInPandas(breaks, "skill string, day date, before double, after double")
