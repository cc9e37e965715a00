"""Rankings and series over the stored daily skill counts.

The lookback is inclusive and open-ended: ``day >= as_of - days`` covers ``days + 1``
dates and any later ones. Role and skill filters are case-insensitive substring matches
in which ``%`` and ``_`` stay wildcards. Sums skip NULL counts, and a group whose counts
are all NULL has a NULL total.

Plans: the day predicate reaches the Parquet scan (a partition filter when the table is
partitioned by day), aggregation is partial then final, and top-k uses
``TakeOrderedAndProject`` or a per-role ``WindowGroupLimit``; the ranked inputs are
already aggregated, so windows never see raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse import vocabulary
from skillpulse.functions.text import contains_text
from skillpulse.functions.time import as_date


def latest_day(skills: DataFrame) -> Column:
    """The last stored day, as a scalar subquery (one value, computed before the scan)."""
    return skills.select(F.max("day")).scalar()


def filter_skill_counts(skills: DataFrame, as_of, days: int, role: str | None = None,
                        skill: str | None = None) -> DataFrame:
    """Rows inside the lookback whose role and skill contain the given texts."""
    if days < 0:
        raise ValueError("days must not be negative")
    cond = F.col("day") >= F.date_sub(as_of_date(as_of, skills), days)
    for c in (contains_text(F.col("role"), role), contains_text(F.col("skill"), skill)):
        if c is not None:
            cond = cond & c
    return skills.where(cond)


def as_of_date(as_of, skills: DataFrame) -> Column:
    """``as_of`` as a date column; ``None`` means the last stored day."""
    return latest_day(skills) if as_of is None else as_date(as_of)


def _total(col: str = "count") -> Column:
    return F.sum(col).cast("bigint")


def trending_skills(skills: DataFrame, as_of=None, days: int = 4, role: str | None = None,
                    limit: int = 15, total_name: str = "count") -> DataFrame:
    """``rank, skill, <total_name>``: top skills by summed count in the lookback.

    Ordered by total descending with NULL totals first, ties by skill; ranks 1 to limit.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    totals = (
        filter_skill_counts(skills, as_of, days, role=role)
        .groupBy("skill").agg(_total().alias(total_name))
    )
    order = [F.col(total_name).desc_nulls_first(), F.col("skill").asc()]
    top = totals.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "skill", total_name
    )


def skill_trend(skills: DataFrame, skill: str, as_of=None, days: int = 30) -> DataFrame:
    """``day, total``: summed count per day, across roles, for skills matching a text."""
    return (
        filter_skill_counts(skills, as_of, days, skill=skill)
        .groupBy("day").agg(_total().alias("total"))
        .orderBy("day")
    )


def weekly_skill_trend(skills: DataFrame, skill: str, as_of=None, days: int = 180
                       ) -> DataFrame:
    """``week, total``: as :func:`skill_trend` summed by weeks starting on Monday."""
    return (
        filter_skill_counts(skills, as_of, days, skill=skill)
        .groupBy(F.trunc("day", "week").alias("week"))
        .agg(_total().alias("total"))
        .orderBy("week")
    )


def skill_trend_all_skills(skills: DataFrame) -> DataFrame:
    """``skill, day, total``: every stored skill's full daily series summed over roles."""
    return skills.groupBy("skill", "day").agg(_total().alias("total"))


def skills_by_role(skills: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """``role, skill, total`` for every pair present in the lookback (no role filter)."""
    return (
        filter_skill_counts(skills, as_of, days)
        .groupBy("role", "skill").agg(_total().alias("total"))
    )


def top_skills_per_role(by_role: DataFrame, n: int = 8) -> DataFrame:
    """``role, rank, skill, total``: the n highest totals in each role; ties never add rows."""
    w = Window.partitionBy("role").orderBy(F.col("total").desc_nulls_last(), F.col("skill"))
    return (
        by_role.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("role", "rank", "skill", "total")
    )


def role_skill_matrix(top: DataFrame, roles: Sequence[str] = vocabulary.ROLES) -> DataFrame:
    """One row per skill in any role's top list, one BIGINT column per role, 0 when absent.

    The role list is explicit so the schema does not depend on the data.
    """
    pivoted = top.groupBy("skill").pivot("role", list(roles)).agg(F.first("total"))
    return pivoted.select(
        "skill",
        *[F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("bigint").alias(vocabulary.role_column_name(r))
          for r in roles],
    )


def summary_stats(jobs: DataFrame, keys: DataFrame, logs: DataFrame, skills: DataFrame
                  ) -> DataFrame:
    """One row: stored jobs, active keys, usage-log rows and distinct skills, all-time.

    Each figure is its own aggregate; the other three enter as scalar subqueries, so no
    join of the four tables is planned.
    """
    return jobs.agg(F.count(F.lit(1)).alias("total_jobs")).select(
        "total_jobs",
        keys.agg(F.count_if(F.col("is_active"))).scalar().cast("bigint").alias("active_keys"),
        logs.agg(F.count(F.lit(1))).scalar().alias("total_logs"),
        skills.agg(F.count_distinct("skill")).scalar().alias("distinct_skills"),
    )


def skill_demand_change(skills: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """``skill, current, previous, change_pct``: demand in the ``days`` days ending on
    ``as_of`` against the ``days`` days before them.

    One pruned scan of ``2 * days`` dates and two conditional sums per skill; the change
    is NULL when the earlier total is NULL or zero. Skills present in neither period are
    absent.
    """
    if days < 1:
        raise ValueError("days must be positive")
    end = as_of_date(as_of, skills)
    start_current = F.date_sub(end, days - 1)
    start_previous = F.date_sub(end, 2 * days - 1)
    window = skills.where((F.col("day") >= start_previous) & (F.col("day") <= end))
    in_current = F.col("day") >= start_current
    totals = window.groupBy("skill").agg(
        F.sum(F.when(in_current, F.col("count"))).cast("bigint").alias("current"),
        F.sum(F.when(~in_current, F.col("count"))).cast("bigint").alias("previous"),
    )
    change = F.when(F.col("previous") != 0,
                    (F.col("current") - F.col("previous")) * 100.0 / F.col("previous"))
    return totals.select("skill", "current", "previous", change.alias("change_pct"))
