"""Stored postings: first-version inserts, retention, listings and per-day posting counts.

A posting's stored version is the first one seen, in ``day, snapshot, page, pos`` order;
later versions never change it. Picking it is an aggregate (``min_by`` over that order)
rather than a window, so map-side partial aggregation collapses the many repeat listings
of a posting (a sponsored one can be a tenth of the feed) before the shuffle, and the
anti-join against stored ids reuses the aggregate's partitioning on ``external_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse import schemas, vocabulary
from skillpulse.functions.time import as_date
from skillpulse.operators.postings import role_of, skills_of

DEFAULT_CURRENCY = "USD"
FEED_ORDER = ["day", "snapshot", "page", "pos"]
_VERSION_COLUMNS = [
    "title", "company", "location", "remote", "salary_min", "salary_max", "description",
    "source", "url",
]


def first_versions(postings: DataFrame, key: Sequence[str] = ("external_id",)) -> DataFrame:
    """One row per ``key``: the posting's first version in feed order, with its ``day``."""
    order = F.struct(*FEED_ORDER)
    version = F.struct(*_VERSION_COLUMNS, *([] if "day" in key else ["day"]))
    return (
        postings.groupBy(*key)
        .agg(F.min_by(version, order).alias("v"))
        .select(*key, "v.*")
    )


def as_job_rows(versions: DataFrame, scraped_at: str = "day") -> DataFrame:
    """Versions in the stored job layout, with the default currency."""
    return versions.select(
        "external_id", *_VERSION_COLUMNS[:6], F.lit(DEFAULT_CURRENCY).alias("currency"),
        "description", "source", "url", F.col(scraped_at).cast("date").alias("scraped_at"),
    ).select(*schemas.JOB_COLUMNS)


def insert_new_jobs(existing: DataFrame, postings: DataFrame) -> DataFrame:
    """New job rows: the first version of every posting whose ``external_id`` is not stored."""
    firsts = first_versions(postings)
    new = firsts.join(existing.select("external_id"), "external_id", "left_anti")
    return as_job_rows(new)


def new_postings_per_day(existing: DataFrame, postings: DataFrame) -> DataFrame:
    """``day, new_postings``: postings first listed that day and not already stored."""
    firsts = postings.groupBy("external_id").agg(F.min("day").alias("day"))
    new = firsts.join(existing.select("external_id"), "external_id", "left_anti")
    return new.groupBy("day").agg(F.count(F.lit(1)).alias("new_postings"))


def retention_cutoff(as_of, keep_days: int) -> Column:
    return F.date_sub(as_date(as_of), keep_days)


def purge_jobs(jobs: DataFrame, as_of, keep_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """``(kept, purged)``: jobs first seen before ``as_of - keep_days`` are purged.

    The test is a strict ``<``, so rows on the cutoff stay, and so do rows without a date.
    """
    expired = F.col("scraped_at") < retention_cutoff(as_of, keep_days)
    return jobs.where(~F.coalesce(expired, F.lit(False))), jobs.where(expired)


def recent_jobs(jobs: DataFrame, skill: str | None = "python", role: str | None = None,
                limit: int = 20) -> DataFrame:
    """``rank, external_id, title, company, role, scraped_at``: newest jobs with a skill.

    Role equals the label exactly; skill must be in the job's skill list. Newest first,
    undated last, ties by id.
    """
    if skill:
        # A mention needs the text itself somewhere, so a byte scan drops most jobs
        # before the word split.
        jobs = jobs.where(F.lower(F.col("description")).contains(skill.lower()))
    labelled = jobs.select(
        "external_id", "title", "company", "scraped_at",
        role_of(F.col("title")).alias("role"),
        skills_of(F.col("description")).alias("skills"),
    )
    cond = F.lit(True)
    if role:
        cond = cond & (F.col("role") == role)
    if skill:
        cond = cond & F.array_contains("skills", skill)
    order = [F.col("scraped_at").desc_nulls_last(), F.col("external_id").asc()]
    top = labelled.where(cond).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "external_id", "title", "company", "role", "scraped_at",
    )


def job_count_by_skill(jobs: DataFrame, as_of, days: int = 30,
                       skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``skill, jobs`` for every vocabulary skill: stored jobs first seen in the lookback.

    One global aggregate of one conditional count per skill, then unpivoted, so the
    zero rows need no join against the vocabulary.
    """
    recent = jobs.where(F.col("scraped_at") >= F.date_sub(as_date(as_of), days)).select(
        skills_of(F.col("description"), skills).alias("skills")
    )
    counts = recent.agg(*[
        F.count_if(F.coalesce(F.array_contains("skills", s), F.lit(False))).alias(f"s{i}")
        for i, s in enumerate(skills)
    ])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("skill"), F.col(f"s{i}").cast("bigint").alias("jobs"))
        for i, s in enumerate(skills)
    ]))
    return counts.select(pairs.alias("p")).select("p.*")


def role_postings_per_day(labelled: DataFrame) -> DataFrame:
    """``day, role, postings``: distinct postings listed each day in each role."""
    return (
        labelled.select("day", "role", "external_id").distinct()
        .groupBy("day", "role").agg(F.count(F.lit(1)).alias("postings"))
    )


def approx_daily_postings(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, postings``: HyperLogLog++ estimate of distinct postings listed each day.

    Memory per day is fixed by ``rsd`` (1% standard error, 16k six-bit registers), whatever the
    volume, and the sketches merge map-side.
    """
    return postings.groupBy("day").agg(
        F.approx_count_distinct("external_id", rsd).cast("bigint").alias("postings")
    )


def hiring_trend_by_company(postings: DataFrame) -> DataFrame:
    """``week, company, postings``: distinct postings listed per company per week (Monday).

    Distinct ids are counted through a partial aggregate on ``(week, company, id)``, so a
    company listing one posting on every page collapses map-side.
    """
    return (
        postings.select(F.trunc("day", "week").alias("week"), "company", "external_id").distinct()
        .groupBy("week", "company").agg(F.count(F.lit(1)).alias("postings"))
    )


def salary_ranges_by_role(jobs: DataFrame, as_of, days: int = 90, accuracy: int = 10000
                          ) -> DataFrame:
    """``role, jobs, with_salary, inconsistent, min_salary, median_salary, max_salary``.

    Over stored jobs first seen in the lookback, by title role. A job's range is its
    bounds when ``salary_min <= salary_max``, or its single bound when one is missing;
    jobs whose minimum exceeds their maximum are counted as inconsistent and left out.
    The median of range midpoints is a bounded ``percentile_approx`` sketch per role, so a
    role holding most postings never gathers its values in one task.
    """
    recent = jobs.where(F.col("scraped_at") >= F.date_sub(as_date(as_of), days)).select(
        role_of(F.col("title")).alias("role"), "salary_min", "salary_max")
    low = F.coalesce(F.col("salary_min"), F.col("salary_max"))
    high = F.coalesce(F.col("salary_max"), F.col("salary_min"))
    inconsistent = F.col("salary_min") > F.col("salary_max")
    usable = low.isNotNull() & ~F.coalesce(inconsistent, F.lit(False))
    mid = F.when(usable, (low.cast("double") + high.cast("double")) / 2)
    return recent.groupBy("role").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(usable).cast("bigint").alias("with_salary"),
        F.count_if(F.coalesce(inconsistent, F.lit(False))).cast("bigint").alias("inconsistent"),
        F.min(F.when(usable, low)).alias("min_salary"),
        F.percentile_approx(mid, 0.5, accuracy).cast("int").alias("median_salary"),
        F.max(F.when(usable, high)).alias("max_salary"),
    )
