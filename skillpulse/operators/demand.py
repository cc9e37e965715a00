"""What employers ask for: pay per skill, skills asked for together, and tags nobody tracks yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse import vocabulary
from skillpulse.functions import json as J
from skillpulse.functions.text import WHITESPACE_CHARS
from skillpulse.operators.postings import assess_postings, skills_of
from skillpulse.sources.feed import kept_elements

# Unicode's own white space; the ASCII information separators are not part of it.
_BLANKS = "".join(c for c in WHITESPACE_CHARS if not "\x1c" <= c <= "\x1f")


def salary_midpoint(low: Column, high: Column) -> Column:
    """Middle of a salary range; a bound that is missing or not positive takes the other's value."""
    low, high = F.when(low > 0, low.cast("double")), F.when(high > 0, high.cast("double"))
    return (F.coalesce(low, high) + F.coalesce(high, low)) / 2


def salary_trend_by_skill(postings: DataFrame, skills: Sequence[str] = vocabulary.SKILLS,
                          accuracy: int = 10000) -> DataFrame:
    """``week, skill, postings, with_salary, median_salary`` per week (Monday) and skill.

    A posting counts once per week that lists it, by its last listing of that week. Texts
    are reduced to their skills before the shuffle, and the median is a bounded sketch.
    """
    listed = postings.select(
        F.trunc("day", "week").alias("week"), "external_id",
        F.struct("snapshot", "page", "pos").alias("place"),
        F.struct(skills_of(F.col("description"), skills).alias("skills"),
                 salary_midpoint(F.col("salary_min"), F.col("salary_max")).alias("salary")).alias("version"))
    last = listed.groupBy("week", "external_id").agg(F.max_by("version", "place").alias("v"))
    return last.select("week", F.explode("v.skills").alias("skill"), "v.salary").groupBy("week", "skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary").alias("with_salary"),
        F.percentile_approx("salary", 0.5, accuracy).alias("median_salary"),
    )


def skill_pairs(jobs: DataFrame, skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``skill_a, skill_b, jobs, share_a, share_b, lift`` for skills that a job mentions together.

    ``lift`` is how much more often the pair occurs than if the two were independent. A job
    gives at most as many pairs as the vocabulary has, and they are summed map-side; a skill
    paired with itself carries its own number of jobs.
    """
    found = jobs.select(F.array_sort(skills_of(F.col("description"), skills)).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a: F.transform(
        F.filter("s", lambda b: b >= a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    counts = found.select(F.explode(pairs).alias("p")).groupBy("p.skill_a", "p.skill_b").agg(
        F.count(F.lit(1)).alias("jobs"))
    own = counts.where(F.col("skill_a") == F.col("skill_b"))
    n_a, n_b, n = F.col("n_a"), F.col("n_b"), jobs.select(F.count(F.lit(1))).scalar()
    return (
        counts.where(F.col("skill_a") < F.col("skill_b"))
        .join(own.select("skill_a", F.col("jobs").alias("n_a")), "skill_a")
        .join(own.select("skill_b", F.col("jobs").alias("n_b")), "skill_b")
        .select("skill_a", "skill_b", "jobs", (F.col("jobs") / n_a).alias("share_a"), (F.col("jobs") / n_b).alias("share_b"),
                (F.col("jobs").cast("double") * n / (n_a.cast("double") * n_b)).alias("lift"))
    )


def untracked_tags(items: DataFrame, skills: Sequence[str] = vocabulary.SKILLS) -> DataFrame:
    """``tag, postings, first_day, last_day`` for tags of storable postings outside the vocabulary.

    Spellings that differ only in case or surrounding white space are one tag.
    """
    stored = assess_postings(kept_elements(items), keep=["element"]).where(F.col("reason").isNull())
    tags = F.try_variant_get(J.field(F.col("element"), "tags"), "$", "array<string>")
    listed = stored.select("external_id", "day", F.explode(tags).alias("tag")).select(
        "external_id", "day", F.btrim(F.lower("tag"), F.lit(_BLANKS)).alias("tag"))
    return (
        listed.where((F.col("tag") != "") & ~F.col("tag").isin(list(skills)))
        .groupBy("tag", "external_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .groupBy("tag").agg(F.count(F.lit(1)).alias("postings"), F.min("first_day").alias("first_day"),
                            F.max("last_day").alias("last_day"))
    )
