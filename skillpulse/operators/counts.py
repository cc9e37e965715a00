"""Daily ``(skill, role)`` counts from fetched postings, and their merge into history.

Counts come from the fetched batch, not from stored jobs: a posting counts on every
snapshot that lists it, twice if listed twice. With several snapshots in a day each is
counted on its own and every key takes its count from the latest snapshot holding it.

Plan: explode the skill list to small ``(skill, role, day, snapshot)`` rows, aggregate
with map-side partial counts, then reduce the few hundred rows per snapshot to one per
day. Hot keys (a sponsored posting on every page) collapse in the partial aggregate
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.operators.postings import assess_postings, label_postings
from skillpulse.sources.feed import flag_candidates, with_elements

SKILL_KEY = ["skill", "role", "day"]


def count_skills(labelled: DataFrame) -> DataFrame:
    """``skill, role, day, count`` from postings carrying ``role``, ``skills``, ``snapshot``.

    ``labelled`` is :func:`skillpulse.operators.postings.label_postings` output.
    """
    per_snapshot = (
        labelled.select("role", "day", "snapshot", F.explode("skills").alias("skill"))
        .groupBy("skill", "role", "day", "snapshot")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_snapshot.groupBy(*SKILL_KEY)
        .agg(F.max_by("n", "snapshot").cast("bigint").alias("count"))
        .select("skill", "role", "day", "count")
    )


def count_feed_skills(items: DataFrame) -> DataFrame:
    """:func:`count_skills` of raw feed items, for which each body is parsed once.

    Postings are counted page by page beside the bodies that can't be read, so that the counts of
    unreadable pages are dropped afterwards, from a few hundred rows a page.
    """
    labelled = label_postings(assess_postings(flag_candidates(with_elements(items)), keep=["unparsed", "candidate"]))
    stored = F.col("candidate") & F.col("reason").isNull()
    # an inner explode would have its input computed twice, in a filter before it
    found = labelled.select("snapshot", "page", "day", "role", "unparsed", F.explode_outer(F.when(stored, F.col("skills"))).alias("skill"))
    pages = found.groupBy("skill", "role", "day", "snapshot", "page", "unparsed").agg(F.count(F.lit(1)).alias("n"))
    unreadable = F.max(F.expr("unparsed and snapshot is not null and page is not null")).over(Window.partitionBy("snapshot", "page"))
    return counts_from_pages(pages.withColumn("unreadable", unreadable).where("not unreadable and skill is not null"))


def merge_skill_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored counts with every batch key set to the batch count; other rows unchanged.

    Set, never added, so merging the same batch twice gives the same table.
    """
    batch = batch.select("skill", "role", "day", F.col("count").cast("bigint").alias("count"))
    kept = existing.select("skill", "role", "day", F.col("count").cast("bigint").alias("count")
                           ).join(batch.select(*SKILL_KEY), SKILL_KEY, "left_anti")
    return kept.unionByName(batch)


def page_counts(labelled: DataFrame) -> DataFrame:
    """``skill, role, day, snapshot, page, n``: postings per key on each fetched page.

    The partial form of :func:`count_skills` for pages that arrive separately: a page's
    counts never change, so they can be kept and summed later.
    """
    return (
        labelled.select("role", "day", "snapshot", "page", F.explode("skills").alias("skill"))
        .groupBy("skill", "role", "day", "snapshot", "page")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def counts_from_pages(pages: DataFrame) -> DataFrame:
    """Daily counts from page counts: summed per snapshot, then the latest snapshot per key."""
    per_snapshot = pages.groupBy("skill", "role", "day", "snapshot").agg(F.sum("n").alias("n"))
    return (
        per_snapshot.groupBy(*SKILL_KEY)
        .agg(F.max_by("n", "snapshot").cast("bigint").alias("count"))
        .select("skill", "role", "day", "count")
    )
