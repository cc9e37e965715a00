"""Feed ingest jobs: one day, a backfill of all days, the nightly refresh and a history replay.

Every job is idempotent: jobs are inserted only when their id is not stored, counts are
set (not added) per ``(skill, role, day)``, and quarantine partitions are replaced, so a
rerun on the same feed and day changes nothing.

The normalized batch of a run is written once to a staging folder and read back by both
writes (new jobs, counts): the feed is parsed once, and a lost executor never reaches
back to the raw pages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.time import as_date
from skillpulse.operators.counts import count_skills, merge_skill_counts
from skillpulse.operators.jobs import as_job_rows, first_versions, insert_new_jobs, purge_jobs
from skillpulse.operators.logs import log_cutoff, purge_logs
from skillpulse.operators.postings import POSTING_COLUMNS, assess_postings, label_postings
from skillpulse.plans.storage import storage_report
from skillpulse.plans.warehouse import Warehouse
from skillpulse.sources.feed import MAX_BROADCAST_PAGES, flag_candidates, page_elements, with_elements
from skillpulse.sources.tables import broadcast_if_small

# The nightly job runs at this hour (UTC); its log purge is measured from then.
NIGHTLY_HOUR = 2

# Batch label of quarantine rows written by the daily ingest.
INGEST_BATCH = "ingest"

# Largest feed calendar (distinct fetch days) joined by broadcast in the replay.
MAX_BROADCAST_DAYS = 1_000_000


@dataclass
class IngestResult:
    day: dt.date | None
    wrote: bool
    new_jobs: int = 0
    rejected: int = 0
    unreadable_pages: int = 0
    skill_rows: int = 0


@dataclass
class RefreshResult:
    ingest: IngestResult
    jobs_purged: int
    logs_purged: int
    sizes_before: list = field(default_factory=list)
    sizes_after: list = field(default_factory=list)


def stage_assessed(wh: Warehouse, items: DataFrame, purpose: str
                   ) -> tuple[str, DataFrame, DataFrame]:
    """Parse every body once, assess and label it, stage it, and drop unreadable pages.

    The staged rows carry whether the body parsed and whether it is a kept element, so
    the unreadable pages come from the staged copy (a narrow read) instead of a second
    parse of the raw feed. Bodies are staged for rejected elements only, which are stored with
    them; a posting's text is in its description. Returns the staging folder, the kept, assessed elements and
    the unreadable pages (``snapshot, page``). Items that carry an ``element`` are parsed already.
    """
    parsed = items if "element" in items.columns else with_elements(items)
    labelled = label_postings(assess_postings(flag_candidates(parsed), keep=["unparsed", "candidate"]))
    folder, staged = wh.stage(labelled.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))), purpose)
    bad = broadcast_if_small(
        staged.where(F.col("unparsed")).select("snapshot", "page").distinct(), MAX_BROADCAST_PAGES)
    kept = (
        staged.where(F.col("candidate") & ~F.col("unparsed"))
        .join(bad, ["snapshot", "page"], "left_anti")
        .drop("unparsed", "candidate")
    )
    return folder, kept, bad


def merge_counts_into(wh: Warehouse, counts: DataFrame) -> None:
    """Merge a batch of counts into stored skills, rewriting each touched day once.

    Only the touched day partitions are read (the semi-join on the partition column
    prunes partitions: statically when the batch's days are known constants, dynamically
    otherwise) and only they are replaced.
    """
    days = counts.select("day").distinct()
    stored = wh.read("skills").join(days, "day", "left_semi")
    wh.replace_partitions("skills", merge_skill_counts(stored, counts))


def ingest_feed_day(wh: Warehouse, items: DataFrame, as_of) -> IngestResult:
    """Ingest the feed pages fetched on ``as_of``: new jobs, merged counts, quarantine.

    A day without readable postings writes nothing.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    day_items = items.where(F.col("day") == as_date(day))
    folder, batch, bad = stage_assessed(wh, day_items, "ingest")
    try:
        return _store_batch(wh, batch, bad.withColumn("day", as_date(day)), F.lit(INGEST_BATCH), day)
    finally:
        wh.drop_stage(folder)


def ingest_feed_pages(wh: Warehouse, pages: DataFrame) -> IngestResult:
    """Ingest downloaded pages as received, of any number of fetches and days.

    New jobs are appended, each day's counts merged, rejected elements quarantined, and unreadable
    pages reported, the last two for each fetch, so that repeating a fetch changes nothing.
    """
    elements, unreadable = page_elements(pages)
    folder, batch, _ = stage_assessed(wh, elements, "pages")
    try:
        return _store_batch(wh, batch, unreadable, F.concat(F.lit("pages-"), F.col("snapshot")), None)
    finally:
        wh.drop_stage(folder)


def store_new_jobs(wh: Warehouse, postings: DataFrame) -> int:
    """Append the first version of every posting that is not stored yet; returns how many."""
    folder, new_jobs = wh.stage(insert_new_jobs(wh.read("jobs"), postings), "new-jobs")
    try:
        wh.append("jobs", new_jobs)
        return new_jobs.count()
    finally:
        wh.drop_stage(folder)


def _store_batch(wh: Warehouse, batch: DataFrame, bad_pages: DataFrame, label: Column, day: dt.date | None) -> IngestResult:
    """Store an assessed batch: new jobs, merged counts, rejected elements and unreadable pages."""
    good, rejected = batch.where(F.col("reason").isNull()), batch.where(F.col("reason").isNotNull())
    bad_pages = bad_pages.select("snapshot", "page", "day", label.alias("batch")).checkpoint()
    unreadable = bad_pages.count()
    if good.isEmpty() and day is not None:
        return IngestResult(day, wrote=False)
    n_new = store_new_jobs(wh, good.select(*POSTING_COLUMNS))
    counts = count_skills(good)
    merge_counts_into(wh, counts)
    wh.replace_partitions("quarantine", rejected.select("snapshot", "page", "pos", "reason", "body", "day", label.alias("batch")), reads_table=False)
    if unreadable:
        wh.replace_partitions("unreadable_pages", bad_pages, reads_table=False)
    return IngestResult(day, wrote=True, new_jobs=n_new, rejected=rejected.count(), unreadable_pages=unreadable, skill_rows=counts.count())


def backfill_skill_counts(wh: Warehouse, items: DataFrame) -> DataFrame:
    """Count every fetched day and merge the counts into stored skills; returns the table."""
    folder, batch, _ = stage_assessed(wh, items, "backfill")
    try:
        merge_counts_into(wh, count_skills(batch.where(F.col("reason").isNull())))
    finally:
        wh.drop_stage(folder)
    return wh.read("skills")


def daily_refresh(wh: Warehouse, items: DataFrame, as_of, keep_job_days: int = 90,
                  keep_log_days: int = 365, purge_instant=None) -> RefreshResult:
    """The nightly job: table sizes, ingest of ``as_of``, job and log retention, sizes again.

    ``purge_instant`` defaults to ``as_of`` at the nightly hour (UTC). Purges take out expired
    partitions and rewrite at most the one month of logs that the purge instant divides.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if purge_instant is None:
        purge_instant = dt.datetime.combine(day, dt.time(NIGHTLY_HOUR))
    before = storage_report(wh.spark, wh_tables(wh)).collect()
    ingest = ingest_feed_day(wh, items, day)

    jobs_purged = purge_jobs(wh.read("jobs"), day, keep_job_days)[1].count()
    wh.expire("jobs", day - dt.timedelta(days=keep_job_days))
    logs_purged = purge_stored_logs(wh, purge_instant, keep_log_days)

    after = storage_report(wh.spark, wh_tables(wh)).collect()
    return RefreshResult(ingest, jobs_purged, logs_purged, before, after)


def purge_stored_logs(wh: Warehouse, instant, keep_days: int = 365) -> int:
    """Remove stored logs older than ``keep_days`` before ``instant``; returns how many there were."""
    purged = purge_logs(wh.read("api_usage_logs"), instant, keep_days)[1].count()
    if not purged:
        return 0
    month = wh.spark.range(1).select(F.trunc(F.to_date(log_cutoff(instant, keep_days)), "month")).first()[0]
    kept, expired = purge_logs(wh.read("api_usage_logs", F.col("log_month") == F.lit(month)), instant, keep_days)
    nothing_left = kept.isEmpty()
    if not nothing_left and not expired.isEmpty():
        wh.replace_partitions("api_usage_logs", kept)
    wh.expire("api_usage_logs", month + dt.timedelta(days=1) if nothing_left else month)
    return purged


def wh_tables(wh: Warehouse) -> dict[str, str]:
    """Paths of the four stored tables that exist."""
    return {n: wh.path(n) for n in ("jobs", "skills", "api_keys", "api_usage_logs") if wh.exists(n)}


def replay_jobs(existing: DataFrame, postings: DataFrame, feed_days: DataFrame,
                keep_days: int = 90) -> DataFrame:
    """The jobs table after replaying, day by day, insert-if-new then ``keep_days`` retention.

    Declarative form of the day loop. Per posting, the sorted distinct listing days (at
    most one per feed day) are folded with ``aggregate``: a listing re-inserts the posting
    when it is not stored, or when a purge removed it on an earlier feed day, which is
    when the feed day before the listing is at least ``keep_days + 1`` days after the
    stored date. The final purge keeps dates on or after ``last feed day - keep_days``
    and undated rows. A re-inserted posting takes its first version of that day.
    """
    calendar = feed_days.select("day").distinct().select(
        "day", F.lag("day").over(Window.orderBy("day")).alias("prev_feed")
    )
    last_day = feed_days.select(F.max("day")).scalar()
    calendar = broadcast_if_small(calendar, MAX_BROADCAST_DAYS)
    listings = postings.select("external_id", "day").distinct().join(calendar, "day")
    per_key = listings.groupBy("external_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "prev_feed"))).alias("listed")
    )
    stored = existing.select("external_id", F.col("scraped_at").alias("t0"),
                             F.lit(True).alias("stored"))
    keyed = per_key.join(stored, "external_id", "full")

    start = F.struct(
        F.coalesce(F.col("stored"), F.lit(False)).alias("present"),
        F.col("t0").alias("t"),
        F.lit(False).alias("inserted"),
    )

    def step(acc, x):
        purged_before = (
            acc["t"].isNotNull() & x["prev_feed"].isNotNull()
            & (x["prev_feed"] >= F.date_add(acc["t"], keep_days + 1))
        )
        still = acc["present"] & ~F.coalesce(purged_before, F.lit(False))
        return F.when(still, acc).otherwise(
            F.struct(F.lit(True).alias("present"), x["day"].alias("t"), F.lit(True).alias("inserted"))
        )

    final = keyed.select(
        "external_id",
        F.aggregate(F.coalesce(F.col("listed"), F.array().cast(
            "array<struct<day:date,prev_feed:date>>")), start, step).alias("s"),
    ).select("external_id", "s.*")
    survives = final.where(
        F.col("present") & (F.col("t").isNull() | (F.col("t") >= F.date_sub(F.lit(last_day), keep_days)))
    )
    inserted = survives.where(F.col("inserted")).select("external_id", F.col("t").alias("day"))
    versions = first_versions(
        postings.join(inserted, ["external_id", "day"], "left_semi"), key=("external_id", "day")
    )
    new_rows = as_job_rows(versions)
    kept_rows = existing.join(survives.where(~F.col("inserted")).select("external_id"),
                              "external_id", "left_semi")
    return kept_rows.unionByName(new_rows)


def replay_refresh_history(wh: Warehouse, items: DataFrame, keep_days: int = 90) -> DataFrame:
    """Replay ingest and job retention over every feed day; returns the jobs table after.

    Skills are merged for every fetched day (the same result as merging day by day, since
    each day's merge touches only that day).
    """
    folder, batch, _ = stage_assessed(wh, items, "replay")
    batch = batch.where(F.col("reason").isNull())
    try:
        replayed = replay_jobs(wh.read("jobs"), batch.select(*POSTING_COLUMNS),
                               items.select("day"), keep_days)
        wh.rewrite("jobs", replayed)
        merge_counts_into(wh, count_skills(batch))
    finally:
        wh.drop_stage(folder)
    return wh.read("jobs")

