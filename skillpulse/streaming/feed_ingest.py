"""Feed ingest as a stream: pages are counted into their own day as they land, late ones too.

Each micro-batch is applied by ``foreachBatch`` with writes keyed by the batch id, so a
batch replayed after a restart (Spark re-runs the last uncommitted epoch with the same
id) rewrites the same partitions instead of adding to them:

1. the batch's pages are parsed once; their per-page ``(skill, role)`` counts are stored
   in ``page_counts`` under ``(day, batch)``;
2. every day the batch touches is recounted from its stored page counts (small partial
   sums, never the raw pages) and merged into the counts that ``skills`` had before the stream
   first touched the day; only those days are rewritten. So a page that turns out unreadable when
   a later part of it lands takes its counts back;
3. postings of the batch whose id is not stored become new jobs;
4. rejected elements and unreadable pages of the batch are quarantined under
   ``(day, batch)``.

A page lands whole within one file, so a micro-batch holds whole pages and the
readability rule holds per batch. Counts depend only on which pages have landed, not
on the order or batching, so the final table equals the batch backfill over all pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillpulse import schemas
from skillpulse.operators.counts import counts_from_pages, merge_skill_counts, page_counts
from skillpulse.operators.jobs import insert_new_jobs
from skillpulse.operators.postings import POSTING_COLUMNS
from skillpulse.plans.ingest import stage_assessed
from skillpulse.plans.warehouse import Warehouse


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Landed feed-item files under ``path`` read as a stream."""
    reader = spark.readStream.schema(schemas.FEED_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _rebuild_days(wh: Warehouse, days: list[dt.date], counts: DataFrame) -> None:
    """Set the stored counts of days to those from before the stream, with ``counts`` merged in."""
    touched = F.col("day").isin(days)
    kept = {r["day"] for r in wh.read("starting_counts", touched).select("day").distinct().collect()}
    fresh = [day for day in days if day not in kept]
    if fresh:
        marks = wh.spark.createDataFrame([(None, None, None, day) for day in fresh], schemas.SKILLS)
        wh.replace_partitions("starting_counts", wh.read("skills", F.col("day").isin(fresh)).unionByName(marks), reads_table=False)
    start = wh.read("starting_counts", touched).where("skill is not null")
    merged = merge_skill_counts(start, counts).checkpoint()
    wh.replace_partitions("skills", merged, reads_table=False)
    filled = {r["day"] for r in merged.select("day").distinct().collect()}
    wh.clear_days("skills", [day for day in days if day not in filled])


def apply_feed_batch(wh: Warehouse, batch: DataFrame, batch_id: str) -> None:
    """Apply one micro-batch of landed feed rows (see the module notes)."""
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    if not days:
        return
    folder, assessed, unreadable = stage_assessed(wh, batch, "stream")
    try:
        good = assessed.where(F.col("reason").isNull())
        wh.replace_partitions("page_counts", page_counts(good).withColumn("batch", F.lit(batch_id)),
                              reads_table=False)
        # a page may arrive in several files: its parts add up, and one bad part drops it all
        bad_pages = wh.read("unreadable_pages").select("snapshot", "page").unionByName(
            unreadable.select("snapshot", "page")).distinct()
        pages = (
            wh.read("page_counts").where(F.col("day").isin(days))
            .groupBy("skill", "role", "day", "snapshot", "page").agg(F.sum("n").alias("n"))
            .join(bad_pages, ["snapshot", "page"], "left_anti")
        )
        _rebuild_days(wh, days, counts_from_pages(pages))

        new_folder, new_jobs = wh.stage(
            insert_new_jobs(wh.read("jobs"), good.select(*POSTING_COLUMNS)), "stream-jobs")
        try:
            wh.append("jobs", new_jobs)
        finally:
            wh.drop_stage(new_folder)

        label = F.lit(batch_id).alias("batch")
        wh.replace_partitions("quarantine", assessed.where(F.col("reason").isNotNull()).select(
            "snapshot", "page", "pos", "reason", "body", "day", label), reads_table=False)
        bad = unreadable.join(batch.select("snapshot", "page", "day").distinct(),
                              ["snapshot", "page"])
        wh.replace_partitions("unreadable_pages", bad.select("snapshot", "page", "day", label),
                              reads_table=False)
    finally:
        wh.drop_stage(folder)


def start_feed_ingest(wh: Warehouse, stream: DataFrame, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; progress is kept in ``checkpoint`` for restarts."""
    writer = (
        stream.writeStream
        .foreachBatch(lambda df, epoch: apply_feed_batch(wh, df, str(epoch)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
