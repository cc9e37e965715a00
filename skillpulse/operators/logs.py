"""The stored usage log: retention and per-key figures.

Logs expire by instant, not by date: a row exactly ``keep_days`` before the purge
instant stays. One key can own a tenth of the log; every per-key figure is a partial
then final aggregate, so that key costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.time import as_date, as_instant, minus_days


def log_cutoff(instant, keep_days: int = 365):
    return minus_days(as_instant(instant), keep_days)


def purge_logs(logs: DataFrame, instant, keep_days: int = 365) -> tuple[DataFrame, DataFrame]:
    """``(kept, purged)``: rows logged before ``instant - keep_days`` are purged.

    Strict ``<``, so the boundary instant and rows without a time stay.
    """
    expired = F.col("logged_at") < log_cutoff(instant, keep_days)
    return logs.where(~F.coalesce(expired, F.lit(False))), logs.where(expired)


def key_usage_summary(logs: DataFrame) -> DataFrame:
    """``key_id, requests, ok, mean_ms, last_at`` per key (NULL key is one group)."""
    return logs.groupBy("key_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 200).cast("bigint").alias("ok"),
        F.avg("response_ms").alias("mean_ms"),
        F.max("logged_at").alias("last_at"),
    )


def daily_key_usage(logs: DataFrame) -> DataFrame:
    """``key_id, day, calls`` per key and UTC day; rows without a time are left out."""
    return (
        logs.where(F.col("logged_at").isNotNull())
        .groupBy("key_id", F.to_date("logged_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def purge_counts(jobs: DataFrame, logs: DataFrame, as_of, job_keep_days: int = 90,
                 log_instant=None, log_keep_days: int = 365) -> DataFrame:
    """One row, ``jobs_purged, logs_purged``: what the two retention purges would remove.

    Each count is its own conditional aggregate; the logs figure enters as a scalar
    subquery, so the two tables are never joined.
    """
    job_cutoff = F.date_sub(as_date(as_of), job_keep_days)
    logs_cut = log_cutoff(as_of if log_instant is None else log_instant, log_keep_days)
    logs_purged = logs.agg(F.count_if(F.col("logged_at") < logs_cut)).scalar()
    return jobs.agg(
        F.count_if(F.col("scraped_at") < job_cutoff).cast("bigint").alias("jobs_purged")
    ).select("jobs_purged", logs_purged.cast("bigint").alias("logs_purged"))
