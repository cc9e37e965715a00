"""API accounting jobs: registering keys and applying a batch of requests.

The request log is shipped at least once and a batch may be replayed, yet each request counts
once. A batch is applied in three writes, each of which gives the same tables when it is repeated:

1. usage logs are appended for log ids not yet stored;
2. the batch's requests are appended to ``applied_requests`` unless they are there already;
3. the daily totals in ``key_usage`` are counted anew from ``applied_requests`` for the batch's days.

So a batch that stopped anywhere is made whole by running it again, alone or within another one.
``api_keys`` keeps the counters a key started with; :func:`current_keys` adds the totals. All
look-ups read only the days (or months) that the batch has requests of.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.operators.keys import advance_keys, keyed_requests, register_keys, resolve_keys, usage_log_rows
from skillpulse.plans.warehouse import Warehouse


@dataclass
class AccountingResult:
    applied: int
    authorized: int
    logged: int
    unauthorized: dict[str, int]


def register_new_keys(wh: Warehouse, registrations: DataFrame) -> DataFrame:
    """Append the keys a registration batch creates; returns the new rows."""
    folder, new_keys = wh.stage(register_keys(wh.read("api_keys"), registrations), "new-keys")
    try:
        wh.append("api_keys", new_keys)
    finally:
        wh.drop_stage(folder)
    ids = registrations.select(F.col("reg_id").alias("id")).distinct()
    return wh.read("api_keys").where(F.col("request_count") == 0).join(ids, "id", "left_semi")


def current_keys(wh: Warehouse) -> DataFrame:
    """The key table with ``request_count`` and ``last_used`` advanced by all applied requests."""
    usage = wh.read("key_usage").groupBy(F.col("key_id").alias("id")).agg(
        F.sum("requests").alias("n"), F.max("latest").alias("latest"))
    return advance_keys(wh.read("api_keys"), usage)


def process_api_requests(wh: Warehouse, requests: DataFrame) -> AccountingResult:
    """Authenticate a request batch, append its usage logs and advance key counters."""
    requests = requests.withColumn("day", F.to_date("requested_at"))
    days = [r["day"] for r in requests.select("day").distinct().collect()]
    keyed = keyed_requests(requests)
    on_days = F.col("day").isin(days)
    fresh = keyed.join(wh.read("applied_requests", on_days).select("request_id"), "request_id", "left_anti")
    folder, resolved = wh.stage(resolve_keys(fresh, wh.read("api_keys")).select(
        "request_id", "key_id", "authorized", "reason", "handler_status", "response_ms",
        "requested_at", "day"), "requests")
    try:
        logged = _append_logs(wh, resolved, sorted({day.replace(day=1) for day in days}))
        wh.append("applied_requests", resolved)
        _count_usage(wh, on_days)
        outcomes = {r["reason"]: r["count"] for r in resolved.groupBy("reason").count().collect()}
    finally:
        wh.drop_stage(folder)
    authorized = outcomes.pop(None, 0)
    return AccountingResult(authorized + sum(outcomes.values()), authorized, logged, outcomes)


def append_usage_logs(wh: Warehouse, requests: DataFrame) -> int:
    """Store the usage logs of a request batch, without counting it for the keys; returns how many are new."""
    resolved = resolve_keys(keyed_requests(requests), wh.read("api_keys"))
    months = resolved.select(F.trunc(F.to_date("requested_at"), "month").alias("month")).distinct()
    return _append_logs(wh, resolved, [row["month"] for row in months.collect()])


def _append_logs(wh: Warehouse, resolved: DataFrame, months: list) -> int:
    """Store the usage logs of resolved requests that are not stored yet; returns their number."""
    stored = wh.read("api_usage_logs", F.col("log_month").isin(months)).select("log_id")
    folder, new_logs = wh.stage(usage_log_rows(resolved).join(stored, "log_id", "left_anti"), "new-logs")
    try:
        wh.append("api_usage_logs", new_logs)
        return new_logs.count()
    finally:
        wh.drop_stage(folder)


def _count_usage(wh: Warehouse, on_days) -> None:
    """Set the daily totals per key of the given days from the applied requests."""
    authorized = wh.read("applied_requests", on_days).where(F.col("key_id").isNotNull())
    wh.replace_partitions("key_usage", authorized.groupBy("day", "key_id").agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("latest")), reads_table=False)
