"""API keys: registration, verification of presented keys, counters and stale keys.

Only the SHA-256 of a token is stored. A presented key is stripped of Unicode white
space at both ends before hashing. Joins are on the hash (or the key id); one client key
can carry a tenth of all traffic, so per-key work is aggregated before any join, and the
request-side join relies on adaptive execution to broadcast the key table when it is
small or to split the hot key's partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse import schemas
from skillpulse.functions.text import strip_unicode_whitespace
from skillpulse.functions.time import as_instant, minus_days

# The one route that requires a key.
KEYED_ENDPOINT = "/v1/skills/trending"
KEYED_METHOD = "GET"

# Causes of a rejected keyed request.
MISSING = "missing"
INACTIVE = "inactive"
UNKNOWN = "unknown"


def token_hash(token: Column) -> Column:
    """Lower-case hex SHA-256 of the token's UTF-8 bytes."""
    return F.sha2(token, 256)


def register_keys(keys: DataFrame, registrations: DataFrame) -> DataFrame:
    """New key rows for a batch of registrations; the token itself is never kept.

    Repeated ``reg_id`` rows are one registration. A token whose hash is already stored,
    or that an earlier registration (by ``submitted_at``, then ``reg_id``) used, is dropped.
    """
    regs = registrations.dropDuplicates(["reg_id"]).withColumn("key_hash", token_hash(F.col("token")))
    first = (
        regs.groupBy("key_hash")
        .agg(F.min_by(F.struct("reg_id", "email", "name", "submitted_at"),
                      F.struct("submitted_at", "reg_id")).alias("r"))
        .select("key_hash", "r.*")
    )
    fresh = first.join(keys.select("key_hash"), "key_hash", "left_anti")
    return fresh.select(
        F.col("reg_id").alias("id"), "key_hash", "email", "name",
        F.col("submitted_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_used"),
        F.lit(True).alias("is_active"),
        F.lit(0).cast("bigint").alias("request_count"),
    ).select(*schemas.KEY_COLUMNS)


def keyed_requests(requests: DataFrame) -> DataFrame:
    """Requests to the keyed route, one row per ``request_id``."""
    return (
        requests.where((F.col("endpoint") == KEYED_ENDPOINT) & (F.col("method") == KEYED_METHOD))
        .dropDuplicates(["request_id"])
    )


def resolve_keys(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Requests with the matched stored key: ``key_id`` (active only), ``authorized``, ``reason``.

    ``reason`` is NULL for authorized requests, else missing, inactive or unknown.
    """
    hashed = requests.withColumn(
        "presented_hash", token_hash(strip_unicode_whitespace(F.col("api_key")))
    )
    stored = keys.select(
        F.col("key_hash").alias("presented_hash"),
        F.col("id").alias("matched_id"),
        F.col("is_active").alias("matched_active"),
    )
    joined = hashed.join(stored, "presented_hash", "left")
    active = F.coalesce(F.col("matched_active"), F.lit(False))
    return joined.withColumns({
        "key_id": F.when(active, F.col("matched_id")),
        "authorized": active,
        "reason": F.when(active, F.lit(None).cast("string"))
        .when(F.col("api_key").isNull(), F.lit(MISSING))
        .when(F.col("matched_id").isNotNull(), F.lit(INACTIVE))
        .otherwise(F.lit(UNKNOWN)),
    }).drop("presented_hash", "matched_id", "matched_active")


def verify_keys(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """``request_id, key_id, authorized`` for every keyed request."""
    return resolve_keys(keyed_requests(requests), keys).select("request_id", "key_id", "authorized")


def auth_failures(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """``day, reason, requests``: rejected keyed requests per UTC day and cause."""
    rejected = resolve_keys(keyed_requests(requests), keys).where(~F.col("authorized"))
    return (
        rejected.groupBy(F.to_date("requested_at").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def update_key_usage(keys: DataFrame, resolved: DataFrame) -> DataFrame:
    """Keys with ``request_count`` and ``last_used`` advanced by their authorized requests.

    ``resolved`` holds one row per request with ``key_id``, ``authorized`` and
    ``requested_at``. The per-key aggregate is partial first, so a hot key costs one row
    per map task before the join.
    """
    usage = (
        resolved.where(F.col("authorized"))
        .groupBy(F.col("key_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("requested_at").alias("latest"))
    )
    return advance_keys(keys, usage)


def advance_keys(keys: DataFrame, usage: DataFrame) -> DataFrame:
    """Keys moved on by ``usage``: one row per key ``id`` with its requests ``n`` and ``latest`` time."""
    joined = keys.join(usage, "id", "left")
    return joined.select(
        "id", "key_hash", "email", "name", "created_at",
        F.greatest(F.col("last_used"), F.col("latest")).alias("last_used"),
        "is_active",
        (F.coalesce(F.col("request_count"), F.lit(0))
         + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("request_count"),
    )


def usage_log_rows(resolved: DataFrame) -> DataFrame:
    """One usage-log row per authorized request whose handler returned 200."""
    ok = resolved.where(F.col("authorized") & (F.col("handler_status") == 200))
    return ok.select(
        F.col("request_id").alias("log_id"), "key_id",
        F.lit(KEYED_ENDPOINT).alias("endpoint"), F.lit(KEYED_METHOD).alias("method"),
        F.lit(200).alias("status_code"), F.col("response_ms").cast("int").alias("response_ms"),
        F.col("requested_at").alias("logged_at"),
    ).select(*schemas.LOG_COLUMNS)


def append_usage_logs(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """The usage-log rows a batch of raw requests produces."""
    return usage_log_rows(resolve_keys(keyed_requests(requests), keys))


def detach_deleted_keys(logs: DataFrame, keys: DataFrame) -> DataFrame:
    """Logs with ``key_id`` cleared where no stored key has that id."""
    known = keys.select(F.col("id").alias("key_id")).distinct().withColumn("known", F.lit(True))
    return logs.join(known, "key_id", "left").select(
        "log_id",
        F.when(F.col("known"), F.col("key_id")).alias("key_id"),
        "endpoint", "method", "status_code", "response_ms", "logged_at",
    )


def dormant_keys(keys: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Active keys never used or last used before ``as_of - days``."""
    cutoff = minus_days(as_instant(as_of), days)
    stale = F.col("last_used").isNull() | (F.col("last_used") < cutoff)
    return keys.where(F.col("is_active") & stale).select(
        "id", "email", "created_at", "last_used", "request_count"
    )
