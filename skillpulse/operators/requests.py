"""The raw request log: deduplication, parameter parsing, batch answers and usage figures.

The log is shipped at least once, so every figure first reduces it to one row per
``request_id`` (copies are identical, so any copy will do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.text import like_escape_column
from skillpulse.operators.keys import KEYED_ENDPOINT, keyed_requests, resolve_keys
from skillpulse.sources.tables import broadcast_if_small

# Endpoint parameter defaults and accepted ranges.
DEFAULT_DAYS, MIN_DAYS, MAX_DAYS = 4, 1, 52
DEFAULT_LIMIT, MIN_LIMIT, MAX_LIMIT = 15, 1, 50

_INT_TEXT = r"^[+-]?[0-9]+$"

# Largest set of stored role labels matched against request role texts by broadcast.
MAX_BROADCAST_ROLES = 100_000


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def _decode(text: Column) -> Column:
    """URL form decoding: ``+`` is a space and ``%XX`` a UTF-8 byte; bad escapes stay as is."""
    return F.coalesce(F.try_url_decode(text), F.regexp_replace(text, r"\+", " "))


def query_param(query: Column, name: str) -> Column:
    """Decoded value of the last ``name=`` pair in a URL query; NULL if the name is absent."""
    pairs = F.transform(
        F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: p != ""),
        lambda p: F.struct(
            _decode(F.substring_index(p, "=", 1)).alias("k"),
            _decode(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)).alias("v"),
        ),
    )
    named = F.filter(pairs, lambda kv: kv["k"] == name)
    return F.try_element_at(named, F.lit(-1))["v"]


def _int_param(value: Column, default: int) -> Column:
    text = F.trim(value)
    parsed = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    return F.when(value.isNull(), F.lit(default)).otherwise(parsed)


def parse_trending_requests(requests: DataFrame) -> DataFrame:
    """``request_id, role, days, row_limit, valid`` for each trending request.

    ``role`` is NULL when absent or empty; ``days`` comes from ``weeks`` (the endpoint's
    lookback in days), default 4, valid 1-52; ``row_limit`` from ``limit``, default 15,
    valid 1-50. A value that is not an integer gives NULL and an invalid request.
    """
    trending = dedupe_requests(requests.where(F.col("endpoint") == KEYED_ENDPOINT))
    parsed = trending.select(
        "request_id",
        F.col("query"),
    ).select(
        "request_id",
        F.nullif(query_param(F.col("query"), "role"), F.lit("")).alias("role"),
        _int_param(query_param(F.col("query"), "weeks"), DEFAULT_DAYS).alias("days"),
        _int_param(query_param(F.col("query"), "limit"), DEFAULT_LIMIT).alias("row_limit"),
    )
    valid = (
        F.col("days").between(MIN_DAYS, MAX_DAYS) & F.col("row_limit").between(MIN_LIMIT, MAX_LIMIT)
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def _like_pattern(text: Column) -> Column:
    """``%text%`` with backslash escapes reduced as for literal filters."""
    return F.concat(F.lit("%"), like_escape_column(text), F.lit("%"))


def answer_trending_requests(requests: DataFrame, keys: DataFrame, skills: DataFrame,
                             max_limit: int = MAX_LIMIT) -> DataFrame:
    """``request_id, rank, skill, count``: every authorized, valid trending request answered.

    Each request asks for the ranking over ``day >= as_of - days`` (no upper bound) among
    roles matching its text, where ``as_of`` is the request's UTC date. Only the window
    start and the role text matter, so answers are computed once per distinct
    ``(start, role text)``:

    1. per stored ``(role, skill)``, suffix sums of the daily counts (sum, non-null
       count) are spread over every calendar day back to the previous stored day, so a
       window start finds its totals with one equi-join on ``(role, day)``;
    2. each distinct role text is matched against the stored role labels (a set the
       labeller keeps to nine; broadcast after a size check) and the matching roles'
       suffixes are summed per skill;
    3. a per-combination ``row_number`` keeps the top ``max_limit``, and the requests
       join back on the combination, keeping ranks up to their own limit.

    The request side is never aggregated against raw counts, so the cost is the
    number of requests plus the (small) count history times the distinct starts.
    """
    resolved = resolve_keys(keyed_requests(requests), keys).where(F.col("authorized"))
    params = parse_trending_requests(requests).where(F.col("valid"))
    asks = resolved.select("request_id", "requested_at").join(params, "request_id").select(
        "request_id",
        F.date_sub(F.to_date("requested_at"), F.col("days")).alias("start"),
        F.coalesce(F.col("role"), F.lit("")).alias("role_text"),
        "row_limit",
    )

    first_day = skills.select(F.min("day")).scalar()
    timeline = Window.partitionBy("role", "skill").orderBy(F.col("day").desc())
    daily = skills.groupBy("role", "skill", "day").agg(
        F.sum("count").alias("total"), F.count("count").alias("nonnull")
    )
    suffix = daily.select(
        "role", "skill", "day",
        F.sum("total").over(timeline).alias("total"),
        F.sum("nonnull").over(timeline).alias("nonnull"),
        F.lead("day").over(timeline).alias("prev_day"),
    )
    spread = suffix.select(
        "role", "skill", "total", "nonnull",
        F.explode(F.sequence(
            F.coalesce(F.date_add("prev_day", 1), F.lit(first_day)), F.col("day")
        )).alias("from_day"),
    )

    roles = broadcast_if_small(skills.select("role").distinct(), MAX_BROADCAST_ROLES)
    texts = asks.select("role_text").distinct().withColumn("pattern", _like_pattern(F.col("role_text")))
    role_match = texts.join(
        roles,
        (F.col("role_text") == "") | F.expr("lower(role) LIKE lower(pattern)"),
    ).select("role_text", "role")
    combos = asks.select("start", "role_text").distinct().join(role_match, "role_text")
    totals = (
        combos.join(spread, (combos["role"] == spread["role"])
                    & (F.greatest(combos["start"], F.lit(first_day)) == spread["from_day"]))
        .groupBy("start", "role_text", "skill")
        .agg(F.sum("total").alias("total"), F.sum("nonnull").alias("nonnull"))
        .select("start", "role_text", "skill",
                F.when(F.col("nonnull") > 0, F.col("total")).cast("bigint").alias("count"))
    )
    ranking = Window.partitionBy("start", "role_text").orderBy(
        F.col("count").desc_nulls_first(), F.col("skill")
    )
    ranked = totals.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= max_limit)
    return (
        asks.join(ranked, ["start", "role_text"])
        .where(F.col("rank") <= F.col("row_limit"))
        .select("request_id", F.col("rank").cast("int").alias("rank"), "skill", "count")
    )


def endpoint_daily_usage(requests: DataFrame) -> DataFrame:
    """``day, endpoint, requests, errors, mean_ms`` over every deduplicated request."""
    return (
        dedupe_requests(requests)
        .groupBy(F.to_date("requested_at").alias("day"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("handler_status") >= 500).cast("bigint").alias("errors"),
            F.avg("response_ms").alias("mean_ms"),
        )
    )


def latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``day, endpoint, p50_ms, p95_ms, p99_ms``: approximate response-time percentiles.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``), merged map-side, so a hot endpoint never gathers its values.
    """
    q = F.percentile_approx("response_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        dedupe_requests(requests).where(F.col("response_ms").isNotNull())
        .groupBy(F.to_date("requested_at").alias("day"), "endpoint")
        .agg(q.alias("q"))
        .select("day", "endpoint",
                F.col("q")[0].cast("int").alias("p50_ms"),
                F.col("q")[1].cast("int").alias("p95_ms"),
                F.col("q")[2].cast("int").alias("p99_ms"))
    )
