"""How API keys use the service over time: sessions of activity, and bursts of calls.

A heavy client can hold a large part of all calls, so neither operator orders all calls of a
key in one task. They are first worked on by key and stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def keyed_calls(calls: DataFrame) -> DataFrame:
    """Calls with a key, each once however often it was shipped."""
    return calls.where("key_id is not null").dropDuplicates(["call_id"])


def _sessions(rows: DataFrame, groups: list[str], gap_seconds: int) -> DataFrame:
    """Unite what lies less than the gap apart within each group: ``started_at, ended_at, calls``."""
    ordered = Window.partitionBy(*groups).orderBy("started_at", "ended_at")
    since = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(ordered))
    opens = F.coalesce(since >= gap_seconds * _MICROS, F.lit(True)).cast("int")
    numbered = rows.withColumn("opens", opens).withColumn("session", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*groups, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("calls").alias("calls")).drop("session")


def key_sessions(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``key_id, started_at, ended_at, calls``: a session ends where a key pauses for the gap or longer.

    The calls of each day give the day's sessions. Those of neighbouring days, a few rows for
    each key, are then united where the pause between them is short enough.
    """
    single = keyed_calls(calls).select("key_id", F.to_date("called_at").alias("day"), F.col("called_at").alias("started_at"),
                                       F.col("called_at").alias("ended_at"), F.lit(1).cast("bigint").alias("calls"))
    daily = _sessions(single, ["key_id", "day"], gap_minutes * 60).drop("day")
    return _sessions(daily, ["key_id"], gap_minutes * 60)


def burst_requests(calls: DataFrame, limit: int = 60, seconds: int = 60, stretch_seconds: int = 3600) -> DataFrame:
    """Calls with which a key exceeds ``limit`` calls in a sliding window: ``call_id, key_id, called_at, calls_in_minute``.

    A call counts from its instant until just before the window's length has passed: it adds one
    when it is made and takes one away when it leaves the window, so one running sum over these
    events gives every window's count. A key's time is cut into stretches, and a call near the
    end of one also adds to the next.
    """
    if stretch_seconds < seconds:
        raise ValueError("a stretch must be at least as long as the window")
    at, length = F.unix_micros("called_at"), seconds * _MICROS

    def stretch(instant):
        return F.floor(instant / F.lit(stretch_seconds * _MICROS))

    def event(instant, where, change, is_call):
        return F.struct(where.alias("stretch"), instant.alias("at"), F.lit(change).alias("change"), F.lit(is_call).alias("is_call"))

    carried = F.when(stretch(at) != stretch(at + length), event(at, stretch(at + length), 1, False))
    events = F.array_compact(F.array(event(at, stretch(at), 1, True), event(at + length, stretch(at + length), -1, False), carried))
    exploded = keyed_calls(calls).select("call_id", "key_id", "called_at", F.explode(events).alias("e")).select("call_id", "key_id", "called_at", "e.*")
    until = Window.partitionBy("key_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = exploded.withColumn("calls_in_minute", F.sum("change").over(until).cast("bigint"))
    return counted.where(F.col("is_call") & (F.col("calls_in_minute") > limit)).select("call_id", "key_id", "called_at", "calls_in_minute")
