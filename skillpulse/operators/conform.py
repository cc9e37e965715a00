"""Declared constraints of the four stored tables: typing, defaults and rejected rows.

A table is split into valid rows, typed and with defaults for absent columns, and
rejected rows with the first broken rule. Duplicate keys are found by a partial
aggregate over the key; the (normally tiny) set of repeated keys is checkpointed,
counted and broadcast back, so the wide rows themselves are not shuffled unless
duplicates are many. NULL keys never collide, and every row of a repeated key is
rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse import schemas
from skillpulse.functions.time import as_date, as_instant
from skillpulse.sources.tables import broadcast_if_small

# Largest set of repeated keys sent whole to every task.
MAX_BROADCAST_KEYS = 1_000_000

NULL_REQUIRED = "null_required"
DUPLICATE_KEY = "duplicate_key"

# Required (NOT NULL) columns and unique keys of each table.
REQUIRED: dict[str, list[str]] = {
    "jobs": ["title"],
    "skills": ["skill", "role", "day"],
    "api_keys": ["id", "key_hash", "email"],
    "api_usage_logs": ["endpoint"],
}
UNIQUE: dict[str, list[list[str]]] = {
    "jobs": [["external_id"]],
    "skills": [["skill", "role", "day"]],
    "api_keys": [["id"], ["key_hash"]],
    "api_usage_logs": [],
}


def _defaults(table: str, as_of) -> dict[str, Column]:
    """Values for columns absent from the input, as the table declares them."""
    today, now = as_date(as_of), as_instant(as_of)
    return {
        "jobs": {"remote": F.lit(False), "currency": F.lit("USD"), "scraped_at": today},
        "skills": {"count": F.lit(0)},
        "api_keys": {"created_at": now, "is_active": F.lit(True), "request_count": F.lit(0)},
        "api_usage_logs": {"method": F.lit("GET"), "logged_at": now},
    }[table]


def _with_absent_columns(df: DataFrame, table: str, as_of) -> DataFrame:
    defaults = _defaults(table, as_of)
    target = schemas.struct(table)
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else defaults.get(f.name, F.lit(None)))
        .cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def _repeated(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row; NULL keys are left out."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select(*key, F.lit(True).alias(f"dup_{'_'.join(key)}"))
    )


def assess_table(df: DataFrame, table: str, as_of) -> DataFrame:
    """All rows of ``table`` typed, plus ``reason`` (NULL for valid rows)."""
    typed = _with_absent_columns(df, table, as_of)
    flagged = typed
    dup_flags = []
    for key in UNIQUE[table]:
        flag = f"dup_{'_'.join(key)}"
        repeated = broadcast_if_small(_repeated(typed, key), MAX_BROADCAST_KEYS)
        flagged = flagged.join(repeated, key, "left")
        dup_flags.append(F.coalesce(F.col(flag), F.lit(False)))
    null_cond = F.lit(False)
    for c in REQUIRED[table]:
        null_cond = null_cond | F.col(c).isNull()
    reason = F.when(null_cond, F.lit(NULL_REQUIRED))
    if dup_flags:
        dup = dup_flags[0]
        for d in dup_flags[1:]:
            dup = dup | d
        reason = reason.when(dup, F.lit(DUPLICATE_KEY))
    cols = [f.name for f in schemas.struct(table).fields]
    return flagged.select(*cols, reason.alias("reason"))


def conform_table(df: DataFrame, table: str, as_of) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: valid rows in the declared layout; rejected rows with ``reason``."""
    assessed = assess_table(df, table, as_of)
    cols = [f.name for f in schemas.struct(table).fields]
    return (assessed.where(F.col("reason").isNull()).select(*cols),
            assessed.where(F.col("reason").isNotNull()))


def conform_tables(tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """``table_name, rows, rejected`` for each stored table given."""
    parts = [
        assess_table(df, name, as_of).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
