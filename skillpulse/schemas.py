"""Declared schemas of the stored tables and the raw inputs, as Spark DDL.

Reading with an explicit schema avoids inference and pins types across files, so a
scan is the same plan whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_ITEMS = (
    "snapshot STRING, page INT, pos BIGINT, day DATE, "
    "fetched_at TIMESTAMP, landed_at TIMESTAMP, body STRING"
)

JOBS = (
    "external_id STRING, title STRING, company STRING, location STRING, remote BOOLEAN, "
    "salary_min INT, salary_max INT, currency STRING, description STRING, source STRING, "
    "url STRING, scraped_at DATE"
)

SKILLS = "skill STRING, role STRING, count BIGINT, day DATE"

API_KEYS = (
    "id BIGINT, key_hash STRING, email STRING, name STRING, created_at TIMESTAMP, "
    "last_used TIMESTAMP, is_active BOOLEAN, request_count BIGINT"
)

API_USAGE_LOGS = (
    "log_id BIGINT, key_id BIGINT, endpoint STRING, method STRING, status_code INT, "
    "response_ms INT, logged_at TIMESTAMP"
)

KEY_REGISTRATIONS = (
    "reg_id BIGINT, token STRING, email STRING, name STRING, submitted_at TIMESTAMP"
)

API_REQUESTS = (
    "request_id BIGINT, api_key STRING, endpoint STRING, method STRING, query STRING, "
    "handler_status INT, response_ms INT, requested_at TIMESTAMP, received_at TIMESTAMP"
)

KEYED_CALLS = "call_id BIGINT, key_id BIGINT, endpoint STRING, called_at TIMESTAMP"

FEED_PAGES = (
    "page_id BIGINT, snapshot STRING, day DATE, fetched_at TIMESTAMP, status INT, content STRING"
)

BOARD_LISTINGS = (
    "listing_id BIGINT, seen_on DATE, title STRING, company STRING, location STRING, remote BOOLEAN, "
    "salary_min INT, salary_max INT, description STRING, url STRING"
)

TABLE_DDL: dict[str, str] = {
    "feed_items": FEED_ITEMS,
    "jobs": JOBS,
    "skills": SKILLS,
    "api_keys": API_KEYS,
    "api_usage_logs": API_USAGE_LOGS,
    "key_registrations": KEY_REGISTRATIONS,
    "api_requests": API_REQUESTS,
    "keyed_calls": KEYED_CALLS,
    "feed_pages": FEED_PAGES,
    "board_listings": BOARD_LISTINGS,
}

# Column order of each stored table.
JOB_COLUMNS = [c.split()[0] for c in JOBS.split(", ")]
SKILL_COLUMNS = ["skill", "role", "day", "count"]
KEY_COLUMNS = [c.split()[0] for c in API_KEYS.split(", ")]
LOG_COLUMNS = [c.split()[0] for c in API_USAGE_LOGS.split(", ")]


def struct(name: str) -> StructType:
    """The StructType of a table by name."""
    return StructType.fromDDL(TABLE_DDL[name])
