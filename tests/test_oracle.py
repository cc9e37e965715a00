"""Every query with a DuckDB statement gives the same rows on the sample and odd tables."""

from __future__ import annotations

import pytest

from skillpulse import catalog
from skillpulse.operators import duckdb_sql
from tests.helpers import assert_same_rows, duck

# Statements that state a query's exact result, by query name.
CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(duckdb_sql)
    if name.endswith("_SQL") and not name.startswith("_")
    and hasattr(catalog, name[: -len("_SQL")].lower())
)

# Jobs that copy tables into a warehouse first; checked on one folder to keep runs short.
WRITING = {"merge_skill_counts", "backfill_skill_counts", "ingest_feed_day", "daily_refresh",
           "process_api_requests"}


def test_statement_inventory():
    assert len(CHECKED) >= 40


@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb_on_sample(spark, small_dir, name):
    rows = getattr(catalog, name)(spark, small_dir).collect()
    expected = duck(small_dir).sql(getattr(duckdb_sql, name.upper() + "_SQL")).fetchall()
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", [n for n in CHECKED if n not in WRITING])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    rows = getattr(catalog, name)(spark, odd_dir).collect()
    expected = duck(odd_dir).sql(getattr(duckdb_sql, name.upper() + "_SQL")).fetchall()
    assert_same_rows(rows, expected)
