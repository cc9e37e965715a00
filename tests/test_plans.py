"""Plan shape: pushdown, pruning, top-k operators and no Python in any query plan."""

from __future__ import annotations

import inspect
import math

import pytest
from pyspark.sql import functions as F

from skillpulse import catalog
from skillpulse.operators import duckdb_sql
from skillpulse.sources.tables import load
from tests.helpers import duck

READ_ONLY = [
    name for name, fn in vars(catalog).items()
    if inspect.isfunction(fn) and fn.__module__ == catalog.__name__ and not name.startswith("_")
    and name not in {"last_feed_day", "merge_skill_counts", "backfill_skill_counts",
                     "ingest_feed_day", "daily_refresh", "replay_refresh_history",
                     "process_api_requests", "ingest_feed_pages"}
]
# Searches all cuts of a series, in one small group for each skill; no column function can state that.
GROUPED_IN_PYTHON = {"demand_breaks"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert (node in plan) == (name in GROUPED_IN_PYTHON and node == "FlatMapGroupsInPandas")


def test_trending_is_top_k_over_pruned_scan(spark, small_dir):
    df = catalog.trending_skills(spark, small_dir)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<skill:string,count:int,day:date>" in plan
    assert "PushedFilters: [IsNotNull(day)" in plan


def test_top_per_role_uses_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in _plan(catalog.top_skills_per_role(spark, small_dir))


def test_approximate_daily_postings_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.day: r.postings for r in catalog.approx_daily_postings(spark, root).collect()}
    exact = dict(duck(root).sql(duckdb_sql.EXACT_DAILY_POSTINGS_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_latency_percentiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = catalog.latency_percentiles(spark, root).collect()
    values = {
        (d, e): v for d, e, v in duck(root).sql(
            "SELECT CAST(timezone('UTC', requested_at) AS DATE), endpoint, list_sort(list(response_ms)) "
            "FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) "
            "WHERE response_ms IS NOT NULL GROUP BY 1, 2").fetchall()
    }
    assert len(got) == len(values)
    for row in got:
        vals = values[(row.day, row.endpoint)]
        n = len(vals)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (row, q)


def test_storage_report_orders_by_size(spark, small_dir):
    rows = catalog.storage_report(spark, small_dir).collect()
    assert [r.table_name for r in rows] == [
        r.table_name for r in sorted(rows, key=lambda r: -r.bytes)]
    assert all(r.size.endswith(("bytes", "kB", "MB")) for r in rows)
    assert {r.table_name for r in rows} == {"jobs", "skills", "api_keys", "api_usage_logs"}


def test_pretty_size_steps(spark):
    from skillpulse.plans.storage import pretty_size
    df = spark.createDataFrame([(v,) for v in (0, 10239, 10240, 10 * 1024 * 1024, 5 * 1024 ** 4)],
                               "b bigint")
    got = [r.s for r in df.select(pretty_size(F.col("b")).alias("s")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "10 MB", "5120 GB"]


def test_salary_ranges_by_role(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.role: r for r in catalog.salary_ranges_by_role(spark, root).collect()}
    con = duck(root)
    cutoff = "(SELECT max(scraped_at) FROM jobs) - INTERVAL 90 DAY"
    rows = con.sql(
        f"SELECT {duckdb_sql.ROLE_OF_TITLE} AS role, salary_min, salary_max FROM jobs "
        f"WHERE scraped_at >= {cutoff}").fetchall()
    by_role: dict = {}
    for role, lo, hi in rows:
        by_role.setdefault(role, []).append((lo, hi))
    assert set(got) == set(by_role)
    for role, pairs in by_role.items():
        bad = [p for p in pairs if p[0] is not None and p[1] is not None and p[0] > p[1]]
        usable = [(lo if lo is not None else hi, hi if hi is not None else lo) for lo, hi in pairs
                  if (lo is not None or hi is not None) and (lo, hi) not in bad]
        row = got[role]
        assert (row.jobs, row.inconsistent, row.with_salary) == (len(pairs), len(bad), len(usable))
        if usable:
            assert row.min_salary == min(u[0] for u in usable)
            assert row.max_salary == max(u[1] for u in usable)
            mids = sorted((u[0] + u[1]) / 2 for u in usable)
            target = math.ceil(0.5 * len(mids))
            ranks = [i + 1 for i, m in enumerate(mids) if int(m) == row.median_salary]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(mids) + 1


def test_feed_rows_are_not_shuffled_for_page_readability(spark, small_dir):
    plan = _plan(catalog.read_feed(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(snapshot" not in plan


def test_count_skills_aggregates_before_shuffling(spark, small_dir):
    plan = _plan(catalog.count_skills(spark, small_dir))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_count_skills_reads_the_feed_once(spark, small_dir):
    plan = _plan(catalog.count_skills(spark, small_dir))
    assert "LeftAnti" not in plan and "- Filter" not in plan[plan.index("Generate explode"):]
