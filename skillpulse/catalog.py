"""Named reports and jobs over a folder of landed tables (``<root>/<table>.parquet``).

Each function takes ``(spark, root)`` plus keyword parameters and returns a DataFrame.
Read-only reports stay lazy. Jobs that change stored tables (ingest, merges, retention,
accounting) copy the landed tables into a fresh warehouse under the session's
``spark.checkpoint.dir``, run there, and return the changed table read back, so the
landed inputs are never modified.

Reporting dates default to the data: the skills reports use the last stored day, the
job reports the last first-seen date, and the nightly jobs the last fetched feed day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators import calls as call_ops
from skillpulse.operators import conform as conform_ops
from skillpulse.operators import counts as count_ops
from skillpulse.operators import demand
from skillpulse.operators import feed_report
from skillpulse.operators import history
from skillpulse.operators import jobs as job_ops
from skillpulse.operators import keys as key_ops
from skillpulse.operators import listings as listing_ops
from skillpulse.operators import logs as log_ops
from skillpulse.operators import outlook
from skillpulse.operators import pay
from skillpulse.operators import postings as posting_ops
from skillpulse.operators import requests as request_ops
from skillpulse.operators import trends
from skillpulse.plans import accounting, boards, ingest
from skillpulse.plans.storage import storage_report as _storage_report
from skillpulse.plans.warehouse import Warehouse
from skillpulse.session import work_folder
from skillpulse.sources import feed as feed_src
from skillpulse.sources.tables import load, table_path

_log = logging.getLogger(__name__)

STORED_TABLES = ("jobs", "skills", "api_keys", "api_usage_logs")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table."""
    return load(spark, root, name)


def _text_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Stored jobs for reports that search their titles and descriptions."""
    return load(spark, root, "jobs")


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return posting_ops.normalize_postings(_t(spark, root, "feed_items"))


def last_feed_day(spark: SparkSession, root: str) -> dt.date:
    """The last day with a fetch in the landed feed (one value)."""
    return load(spark, root, "feed_items").agg(F.max("day")).first()[0]


def _nightly_instant(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(ingest.NIGHTLY_HOUR))


def _warehouse(spark: SparkSession, root: str, tables=STORED_TABLES) -> Warehouse:
    wh = Warehouse(spark, work_folder(spark, "warehouse"))
    return wh.seed({name: _t(spark, root, name) for name in tables})


def _added(wh: Warehouse, root: str, table: str, key: str) -> DataFrame:
    """Rows of a stored table whose key the landed one lacks, in its declared columns."""
    rows = wh.read(table)
    return rows.join(_t(wh.spark, root, table).select(key), key, "left_anti").select(rows.columns)


# -- feed -------------------------------------------------------------------------------

def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed elements kept for ingest: JSON objects with a position key, from readable pages."""
    return feed_src.read_feed(_t(spark, root, "feed_items"))


def unreadable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages dropped whole because one of their bodies is not valid JSON."""
    return feed_src.unreadable_pages(_t(spark, root, "feed_items"))


def normalize_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every storable feed element in the stored job layout, with the feed's defaults."""
    return _postings(spark, root)


def reject_postings(spark: SparkSession, root: str) -> DataFrame:
    """Feed elements that cannot be stored, each with its first failing check."""
    return posting_ops.reject_postings(_t(spark, root, "feed_items"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed elements per fetch day and reason, to watch feed quality."""
    return feed_report.quarantine_summary(
        posting_ops.reject_postings(_t(spark, root, "feed_items"), with_body=True))


def hiring_trend_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings listed per company per week over the fetched feed."""
    return job_ops.hiring_trend_by_company(_postings(spark, root))


def salary_trend_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Weekly postings and approximate median salary per skill over the fetched feed."""
    return demand.salary_trend_by_skill(_postings(spark, root))


def untracked_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that fetched postings carry but the skill vocabulary misses."""
    return demand.untracked_tags(_t(spark, root, "feed_items"))


def feed_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed page: size, readability, kept and rejected elements, lateness."""
    return feed_report.feed_snapshot_report(_t(spark, root, "feed_items"))


def classify_roles(spark: SparkSession, root: str) -> DataFrame:
    """The role of every stored job, from the ordered title rules."""
    return posting_ops.classify_roles(_text_jobs(spark, root))


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary skills each stored job's description mentions."""
    return posting_ops.extract_skills(_text_jobs(spark, root))


def count_skills(spark: SparkSession, root: str) -> DataFrame:
    """Daily (skill, role) posting counts from the fetched feed."""
    return count_ops.count_feed_skills(_t(spark, root, "feed_items"))


def insert_new_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Store the first version of every fetched posting not yet stored; returns the jobs added."""
    wh = _warehouse(spark, root, ("jobs",))
    ingest.store_new_jobs(wh, _postings(spark, root))
    return _added(wh, root, "jobs", "external_id")


def new_postings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Postings first listed each day and not already stored."""
    return job_ops.new_postings_per_day(_t(spark, root, "jobs"), _postings(spark, root))


def role_postings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings listed each day per role."""
    labelled = _postings(spark, root).withColumn("role", posting_ops.role_of(F.col("title")))
    return job_ops.role_postings_per_day(labelled)


def approx_daily_postings(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct postings listed each day (HyperLogLog++)."""
    return job_ops.approx_daily_postings(_postings(spark, root))


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each fetched posting, with the snapshots between which it was valid."""
    return history.posting_history(_postings(spark, root))


def posting_survival(spark: SparkSession, root: str) -> DataFrame:
    """The estimated share of postings that stay listed beyond each age, by role."""
    return history.posting_survival(_postings(spark, root))


# -- stored jobs ------------------------------------------------------------------------

def purge_jobs(spark: SparkSession, root: str, as_of=None, keep_days: int = 90) -> DataFrame:
    """Stored jobs that survive the job retention of the nightly run; logs how many go."""
    day = as_of or last_feed_day(spark, root)
    kept, purged = job_ops.purge_jobs(_t(spark, root, "jobs"), day, keep_days)
    _log.info("jobs removed: %s", purged.count())
    return kept


def recent_jobs(spark: SparkSession, root: str, skill: str | None = "python",
                role: str | None = "data engineer", limit: int = 20) -> DataFrame:
    """Newest stored jobs mentioning a skill, optionally for one role."""
    return job_ops.recent_jobs(_text_jobs(spark, root), skill=skill, role=role, limit=limit)


def skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Skills that stored jobs mention together, and how much more often than by chance."""
    return demand.skill_pairs(_text_jobs(spark, root))


def job_count_by_skill(spark: SparkSession, root: str, as_of="2026-08-31", days: int = 30) -> DataFrame:
    """Stored jobs per vocabulary skill first seen within the lookback."""
    return job_ops.job_count_by_skill(_text_jobs(spark, root), as_of, days)


def salary_ranges_by_role(spark: SparkSession, root: str, as_of=None, days: int = 90
                          ) -> DataFrame:
    """Advertised salary ranges per role over stored jobs first seen in the lookback."""
    jobs = _text_jobs(spark, root)
    as_of = jobs.select(F.max("scraped_at")).scalar() if as_of is None else as_of
    return job_ops.salary_ranges_by_role(jobs, as_of, days)


# -- a second job board -----------------------------------------------------------------

def reposted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Listings that show the same job as an earlier one under a new id."""
    return listing_ops.reposted_jobs(_t(spark, root, "board_listings"))


def ingest_second_board(spark: SparkSession, root: str) -> DataFrame:
    """Add the board's listings of jobs not yet known to the stored jobs; returns the jobs added."""
    wh = _warehouse(spark, root, ("jobs",))
    boards.ingest_second_board(wh, _t(spark, root, "board_listings"))
    return _added(wh, root, "jobs", "external_id")


def skill_pay_premium(spark: SparkSession, root: str) -> DataFrame:
    """What each skill adds to advertised pay within the same role."""
    return pay.skill_pay_premium(_t(spark, root, "board_listings"))


def estimate_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Pay to expect for listings without a salary; logs the error on held-out days beside the median's."""
    listings = _t(spark, root, "board_listings")
    estimates = pay.estimate_salaries(listings)
    tested = pay.estimate_error(listings, estimates).first()
    _log.info("estimates for %s listings: mean error %s, that of the median %s", *tested)
    return estimates


def salary_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    """The salary estimates' mean error on held-out days, beside that of the median."""
    listings = _t(spark, root, "board_listings")
    return pay.estimate_error(listings, pay.estimate_salaries(listings))


# -- stored skill counts ----------------------------------------------------------------

def filter_skill_counts(spark: SparkSession, root: str, as_of=None, days: int = 30,
                        role: str | None = "data", skill: str | None = "go") -> DataFrame:
    """Stored counts in the lookback whose role and skill match the given texts."""
    out = trends.filter_skill_counts(_t(spark, root, "skills"), as_of, days, role=role, skill=skill)
    return out.select("skill", "role", "day", "count")


def trending_skills(spark: SparkSession, root: str, as_of=None, days: int = 4,
                    role: str | None = None, limit: int = 15) -> DataFrame:
    """The API ranking: top skills over a short lookback, all roles."""
    return trends.trending_skills(_t(spark, root, "skills"), as_of, days, role, limit)


def trending_skills_for_role(spark: SparkSession, root: str, as_of=None, days: int = 30,
                             role: str | None = "data", limit: int = 15) -> DataFrame:
    """The API ranking for roles matching a text."""
    return trends.trending_skills(_t(spark, root, "skills"), as_of, days, role, limit)


def trending_skills_dashboard(spark: SparkSession, root: str, as_of=None, days: int = 30,
                              role: str | None = None, limit: int = 20) -> DataFrame:
    """The dashboard ranking: top 20 skills over 30 days."""
    return trends.trending_skills(_t(spark, root, "skills"), as_of, days, role, limit,
                                  total_name="total")


def skill_trend(spark: SparkSession, root: str, skill: str = "go", as_of=None,
                days: int = 30) -> DataFrame:
    """Daily demand series for skills matching a text."""
    return trends.skill_trend(_t(spark, root, "skills"), skill, as_of, days)


def weekly_skill_trend(spark: SparkSession, root: str, skill: str = "python", as_of=None,
                       days: int = 180) -> DataFrame:
    """Weekly (Monday-based) demand series for skills matching a text."""
    return trends.weekly_skill_trend(_t(spark, root, "skills"), skill, as_of, days)


def skill_trend_all_skills(spark: SparkSession, root: str) -> DataFrame:
    """Every stored skill's full daily series, summed over roles."""
    return trends.skill_trend_all_skills(_t(spark, root, "skills"))


def skill_demand_change(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Each skill's total in the last ``days`` days against the ``days`` days before."""
    return trends.skill_demand_change(_t(spark, root, "skills"), as_of, days)


def skills_by_role(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Summed count of every skill within every role over the lookback."""
    return trends.skills_by_role(_t(spark, root, "skills"), as_of, days)


def top_skills_per_role(spark: SparkSession, root: str, as_of=None, days: int = 30,
                        n: int = 8) -> DataFrame:
    """The n highest-total skills within each role."""
    return trends.top_skills_per_role(skills_by_role(spark, root, as_of, days), n)


def role_skill_matrix(spark: SparkSession, root: str, as_of=None, days: int = 30,
                      n: int = 8) -> DataFrame:
    """Per-role top lists pivoted to one row per skill and a column per role."""
    return trends.role_skill_matrix(top_skills_per_role(spark, root, as_of, days, n))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Four all-time headline figures: jobs, active keys, log rows, distinct skills."""
    return trends.summary_stats(*[_t(spark, root, n) for n in
                                  ("jobs", "api_keys", "api_usage_logs", "skills")])


def forecast_skill_demand(spark: SparkSession, root: str, as_of="2026-09-10", horizon: int = 30) -> DataFrame:
    """Expected daily mentions of each tracked skill; logs the backtest error beside a plain mean's."""
    skills = _t(spark, root, "skills")
    tested = outlook.forecast_error(skills, as_of, horizon).first()
    _log.info("backtest over %s values: error %s, that of the last seven days' mean %s", tested["values"], tested["error"], tested["error_of_mean"])
    return outlook.forecast_skill_demand(skills, as_of, horizon)


def forecast_error(spark: SparkSession, root: str, as_of="2026-09-10", horizon: int = 30) -> DataFrame:
    """The forecast's absolute error over the backtest days, beside that of the last seven days' mean."""
    return outlook.forecast_error(_t(spark, root, "skills"), as_of, horizon)


def demand_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The days on which demand for a skill moved to a new level."""
    return outlook.demand_breaks(_t(spark, root, "skills"))


# -- keys, requests and logs ------------------------------------------------------------

def register_keys(spark: SparkSession, root: str) -> DataFrame:
    """Store the keys that a registration batch creates, as hashes; returns them."""
    wh = _warehouse(spark, root, ("api_keys",))
    accounting.register_new_keys(wh, _t(spark, root, "key_registrations"))
    return _added(wh, root, "api_keys", "key_hash")


def verify_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed request resolved to an active key id, or unauthorized."""
    return key_ops.verify_keys(_t(spark, root, "api_requests"), _t(spark, root, "api_keys"))


def auth_failures(spark: SparkSession, root: str) -> DataFrame:
    """Rejected keyed requests per day and cause."""
    return key_ops.auth_failures(_t(spark, root, "api_requests"), _t(spark, root, "api_keys"))


def update_key_usage(spark: SparkSession, root: str) -> DataFrame:
    """Key table with counters and last-used times advanced by the request log."""
    resolved = key_ops.resolve_keys(key_ops.keyed_requests(_t(spark, root, "api_requests")),
                                    _t(spark, root, "api_keys"))
    return key_ops.update_key_usage(_t(spark, root, "api_keys"), resolved)


def append_usage_logs(spark: SparkSession, root: str) -> DataFrame:
    """Store a usage-log row for each authorized, successful keyed request; returns the rows added."""
    wh = _warehouse(spark, root, ("api_keys", "api_usage_logs"))
    accounting.append_usage_logs(wh, _t(spark, root, "api_requests"))
    return _added(wh, root, "api_usage_logs", "log_id")


def detach_deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Usage logs with references to deleted keys cleared."""
    return key_ops.detach_deleted_keys(_t(spark, root, "api_usage_logs"), _t(spark, root, "api_keys"))


def dormant_keys(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Active keys unused for the given number of days."""
    as_of = as_of or last_feed_day(spark, root)
    return key_ops.dormant_keys(_t(spark, root, "api_keys"), as_of, days)


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log reduced to one row per request id."""
    return request_ops.dedupe_requests(_t(spark, root, "api_requests"))


def parse_trending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of each trending request, checked as the endpoint does."""
    return request_ops.parse_trending_requests(_t(spark, root, "api_requests"))


def answer_trending_requests(spark: SparkSession, root: str) -> DataFrame:
    """The ranking each authorized, valid trending request received."""
    return request_ops.answer_trending_requests(
        _t(spark, root, "api_requests"), _t(spark, root, "api_keys"), _t(spark, root, "skills"))


def endpoint_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and mean latency per endpoint and day."""
    return request_ops.endpoint_daily_usage(_t(spark, root, "api_requests"))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint and day."""
    return request_ops.latency_percentiles(_t(spark, root, "api_requests"))


def key_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each key's calls in sessions that end with a pause of 30 minutes."""
    return call_ops.key_sessions(_t(spark, root, "keyed_calls"))


def burst_requests(spark: SparkSession, root: str) -> DataFrame:
    """The calls with which a key exceeds 60 calls in a sliding minute."""
    return call_ops.burst_requests(_t(spark, root, "keyed_calls"))


def purge_logs(spark: SparkSession, root: str, instant=None, keep_days: int = 365) -> DataFrame:
    """Usage-log rows that survive the log retention of the nightly run; logs how many go."""
    instant = instant or _nightly_instant(last_feed_day(spark, root))
    kept, purged = log_ops.purge_logs(_t(spark, root, "api_usage_logs"), instant, keep_days)
    _log.info("usage logs removed: %s", purged.count())
    return kept


def purge_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many jobs and log rows the two retention purges remove."""
    day = as_of or last_feed_day(spark, root)
    return log_ops.purge_counts(_t(spark, root, "jobs"), _t(spark, root, "api_usage_logs"), day,
                                log_instant=_nightly_instant(day))


def key_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-key totals from the usage log."""
    return log_ops.key_usage_summary(_t(spark, root, "api_usage_logs"))


def daily_key_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls per key per day from the usage log."""
    return log_ops.daily_key_usage(_t(spark, root, "api_usage_logs"))


def conform_tables(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows read and rows rejected by the declared constraints, per stored table."""
    day = as_of or last_feed_day(spark, root)
    tables = {n: spark.read.parquet(table_path(root, n)) for n in STORED_TABLES}
    return conform_ops.conform_tables(tables, day)


def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Size of each stored table, largest first, in readable units."""
    return _storage_report(spark, {n: table_path(root, n) for n in STORED_TABLES})


# -- jobs that change stored tables -----------------------------------------------------

def merge_skill_counts(spark: SparkSession, root: str, day="2026-09-05") -> DataFrame:
    """Merge the fetched counts of ``day`` into stored skills; returns the whole table."""
    wh = _warehouse(spark, root, ("skills",))
    items = _t(spark, root, "feed_items").where(F.col("day") == F.lit(dt.date.fromisoformat(str(day))))
    labelled = posting_ops.label_postings(posting_ops.normalize_postings(items))
    ingest.merge_counts_into(wh, count_ops.count_skills(labelled))
    return wh.read("skills").select("skill", "role", "day", "count")


def backfill_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every fetched day merged into stored skills; the table after."""
    wh = _warehouse(spark, root, ("skills",))
    return ingest.backfill_skill_counts(wh, _t(spark, root, "feed_items")).select(
        "skill", "role", "day", "count")


def ingest_feed_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ingest one fetched day; returns that day's skill rows after the merge."""
    day = as_of or last_feed_day(spark, root)
    wh = _warehouse(spark, root, ("jobs", "skills"))
    ingest.ingest_feed_day(wh, load(spark, root, "feed_items"), day)
    return wh.read("skills").where(F.col("day") == F.lit(day)).select("skill", "role", "day", "count")


def ingest_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all downloaded pages as received; returns the jobs that this adds."""
    wh = _warehouse(spark, root, ("jobs", "skills"))
    ingest.ingest_feed_pages(wh, _t(spark, root, "feed_pages"))
    return _added(wh, root, "jobs", "external_id")


def daily_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The nightly job for ``as_of``; returns the jobs table after it."""
    day = as_of or last_feed_day(spark, root)
    wh = _warehouse(spark, root)
    ingest.daily_refresh(wh, load(spark, root, "feed_items"), day)
    return wh.read("jobs")


def replay_refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Jobs table after replaying ingest and retention day by day over the feed."""
    wh = _warehouse(spark, root, ("jobs", "skills"))
    return ingest.replay_refresh_history(wh, _t(spark, root, "feed_items"))


def process_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Account the whole request log as one batch; returns the key table after it."""
    wh = _warehouse(spark, root, ("api_keys", "api_usage_logs"))
    accounting.process_api_requests(wh, _t(spark, root, "api_requests"))
    return accounting.current_keys(wh)


def feed_trending_skills(spark: SparkSession, root: str, role: str | None = "data engineer",
                         days: int = 30, limit: int = 15) -> DataFrame:
    """Top skills for a role over the last ``days`` of the fetched feed's own daily counts.

    The days are picked by the fetch day of the landed rows, before any body is parsed.
    """
    last = last_feed_day(spark, root)
    items = _t(spark, root, "feed_items").where(F.col("day") >= F.lit(last - dt.timedelta(days=days)))
    counts = count_ops.count_feed_skills(items)
    return trends.trending_skills(counts, last, days, role, limit)
