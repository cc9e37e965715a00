"""Hand-built cases for the rules that are easy to get wrong.

All rows here are made up for the tests: titles, texts, feed elements, keys and
tokens are invented and correspond to no real posting or credential.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from skillpulse import schemas
from skillpulse.functions.text import WHITESPACE_CHARS, like_escape
from skillpulse.operators import counts, jobs, keys, logs, postings, trends
from skillpulse.sources import feed

D = dt.date

ROLE_CASES = [
    ("Senior Data Engineer", "data engineer"),
    ("MLOps Lead", "ml engineer"),
    ("Head of Data Science", "data scientist"),
    ("Analytics Engineer", "data analyst"),
    ("Back-End Developer", "backend engineer"),
    ("Front End Developer", "frontend engineer"),
    ("SRE", "devops"),
    ("Full-Stack Developer", "fullstack"),
    ("Product Designer", "other"),
    ("Frontend Software Engineer", "backend engineer"),
    ("Swedish Translator", "backend engineer"),
    ("Machine Learning Data Engineer", "data engineer"),
    ("Site Reliability Engineer", "other"),
    # '.' matches a carriage return but not a line feed.
    ("Back\rEnd", "backend engineer"),
    ("Back\nEnd", "other"),
    ("FULLSTACK", "fullstack"),
    ("Dаta Engineer", "other"),  # Cyrillic 'а' is a look-alike, not a match
]

SKILL_CASES = [
    ("Python, python and SQL", ["python", "sql"]),
    ("JavaScript with Node.js", ["javascript", "node"]),
    ("PySpark on MySQL", ["mysql", "pyspark"]),
    ("PostgreSQL, golang, nodejs", []),
    ("our go-to person", ["go"]),
    ("<li>Power BI</li> scikit-learn", ["scikit-learn", "power bi"]),
    ("égo python3 aws_cdk", []),
    ("power  bi and power-bi", []),
    ("JAVA/Scala; RUST", ["java", "scala", "rust"]),
    ("dbt·airflow", ["airflow", "dbt"]),
]


def test_roles(spark):
    df = spark.createDataFrame([(str(i), t) for i, (t, _) in enumerate(ROLE_CASES)],
                               "external_id string, title string")
    got = {r.external_id: r.role for r in postings.classify_roles(df).collect()}
    assert [got[str(i)] for i in range(len(ROLE_CASES))] == [r for _, r in ROLE_CASES]


def test_skills(spark):
    rows = [(str(i), t) for i, (t, _) in enumerate(SKILL_CASES)] + [("null", None)]
    df = spark.createDataFrame(rows, "external_id string, description string")
    got = {r.external_id: r.s for r in df.select(
        "external_id", postings.skills_of(F.col("description")).alias("s")).collect()}
    assert [got[str(i)] for i in range(len(SKILL_CASES))] == [s for _, s in SKILL_CASES]
    assert got["null"] is None
    exploded = postings.extract_skills(df).where(F.col("external_id") == "0").collect()
    assert sorted(r.skill for r in exploded) == ["python", "sql"]


def test_skill_search_reads_a_text_once(spark, capsys):
    df = spark.range(1).select(F.col("id").cast("string").alias("description")).distinct()
    df.select(postings.skills_of(F.col("description"))).explain()
    plan = capsys.readouterr().out
    # Spark evaluates what stands in a lambda or behind a condition again for each use
    assert "lambda" not in plan and "isnotnull(description" not in plan


def _page(spark, elements, snapshot="2024-01-30T020000Z", page=0, day=D(2024, 1, 30),
          raw=False, landed_hours=0):
    fetched = dt.datetime(day.year, day.month, day.day, 2)
    rows = [
        (snapshot, page, i, day, fetched, fetched + dt.timedelta(hours=landed_hours),
         e if raw else json.dumps(e))
        for i, e in enumerate(elements)
    ]
    return spark.createDataFrame(rows, schemas.FEED_ITEMS)


FEED_EXAMPLE = [
    {"legal": "notice"}, 7,
    {"id": 1, "position": "Data Engineer", "description": "Python", "tags": ["sql"], "salary_min": 0},
    {"id": 1, "position": "Data Engineer", "description": "Python again", "location": None},
    {"position": "SRE", "tags": ["aws"], "location": ""},
    {"id": 2, "position": None},
    {"id": 3, "position": "SRE", "description": None},
]


def test_feed_example(spark):
    items = _page(spark, FEED_EXAMPLE)
    assert [r.pos for r in feed.read_feed(items).orderBy("pos").collect()] == [2, 3, 4, 5, 6]
    rejected = {r.pos: r.reason for r in postings.reject_postings(items).collect()}
    assert rejected == {5: "null_title", 6: "null_description"}

    normalized = postings.normalize_postings(items)
    empty_jobs = spark.createDataFrame([], schemas.JOBS)
    new = {r.external_id: r for r in jobs.insert_new_jobs(empty_jobs, normalized).collect()}
    assert set(new) == {"remoteok-1", "remoteok-"}
    assert new["remoteok-1"].description == "Python sql"
    assert new["remoteok-1"].location == "Remote"
    assert new["remoteok-1"].salary_min is None
    assert new["remoteok-1"].currency == "USD"
    assert new["remoteok-1"].scraped_at == D(2024, 1, 30)
    assert new["remoteok-"].description == " aws"
    assert new["remoteok-"].location == ""

    got = {(r.skill, r.role): r["count"]
           for r in counts.count_skills(postings.label_postings(normalized)).collect()}
    assert got == {("python", "data engineer"): 2, ("sql", "data engineer"): 1, ("aws", "devops"): 1}


def test_unreadable_page_gives_nothing(spark):
    good = _page(spark, [{"id": 1, "position": "SRE"}], page=0)
    bad = _page(spark, ['{"id": 2, "position": "SRE"}', '{"id": 3, "posi'], page=1, raw=True)
    items = good.unionByName(bad)
    assert [(r.page, r.pos) for r in feed.read_feed(items).collect()] == [(0, 0)]
    assert [(r.snapshot, r.page) for r in feed.unreadable_pages(items).collect()] == [
        ("2024-01-30T020000Z", 1)]


def test_field_rules(spark):
    elements = [
        {"id": 10, "position": "A", "salary_min": "0", "salary_max": ""},
        {"id": "11", "position": "B", "salary_min": 120000, "salary_max": None},
        {"id": None, "position": " C ", "company": None, "url": None},
        {"position": "D", "salary_min": "competitive"},
        {"position": "E", "salary_max": 5_000_000_000},
        {"position": "F", "tags": ["sql", None]},
        {"position": "G", "tags": "sql"},
        {"position": "H", "tags": None},
        {"position": "I", "tags": []},
        {"position": 5},
        {"position": "J", "salary_min": 55000.0, "salary_max": 1.5},
    ]
    items = _page(spark, elements)
    rows = {r.pos: r for r in postings.assessed_feed(items).collect()}
    assert rows[0].reason is None and rows[0].salary_min == 0 and rows[0].salary_max is None
    assert rows[0].external_id == "remoteok-10"
    assert rows[1].salary_min == 120000 and rows[1].external_id == "remoteok-11"
    assert rows[2].external_id == "remoteok-None" and rows[2].title == " C "
    assert rows[2].company is None and rows[2].url is None and rows[2].location == "Remote"
    assert rows[2].description == " "
    assert rows[3].reason == "bad_salary"
    assert rows[4].reason == "bad_salary"
    assert rows[5].reason == "bad_tags"
    assert rows[6].reason == "bad_tags"
    assert rows[7].reason == "bad_tags"
    assert rows[8].reason is None and rows[8].description == " "
    assert rows[9].reason == "null_title"
    assert rows[10].reason == "bad_salary"


def test_first_version_kept_and_stored_never_changed(spark):
    day1 = _page(spark, [{"id": 7, "position": "Old title"}, {"id": 8, "position": "X"}],
                 snapshot="2024-01-29T020000Z", day=D(2024, 1, 29))
    day2 = _page(spark, [{"id": 7, "position": "New title"}, {"id": 9, "position": "Y"}])
    stored = spark.createDataFrame(
        [("remoteok-8", "Stored", None, None, True, None, None, "USD", " ", "remoteok", "", None)],
        schemas.JOBS)
    new = jobs.insert_new_jobs(stored, postings.normalize_postings(day1.unionByName(day2)))
    got = {r.external_id: (r.title, r.scraped_at) for r in new.collect()}
    assert got == {"remoteok-7": ("Old title", D(2024, 1, 29)), "remoteok-9": ("Y", D(2024, 1, 30))}


def _skills(spark, rows):
    return spark.createDataFrame(rows, "skill string, role string, count bigint, day date")


def test_same_day_merge(spark):
    stored = _skills(spark, [("python", "data engineer", 5, D(2024, 1, 30)),
                             ("sql", "data engineer", 2, D(2024, 1, 30))])
    batch = _skills(spark, [("python", "data engineer", 3, D(2024, 1, 30))])
    once = counts.merge_skill_counts(stored, batch)
    twice = counts.merge_skill_counts(once, batch)
    for merged in (once, twice):
        assert {(r.skill, r["count"]) for r in merged.collect()} == {("python", 3), ("sql", 2)}


def test_lookback_is_inclusive_and_open_ended(spark):
    s = _skills(spark, [("python", "devops", 1, D(2024, 1, d)) for d in (25, 26, 30, 31)])
    days = sorted(r.day.day for r in trends.filter_skill_counts(s, "2024-01-30", 4).collect())
    assert days == [26, 30, 31]


def test_trend_substring_and_wildcards(spark):
    s = _skills(spark, [("go", "devops", 1, D(2024, 1, 30)), ("django", "devops", 2, D(2024, 1, 30)),
                        ("mongodb", "devops", 4, D(2024, 1, 30)), ("rust", "devops", 8, D(2024, 1, 30))])
    assert trends.skill_trend(s, "go", "2024-01-30", 30).collect()[0].total == 7
    assert trends.skill_trend(s, "GO", "2024-01-30", 30).collect()[0].total == 7
    assert trends.skill_trend(s, "r_st", "2024-01-30", 30).collect()[0].total == 8
    assert trends.filter_skill_counts(s, "2024-01-30", 30, role="").count() == 4
    assert like_escape(r"a\b") == "ab" and like_escape("50%") == "50%"


def test_null_counts(spark):
    s = _skills(spark, [("a", "devops", None, D(2024, 1, 30)), ("b", "devops", 3, D(2024, 1, 30)),
                        ("b", "other", None, D(2024, 1, 30))])
    ranked = [(r.rank, r.skill, r["count"]) for r in
              trends.trending_skills(s, "2024-01-30", 4).orderBy("rank").collect()]
    assert ranked == [(1, "a", None), (2, "b", 3)]


def test_top_eight_and_pivot(spark):
    day = D(2024, 1, 30)
    rows = [(f"s{i}", "devops", 5, day) for i in range(9)] + [("s8", "fullstack", 2, day)]
    by_role = trends.skills_by_role(_skills(spark, rows), day, 30)
    top = trends.top_skills_per_role(by_role, 8)
    devops = [r.skill for r in top.where(F.col("role") == "devops").orderBy("rank").collect()]
    assert devops == [f"s{i}" for i in range(8)]
    matrix = {r.skill: r for r in trends.role_skill_matrix(top).collect()}
    assert matrix["s8"].devops == 0 and matrix["s8"].fullstack == 2
    assert matrix["s0"].devops == 5 and matrix["s0"].other == 0
    assert list(trends.role_skill_matrix(top).columns)[1:] == [
        "data_engineer", "ml_engineer", "data_scientist", "data_analyst", "backend_engineer",
        "frontend_engineer", "devops", "fullstack", "other"]


def test_job_retention(spark):
    rows = [(f"remoteok-{i}", "t", None, None, True, None, None, "USD", " ", "remoteok", "", d)
            for i, d in enumerate([D(2023, 10, 31), D(2023, 11, 1), None])]
    df = spark.createDataFrame(rows, schemas.JOBS)
    kept, purged = jobs.purge_jobs(df, "2024-01-30", 90)
    assert [r.scraped_at for r in purged.collect()] == [D(2023, 10, 31)]
    assert kept.count() + purged.count() == df.count()


def test_log_retention_by_instant(spark):
    rows = [(1, 1, "/x", "GET", 200, 5, dt.datetime(2023, 1, 30, 11, 59, 59)),
            (2, 1, "/x", "GET", 200, 5, dt.datetime(2023, 1, 30, 12, 0, 0)),
            (3, 1, "/x", "GET", 200, 5, None)]
    df = spark.createDataFrame(rows, schemas.API_USAGE_LOGS)
    kept, purged = logs.purge_logs(df, "2024-01-30 12:00:00", 365)
    assert [r.log_id for r in purged.collect()] == [1]
    assert sorted(r.log_id for r in kept.collect()) == [2, 3]


def _sha(token: str) -> str:
    return hashlib.sha256(token.encode()).hexdigest()


@pytest.fixture()
def key_table(spark):
    # Made-up tokens for the test only.
    rows = [(1, _sha("tok-active"), "a@example.com", None, dt.datetime(2024, 1, 1), None, True, 0),
            (2, _sha("tok-inactive"), "b@example.com", None, dt.datetime(2024, 1, 1),
             dt.datetime(2024, 1, 29), False, 4)]
    return spark.createDataFrame(rows, schemas.API_KEYS)


def _requests(spark, keys_sent):
    t0 = dt.datetime(2024, 1, 30, 9)
    rows = [(i, k, "/v1/skills/trending", "GET", "", 200, 10, t0 + dt.timedelta(minutes=i),
             t0 + dt.timedelta(minutes=i)) for i, k in enumerate(keys_sent)]
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def test_key_check(spark, key_table):
    sent = ["tok-active\n", "　tok-active \t", "tok-inactive", "tok-unknown", None, "",
            "TOK-ACTIVE"]
    reqs = _requests(spark, sent)
    verified = {r.request_id: (r.key_id, r.authorized) for r in keys.verify_keys(reqs, key_table).collect()}
    assert verified == {0: (1, True), 1: (1, True), 2: (None, False), 3: (None, False),
                        4: (None, False), 5: (None, False), 6: (None, False)}
    reasons = {r.reason: r.requests for r in keys.auth_failures(reqs, key_table).collect()}
    assert reasons == {"inactive": 1, "unknown": 3, "missing": 1}
    resolved = keys.resolve_keys(keys.keyed_requests(reqs), key_table)
    updated = {r.id: r for r in keys.update_key_usage(key_table, resolved).collect()}
    assert updated[1].request_count == 2
    assert updated[1].last_used == dt.datetime(2024, 1, 30, 9, 1)
    assert updated[2].request_count == 4 and updated[2].last_used == dt.datetime(2024, 1, 29)
    assert len(WHITESPACE_CHARS) == 29


def test_repeated_requests_count_once(spark, key_table):
    reqs = _requests(spark, ["tok-active", "tok-active"])
    twice = reqs.unionByName(reqs)
    resolved = keys.resolve_keys(keys.keyed_requests(twice), key_table)
    assert {r.id: r.request_count for r in keys.update_key_usage(key_table, resolved).collect()}[1] == 2
    assert keys.append_usage_logs(twice, key_table).count() == 2


def test_deleted_key_detached(spark, key_table):
    rows = [(1, 1, "/x", "GET", 200, 5, dt.datetime(2024, 1, 1)),
            (2, 99, "/x", "GET", 200, 5, dt.datetime(2024, 1, 1)),
            (3, None, "/x", "GET", 200, 5, dt.datetime(2024, 1, 1))]
    logs_df = spark.createDataFrame(rows, schemas.API_USAGE_LOGS)
    got = {r.log_id: r.key_id for r in keys.detach_deleted_keys(logs_df, key_table).collect()}
    assert got == {1: 1, 2: None, 3: None}


def test_registration(spark, key_table):
    regs = spark.createDataFrame(
        [(10, "tok-new", "c@example.com", None, dt.datetime(2024, 1, 2)),
         (10, "tok-new", "c@example.com", None, dt.datetime(2024, 1, 2)),
         (11, "tok-active", "d@example.com", "D", dt.datetime(2024, 1, 3)),
         (12, "tok-new", "e@example.com", "", dt.datetime(2024, 1, 4))],
        schemas.KEY_REGISTRATIONS)
    new = keys.register_keys(key_table, regs).collect()
    assert [(r.id, r.key_hash, r.is_active, r.request_count, r.last_used) for r in new] == [
        (10, _sha("tok-new"), True, 0, None)]
    assert "token" not in keys.register_keys(key_table, regs).columns


def test_raw_feed_pages(spark, scratch):
    import os
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/2024-01-30T020000Z-0.json", "w") as fh:
        json.dump(FEED_EXAMPLE, fh)
    with open(f"{folder}/2024-01-30T020000Z-1.json", "w") as fh:
        fh.write('[{"id": 5, "position": "SRE"}, {"id": 6, "posi')  # a truncated download
    with open(f"{folder}/2024-01-30T020000Z-2.json", "w") as fh:
        json.dump({"position": "not an array"}, fh)
    with open(f"{folder}/2024-01-30T020000Z-3.json", "w") as fh:
        fh.write("[]")
    items = feed.read_feed_pages(spark, f"{folder}/*.json")
    pages = {(r.snapshot, r.page, r.day) for r in items.collect()}
    assert pages == {("2024-01-30T020000Z", 0, D(2024, 1, 30)), ("2024-01-30T020000Z", 1, D(2024, 1, 30))}
    kept = feed.read_feed(items).orderBy("pos").collect()
    assert [(r.page, r.pos) for r in kept] == [(0, 2), (0, 3), (0, 4), (0, 5), (0, 6)]
    normalized = {r.pos: r for r in postings.normalize_postings(items).collect()}
    assert normalized[2].description == "Python sql" and normalized[4].external_id == "remoteok-"


def test_conform_table_splits_rows(spark):
    from skillpulse.operators import conform
    # Made-up stored rows: a repeated id, a null title, and no currency or remote column.
    rows = [("remoteok-1", "A", D(2024, 1, 1)), ("remoteok-1", "B", D(2024, 1, 2)),
            ("remoteok-2", None, D(2024, 1, 2)), (None, "C", None), (None, "D", None),
            ("remoteok-3", "E", D(2024, 1, 3))]
    df = spark.createDataFrame(rows, "external_id string, title string, scraped_at date")
    valid, rejected = conform.conform_table(df, "jobs", "2024-01-30")
    assert sorted(r.title for r in valid.collect()) == ["C", "D", "E"]
    assert {r.currency for r in valid.collect()} == {"USD"} and {r.remote for r in valid.collect()} == {False}
    assert valid.columns == schemas.JOB_COLUMNS
    assert {(r.title, r.reason) for r in rejected.collect()} == {
        ("A", "duplicate_key"), ("B", "duplicate_key"), (None, "null_required")}
    assert rejected.count() == 3


def test_trending_request_parameters(spark):
    from skillpulse.operators import requests as request_ops
    # Made-up request log rows for the test.
    queries = {
        1: "",
        2: "role=data%20engineer&weeks=7&limit=5",
        3: "role=data+scientist&role=ml",
        4: "role=&weeks=abc",
        5: "weeks=0&limit=100",
        6: "limit=50&weeks=52&role=%25",
        7: None,
        8: "weeks= 9 &limit",
    }
    t0 = dt.datetime(2024, 1, 30, 9)
    rows = [(i, "k", "/v1/skills/trending", "GET", q, 200, 5, t0, t0) for i, q in queries.items()]
    rows.append((2, "k", "/v1/skills/trending", "GET", queries[2], 200, 5, t0, t0))  # shipped twice
    df = spark.createDataFrame(rows, schemas.API_REQUESTS)
    got = {r.request_id: (r.role, r.days, r.row_limit, r.valid)
           for r in request_ops.parse_trending_requests(df).collect()}
    assert got == {
        1: (None, 4, 15, True),
        2: ("data engineer", 7, 5, True),
        3: ("ml", 4, 15, True),
        4: (None, None, 15, False),
        5: (None, 0, 100, False),
        6: ("%", 52, 50, True),
        7: (None, 4, 15, True),
        8: (None, 9, None, False),
    }
