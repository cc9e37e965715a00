"""DuckDB statements that compute the same results as the operators, for cross-checks.

Each constant is one self-contained query over the landed tables registered as views
under their own names (``feed_items``, ``jobs``, ``skills``, ``api_keys``,
``api_usage_logs``, ``key_registrations``, ``api_requests``). Parameters are the
operators' defaults over the bundled sample tables. They state each result the plain
relational way, so the Spark plans can be compared with an independent engine.

Dialect notes: DuckDB's ``lower`` maps U+0130 to a plain ``i`` where full Unicode
lower-casing gives ``i`` plus a combining dot, so titles and descriptions get that one
replacement first; RE2 has no look-arounds, so whole words use explicit edges; sums are
cast back from HUGEINT; dates of instants are taken in UTC.
"""

from __future__ import annotations

import re

from skillpulse import vocabulary

_LOWER_FIX = "lower(replace({col}, 'İ', 'i̇'))"
_EDGE_BEFORE = r"(^|[^\p{L}\p{N}_])"
_EDGE_AFTER = r"($|[^\p{L}\p{N}_])"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _role_case(col: str) -> str:
    lowered = _LOWER_FIX.format(col=col)
    whens = " ".join(
        f"WHEN regexp_matches({lowered}, {_quote(p)}) THEN {_quote(r)}"
        for r, p in vocabulary.ROLE_RULES
    )
    return f"(CASE {whens} ELSE {_quote(vocabulary.OTHER_ROLE)} END)"


def _skills_list(col: str) -> str:
    lowered = _LOWER_FIX.format(col=col)
    items = ", ".join(
        f"CASE WHEN regexp_matches({lowered}, {_quote(_EDGE_BEFORE + re.escape(s) + _EDGE_AFTER)}) "
        f"THEN {_quote(s)} END"
        for s in vocabulary.SKILLS
    )
    return f"(CASE WHEN {col} IS NOT NULL THEN list_filter([{items}], lambda x: x IS NOT NULL) END)"


ROLE_OF_TITLE = _role_case("title")
SKILLS_OF_DESCRIPTION = _skills_list("description")


def _salary_ok(k: str) -> str:
    t, s = f"t_{k}", f"s_{k}"
    return (
        f"({t} IS NULL OR {t} = 'NULL'"
        f" OR ({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (TRY_CAST({s} AS DOUBLE) = 0"
        f" OR (TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE))"
        f" AND TRY_CAST(TRY_CAST({s} AS DOUBLE) AS INTEGER) IS NOT NULL)))"
        f" OR ({t} = 'VARCHAR' AND ({s} = '' OR (regexp_full_match({s}, '[+-]?[0-9]+')"
        f" AND TRY_CAST({s} AS INTEGER) IS NOT NULL))))"
    )


def _salary_value(k: str) -> str:
    t, s = f"t_{k}", f"s_{k}"
    return (
        f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN"
        f" (CASE WHEN TRY_CAST({s} AS DOUBLE) = 0 THEN NULL"
        f" ELSE TRY_CAST(TRY_CAST({s} AS DOUBLE) AS INTEGER) END)"
        f" WHEN {t} = 'VARCHAR' AND {s} <> '' THEN TRY_CAST({s} AS INTEGER) END)"
    )


# Kept feed elements (readable pages, objects with a position key), then every check.
FEED_CTES = f"""
pages AS (
  SELECT snapshot, page, bool_and(json_valid(body)) AS readable
  FROM feed_items GROUP BY snapshot, page
),
kept AS (
  SELECT f.snapshot, f.page, f.pos, f.day, f.body,
         CAST(CASE WHEN json_valid(f.body) THEN f.body END AS JSON) AS j
  FROM feed_items f JOIN pages p ON f.snapshot = p.snapshot AND f.page = p.page
  WHERE p.readable
),
elements AS (
  SELECT * FROM kept
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.position') IS NOT NULL
),
typed AS (
  SELECT snapshot, page, pos, day, body, j,
         json_type(j, '$.id') AS t_id, json_type(j, '$.position') AS t_pos,
         json_type(j, '$.description') AS t_desc, json_type(j, '$.tags') AS t_tags,
         json_type(j, '$.salary_min') AS t_min, json_type(j, '$.salary_max') AS t_max,
         json_extract_string(j, '$.salary_min') AS s_min,
         json_extract_string(j, '$.salary_max') AS s_max
  FROM elements
),
assessed AS (
  SELECT snapshot, page, pos, day, body,
    CASE
      WHEN t_pos IS DISTINCT FROM 'VARCHAR' THEN 'null_title'
      WHEN t_desc = 'NULL' THEN 'null_description'
      WHEN t_tags IS NOT NULL AND (t_tags <> 'ARRAY'
           OR len(list_filter(json_extract(j, '$.tags[*]'), lambda x: json_type(x) <> 'VARCHAR')) > 0)
        THEN 'bad_tags'
      WHEN NOT ({_salary_ok('min')} AND {_salary_ok('max')}) THEN 'bad_salary'
    END AS reason,
    'remoteok-' || CASE WHEN t_id IS NULL THEN '' WHEN t_id = 'NULL' THEN 'None'
                        WHEN t_id = 'BOOLEAN' THEN CASE WHEN json_extract_string(j, '$.id') = 'true'
                                                        THEN 'True' ELSE 'False' END
                        ELSE json_extract_string(j, '$.id') END AS external_id,
    json_extract_string(j, '$.position') AS title,
    CASE WHEN json_type(j, '$.company') IS NULL THEN '' ELSE json_extract_string(j, '$.company') END
      AS company,
    CASE WHEN json_type(j, '$.location') IS NULL THEN 'Remote'
         ELSE json_extract_string(j, '$.location') END AS location,
    TRUE AS remote,
    {_salary_value('min')} AS salary_min,
    {_salary_value('max')} AS salary_max,
    coalesce(json_extract_string(j, '$.description'), '') || ' '
      || coalesce(array_to_string(json_extract_string(j, '$.tags[*]'), ' '), '') AS description,
    'remoteok' AS source,
    CASE WHEN json_type(j, '$.url') IS NULL THEN '' ELSE json_extract_string(j, '$.url') END AS url
  FROM typed
),
postings AS (
  SELECT snapshot, page, pos, day, external_id, title, company, location, remote,
         salary_min, salary_max, description, source, url
  FROM assessed WHERE reason IS NULL
)"""

_LABELLED = f"""labelled AS (
  SELECT *, {ROLE_OF_TITLE} AS role, {SKILLS_OF_DESCRIPTION} AS skills FROM postings
)"""

_COUNTS = f"""{_LABELLED},
per_snapshot AS (
  SELECT skill, role, day, snapshot, count(*) AS n
  FROM (SELECT role, day, snapshot, unnest(skills) AS skill FROM labelled)
  GROUP BY skill, role, day, snapshot
),
counts AS (
  SELECT skill, role, day, CAST(arg_max(n, snapshot) AS BIGINT) AS count
  FROM per_snapshot GROUP BY skill, role, day
)"""

READ_FEED_SQL = f"WITH {FEED_CTES} SELECT snapshot, page, pos, day, body FROM elements"

NORMALIZE_POSTINGS_SQL = f"WITH {FEED_CTES} SELECT * FROM postings"

REJECT_POSTINGS_SQL = (
    f"WITH {FEED_CTES} SELECT snapshot, page, pos, reason FROM assessed WHERE reason IS NOT NULL"
)

COUNT_SKILLS_SQL = f"WITH {FEED_CTES}, {_COUNTS} SELECT skill, role, day, count FROM counts"

_FIRST_VERSIONS = """firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY day, snapshot, page, pos) AS rn
    FROM postings) WHERE rn = 1
)"""

INSERT_NEW_JOBS_SQL = f"""WITH {FEED_CTES}, {_FIRST_VERSIONS}
SELECT external_id, title, company, location, remote, salary_min, salary_max, 'USD' AS currency,
       description, source, url, day AS scraped_at
FROM firsts WHERE external_id NOT IN (SELECT external_id FROM jobs)"""

NEW_POSTINGS_PER_DAY_SQL = f"""WITH {FEED_CTES}
SELECT day, count(*) AS new_postings FROM (
  SELECT external_id, min(day) AS day FROM postings GROUP BY external_id)
WHERE external_id NOT IN (SELECT external_id FROM jobs)
GROUP BY day"""

ROLE_POSTINGS_PER_DAY_SQL = f"""WITH {FEED_CTES}
SELECT day, role, count(DISTINCT external_id) AS postings
FROM (SELECT day, external_id, {ROLE_OF_TITLE} AS role FROM postings)
GROUP BY day, role"""

EXACT_DAILY_POSTINGS_SQL = f"""WITH {FEED_CTES}
SELECT day, count(DISTINCT external_id) AS postings FROM postings GROUP BY day"""

FEED_SNAPSHOT_REPORT_SQL = f"""WITH {FEED_CTES},
page_rows AS (
  SELECT snapshot, page, max(day) AS day, count(*) AS elements, bool_and(json_valid(body)) AS readable,
         bool_or(landed_at > fetched_at + INTERVAL 24 HOUR) AS late
  FROM feed_items GROUP BY snapshot, page
),
page_kept AS (
  SELECT snapshot, page, count(*) AS kept, count(reason) AS rejected FROM assessed
  GROUP BY snapshot, page
)
SELECT r.snapshot, r.page, r.day, r.elements, r.readable,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS kept, CAST(coalesce(k.rejected, 0) AS BIGINT) AS rejected,
       r.late
FROM page_rows r LEFT JOIN page_kept k ON r.snapshot = k.snapshot AND r.page = k.page"""

CLASSIFY_ROLES_SQL = f"SELECT external_id, {ROLE_OF_TITLE} AS role FROM jobs"

EXTRACT_SKILLS_SQL = f"""SELECT external_id, skill FROM (
  SELECT external_id, unnest({SKILLS_OF_DESCRIPTION}) AS skill FROM jobs)"""

RECENT_JOBS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, external_id) AS INTEGER)
         AS rank, external_id, title, company, role, scraped_at
FROM (SELECT external_id, title, company, scraped_at, {ROLE_OF_TITLE} AS role,
             {SKILLS_OF_DESCRIPTION} AS skills FROM jobs)
WHERE role = 'data engineer' AND list_contains(skills, 'python')
ORDER BY scraped_at DESC NULLS LAST, external_id
LIMIT 20"""

JOB_COUNT_BY_SKILL_SQL = f"""WITH vocab AS (
  SELECT unnest([{', '.join(_quote(s) for s in vocabulary.SKILLS)}]) AS skill
),
recent AS (
  SELECT {SKILLS_OF_DESCRIPTION} AS skills FROM jobs
  WHERE scraped_at >= DATE '2026-08-31' - INTERVAL 30 DAY
)
SELECT v.skill, CAST(count(r.skills) AS BIGINT) AS jobs
FROM vocab v LEFT JOIN recent r ON list_contains(r.skills, v.skill)
GROUP BY v.skill"""

BACKFILL_SKILL_COUNTS_SQL = f"""WITH {FEED_CTES}, {_COUNTS}
SELECT skill, role, day, count FROM counts
UNION ALL
SELECT s.skill, s.role, s.day, CAST(s.count AS BIGINT) FROM skills s
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.skill = s.skill AND c.role = s.role AND c.day = s.day)"""

MERGE_SKILL_COUNTS_SQL = f"""WITH {FEED_CTES}, {_COUNTS},
batch AS (SELECT * FROM counts WHERE day = DATE '2026-09-05')
SELECT skill, role, day, count FROM batch
UNION ALL
SELECT s.skill, s.role, s.day, CAST(s.count AS BIGINT) FROM skills s
WHERE NOT EXISTS (SELECT 1 FROM batch c WHERE c.skill = s.skill AND c.role = s.role AND c.day = s.day)"""

# The ingest of the last fetched day, as the nightly job runs it.
_LAST_DAY = "(SELECT max(day) FROM feed_items)"

INGEST_FEED_DAY_SQL = f"""WITH {FEED_CTES}, {_COUNTS},
batch AS (SELECT * FROM counts WHERE day = {_LAST_DAY})
SELECT skill, role, day, count FROM batch
UNION ALL
SELECT s.skill, s.role, s.day, CAST(s.count AS BIGINT) FROM skills s
WHERE s.day = {_LAST_DAY}
  AND NOT EXISTS (SELECT 1 FROM batch c WHERE c.skill = s.skill AND c.role = s.role)"""

DAILY_REFRESH_SQL = f"""WITH {FEED_CTES},
day_postings AS (SELECT * FROM postings WHERE day = {_LAST_DAY}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY day, snapshot, page, pos) AS rn
    FROM day_postings) WHERE rn = 1
),
after_ingest AS (
  SELECT external_id, title, company, location, remote, salary_min, salary_max, currency,
         description, source, url, scraped_at FROM jobs
  UNION ALL
  SELECT external_id, title, company, location, remote, salary_min, salary_max, 'USD',
         description, source, url, day
  FROM firsts WHERE external_id NOT IN (SELECT external_id FROM jobs)
)
SELECT * FROM after_ingest
WHERE scraped_at IS NULL OR scraped_at >= {_LAST_DAY} - INTERVAL 90 DAY"""

# -- stored skill counts (as_of: the last stored day) --------------------------------------

_AS_OF = "(SELECT max(day) FROM skills)"


def _window(days: int) -> str:
    return f"day >= {_AS_OF} - INTERVAL {days} DAY"


def _ilike(col: str, text: str) -> str:
    return f"{col} ILIKE {_quote('%' + text + '%')} ESCAPE '\\'"


FILTER_SKILL_COUNTS_SQL = f"""SELECT skill, role, day, CAST(count AS BIGINT) AS count FROM skills
WHERE {_window(30)} AND {_ilike('role', 'data')} AND {_ilike('skill', 'go')}"""


def _ranking(days: int, limit: int, total: str, role: str | None = None) -> str:
    role_filter = f" AND {_ilike('role', role)}" if role else ""
    return f"""SELECT CAST(row_number() OVER (ORDER BY {total} DESC NULLS FIRST, skill) AS INTEGER) AS rank,
       skill, {total}
FROM (SELECT skill, CAST(sum(count) AS BIGINT) AS {total} FROM skills
      WHERE {_window(days)}{role_filter} GROUP BY skill)
ORDER BY {total} DESC NULLS FIRST, skill
LIMIT {limit}"""


TRENDING_SKILLS_SQL = _ranking(4, 15, "count")
TRENDING_SKILLS_FOR_ROLE_SQL = _ranking(30, 15, "count", role="data")
TRENDING_SKILLS_DASHBOARD_SQL = _ranking(30, 20, "total")

SKILL_TREND_SQL = f"""SELECT day, CAST(sum(count) AS BIGINT) AS total FROM skills
WHERE {_ilike('skill', 'go')} AND {_window(30)} GROUP BY day"""

WEEKLY_SKILL_TREND_SQL = f"""SELECT CAST(date_trunc('week', day) AS DATE) AS week,
       CAST(sum(count) AS BIGINT) AS total
FROM skills WHERE {_ilike('skill', 'python')} AND {_window(180)} GROUP BY 1"""

SKILL_TREND_ALL_SKILLS_SQL = """SELECT skill, day, CAST(sum(count) AS BIGINT) AS total
FROM skills GROUP BY skill, day"""

SKILLS_BY_ROLE_SQL = f"""SELECT role, skill, CAST(sum(count) AS BIGINT) AS total FROM skills
WHERE {_window(30)} GROUP BY role, skill"""

TOP_SKILLS_PER_ROLE_SQL = f"""SELECT role, rank, skill, total FROM (
  SELECT role, skill, total,
         CAST(row_number() OVER (PARTITION BY role ORDER BY total DESC NULLS LAST, skill) AS INTEGER) AS rank
  FROM ({SKILLS_BY_ROLE_SQL}))
WHERE rank <= 8"""

ROLE_SKILL_MATRIX_SQL = "SELECT skill, " + ", ".join(
    f"CAST(coalesce(max(CASE WHEN role = {_quote(r)} THEN total END), 0) AS BIGINT) AS "
    f"{vocabulary.role_column_name(r)}"
    for r in vocabulary.ROLES
) + f" FROM ({TOP_SKILLS_PER_ROLE_SQL}) GROUP BY skill"

SUMMARY_STATS_SQL = """SELECT
  (SELECT count(*) FROM jobs) AS total_jobs,
  (SELECT count(*) FROM api_keys WHERE is_active) AS active_keys,
  (SELECT count(*) FROM api_usage_logs) AS total_logs,
  (SELECT count(DISTINCT skill) FROM skills) AS distinct_skills"""

# -- stored jobs and logs (as_of: the last fetched feed day) -------------------------------

_RUN_DAY = "(SELECT max(day) FROM feed_items)"
_RUN_INSTANT = f"(CAST({_RUN_DAY} AS TIMESTAMP) + INTERVAL 2 HOUR)"
_UTC = "timezone('UTC', {col})"

PURGE_JOBS_SQL = f"""SELECT * FROM jobs
WHERE scraped_at IS NULL OR scraped_at >= {_RUN_DAY} - INTERVAL 90 DAY"""

PURGE_LOGS_SQL = f"""SELECT * FROM api_usage_logs
WHERE logged_at IS NULL OR {_UTC.format(col='logged_at')} >= {_RUN_INSTANT} - INTERVAL 365 DAY"""

PURGE_COUNTS_SQL = f"""SELECT
  (SELECT count(*) FROM jobs WHERE scraped_at < {_RUN_DAY} - INTERVAL 90 DAY) AS jobs_purged,
  (SELECT count(*) FROM api_usage_logs
   WHERE {_UTC.format(col='logged_at')} < {_RUN_INSTANT} - INTERVAL 365 DAY) AS logs_purged"""

KEY_USAGE_SUMMARY_SQL = """SELECT key_id, count(*) AS requests, count(*) FILTER (WHERE status_code = 200) AS ok,
       avg(response_ms) AS mean_ms, max(logged_at) AS last_at
FROM api_usage_logs GROUP BY key_id"""

DAILY_KEY_USAGE_SQL = f"""SELECT key_id, CAST({_UTC.format(col='logged_at')} AS DATE) AS day, count(*) AS calls
FROM api_usage_logs WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

DETACH_DELETED_KEYS_SQL = """SELECT log_id,
       CASE WHEN key_id IN (SELECT id FROM api_keys) THEN key_id END AS key_id,
       endpoint, method, status_code, response_ms, logged_at
FROM api_usage_logs"""

DORMANT_KEYS_SQL = f"""SELECT id, email, created_at, last_used, request_count FROM api_keys
WHERE is_active AND (last_used IS NULL
  OR {_UTC.format(col='last_used')} < CAST({_RUN_DAY} AS TIMESTAMP) - INTERVAL 90 DAY)"""

CONFORM_TABLES_SQL = """
SELECT 'jobs' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE title IS NULL OR (external_id IS NOT NULL AND external_id IN (
         SELECT external_id FROM jobs WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))
         AS rejected
FROM jobs
UNION ALL
SELECT 'skills', count(*),
       count(*) FILTER (WHERE skill IS NULL OR role IS NULL OR day IS NULL OR (skill, role, day) IN (
         SELECT (skill, role, day) FROM skills WHERE skill IS NOT NULL AND role IS NOT NULL
         AND day IS NOT NULL GROUP BY skill, role, day HAVING count(*) > 1))
FROM skills
UNION ALL
SELECT 'api_keys', count(*),
       count(*) FILTER (WHERE id IS NULL OR key_hash IS NULL OR email IS NULL
         OR id IN (SELECT id FROM api_keys WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
         OR key_hash IN (SELECT key_hash FROM api_keys WHERE key_hash IS NOT NULL GROUP BY 1
                         HAVING count(*) > 1))
FROM api_keys
UNION ALL
SELECT 'api_usage_logs', count(*), count(*) FILTER (WHERE endpoint IS NULL) FROM api_usage_logs"""

# -- keys and requests --------------------------------------------------------------------

# Python's str.isspace() set, as a DuckDB string of characters to trim.
_WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
_WS_EXPR = "(" + " || ".join(f"chr({ord(c)})" for c in _WS_CHARS) + ")"

_DEDUPED = """deduped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                 FROM api_requests) WHERE rn = 1
)"""

_RESOLVED = f"""{_DEDUPED},
keyed AS (SELECT * FROM deduped WHERE endpoint = '/v1/skills/trending' AND method = 'GET'),
resolved AS (
  SELECT r.*, k.id AS matched_id, k.is_active AS matched_active,
         coalesce(k.is_active, FALSE) AS authorized
  FROM keyed r LEFT JOIN api_keys k
    ON k.key_hash = sha256(trim(r.api_key, {_WS_EXPR}))
)"""

VERIFY_KEYS_SQL = f"""WITH {_RESOLVED}
SELECT request_id, CASE WHEN authorized THEN matched_id END AS key_id, authorized FROM resolved"""

AUTH_FAILURES_SQL = f"""WITH {_RESOLVED}
SELECT CAST({_UTC.format(col='requested_at')} AS DATE) AS day,
       CASE WHEN api_key IS NULL THEN 'missing' WHEN matched_id IS NOT NULL THEN 'inactive'
            ELSE 'unknown' END AS reason,
       count(*) AS requests
FROM resolved WHERE NOT authorized GROUP BY 1, 2"""

UPDATE_KEY_USAGE_SQL = f"""WITH {_RESOLVED},
usage AS (SELECT matched_id AS id, count(*) AS n, max(requested_at) AS latest
          FROM resolved WHERE authorized GROUP BY 1)
SELECT k.id, k.key_hash, k.email, k.name, k.created_at,
       CASE WHEN k.last_used IS NULL THEN u.latest WHEN u.latest IS NULL THEN k.last_used
            ELSE greatest(k.last_used, u.latest) END AS last_used,
       k.is_active, CAST(coalesce(k.request_count, 0) + coalesce(u.n, 0) AS BIGINT) AS request_count
FROM api_keys k LEFT JOIN usage u ON k.id = u.id"""

PROCESS_API_REQUESTS_SQL = UPDATE_KEY_USAGE_SQL

APPEND_USAGE_LOGS_SQL = f"""WITH {_RESOLVED}
SELECT request_id AS log_id, matched_id AS key_id, '/v1/skills/trending' AS endpoint, 'GET' AS method,
       200 AS status_code, response_ms, requested_at AS logged_at
FROM resolved WHERE authorized AND handler_status = 200"""

REGISTER_KEYS_SQL = """WITH regs AS (
  SELECT DISTINCT ON (reg_id) reg_id, token, email, name, submitted_at, sha256(token) AS key_hash
  FROM key_registrations ORDER BY reg_id
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_hash ORDER BY submitted_at, reg_id) AS rn
                 FROM regs) WHERE rn = 1
)
SELECT reg_id AS id, key_hash, email, name, submitted_at AS created_at,
       CAST(NULL AS TIMESTAMPTZ) AS last_used, TRUE AS is_active, CAST(0 AS BIGINT) AS request_count
FROM firsts WHERE key_hash NOT IN (SELECT key_hash FROM api_keys WHERE key_hash IS NOT NULL)"""

DEDUPE_REQUESTS_SQL = f"""WITH {_DEDUPED}
SELECT request_id, api_key, endpoint, method, query, handler_status, response_ms, requested_at,
       received_at FROM deduped"""

ENDPOINT_DAILY_USAGE_SQL = f"""WITH {_DEDUPED}
SELECT CAST({_UTC.format(col='requested_at')} AS DATE) AS day, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE handler_status >= 500) AS errors, avg(response_ms) AS mean_ms
FROM deduped GROUP BY 1, 2"""

_PARSED = """trending AS (
  SELECT request_id, coalesce(query, '') AS q FROM deduped WHERE endpoint = '/v1/skills/trending'
),
pairs AS (
  SELECT request_id,
         list_transform(list_filter(string_split(q, '&'), lambda p: p <> ''),
           lambda p: {'k': url_decode(replace(split_part(p, '=', 1), '+', ' ')),
                      'v': url_decode(replace(CASE WHEN strpos(p, '=') > 0
                                                   THEN substr(p, strpos(p, '=') + 1) ELSE '' END,
                                              '+', ' '))}) AS kv
  FROM trending
),
raw_params AS (
  SELECT request_id,
         list_filter(kv, lambda x: x.k = 'role')[-1].v AS role_v,
         list_filter(kv, lambda x: x.k = 'weeks')[-1].v AS weeks_v,
         list_filter(kv, lambda x: x.k = 'limit')[-1].v AS limit_v
  FROM pairs
),
parsed AS (
  SELECT request_id, nullif(role_v, '') AS role,
         CASE WHEN weeks_v IS NULL THEN 4 WHEN regexp_full_match(trim(weeks_v), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(weeks_v) AS INTEGER) END AS days,
         CASE WHEN limit_v IS NULL THEN 15 WHEN regexp_full_match(trim(limit_v), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(limit_v) AS INTEGER) END AS row_limit
  FROM raw_params
),
checked AS (
  SELECT *, coalesce(days BETWEEN 1 AND 52 AND row_limit BETWEEN 1 AND 50, FALSE) AS valid
  FROM parsed
)"""

PARSE_TRENDING_REQUESTS_SQL = f"""WITH {_DEDUPED}, {_PARSED}
SELECT request_id, role, days, row_limit, valid FROM checked"""

ANSWER_TRENDING_REQUESTS_SQL = f"""WITH {_RESOLVED}, {_PARSED},
asks AS (
  SELECT r.request_id, CAST({_UTC.format(col='r.requested_at')} AS DATE) - c.days AS start,
         coalesce(c.role, '') AS role_text, c.row_limit
  FROM resolved r JOIN checked c ON r.request_id = c.request_id
  WHERE r.authorized AND c.valid
),
combos AS (SELECT DISTINCT start, role_text FROM asks),
totals AS (
  SELECT c.start, c.role_text, s.skill, CAST(sum(s.count) AS BIGINT) AS count
  FROM combos c JOIN skills s
    ON s.day >= c.start
   AND (c.role_text = '' OR s.role ILIKE '%' || c.role_text || '%' ESCAPE '\\')
  GROUP BY c.start, c.role_text, s.skill
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start, role_text ORDER BY count DESC NULLS FIRST, skill)
         AS rank
  FROM totals
)
SELECT a.request_id, CAST(r.rank AS INTEGER) AS rank, r.skill, r.count
FROM asks a JOIN ranked r ON a.start = r.start AND a.role_text = r.role_text
WHERE r.rank <= a.row_limit"""

SKILL_DEMAND_CHANGE_SQL = f"""SELECT skill,
       CAST(sum(count) FILTER (WHERE day >= {_AS_OF} - INTERVAL 29 DAY) AS BIGINT) AS current,
       CAST(sum(count) FILTER (WHERE day < {_AS_OF} - INTERVAL 29 DAY) AS BIGINT) AS previous,
       CASE WHEN previous <> 0 THEN (current - previous) * 100.0 / previous END AS change_pct
FROM skills
WHERE day >= {_AS_OF} - INTERVAL 59 DAY AND day <= {_AS_OF}
GROUP BY skill"""

QUARANTINE_SUMMARY_SQL = f"""WITH {FEED_CTES}
SELECT day, reason, count(*) AS elements FROM assessed WHERE reason IS NOT NULL GROUP BY day, reason"""

HIRING_TREND_BY_COMPANY_SQL = f"""WITH {FEED_CTES}
SELECT CAST(date_trunc('week', day) AS DATE) AS week, company, count(DISTINCT external_id) AS postings
FROM postings GROUP BY 1, 2"""

UNREADABLE_PAGES_SQL = "SELECT snapshot, page FROM feed_items GROUP BY snapshot, page HAVING NOT bool_and(json_valid(body))"

FEED_TRENDING_SKILLS_SQL = f"""WITH {FEED_CTES}, {_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY count DESC NULLS FIRST, skill) AS INTEGER) AS rank, skill, count
FROM (SELECT skill, CAST(sum(count) AS BIGINT) AS count FROM counts
      WHERE day >= (SELECT max(day) FROM feed_items) - INTERVAL 30 DAY
        AND {_ilike('role', 'data engineer')}
      GROUP BY skill)
ORDER BY count DESC NULLS FIRST, skill
LIMIT 15"""

_IDENTIFIED = "external_id NOT IN ('remoteok-', 'remoteok-None')"

POSTING_HISTORY_SQL = f"""WITH {FEED_CTES},
listed AS (
  SELECT external_id, snapshot, {{'title': title, 'company': company, 'location': location, 'salary_min': salary_min,
                                  'salary_max': salary_max, 'description': description, 'url': url}} AS content
  FROM postings WHERE {_IDENTIFIED}
  QUALIFY row_number() OVER (PARTITION BY external_id, snapshot ORDER BY page DESC, pos DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(snapshot) OVER w IS NULL OR content IS DISTINCT FROM lag(content) OVER w THEN 1 ELSE 0 END AS starts
  FROM listed WINDOW w AS (PARTITION BY external_id ORDER BY snapshot)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY external_id ORDER BY snapshot) AS version FROM marked),
versions AS (
  SELECT external_id, CAST(version AS INTEGER) AS version, min(snapshot) AS valid_from, max(snapshot) AS last_listed, min_by(content, snapshot) AS c
  FROM numbered GROUP BY external_id, version
)
SELECT external_id, version, valid_from, lead(valid_from) OVER (PARTITION BY external_id ORDER BY version) AS valid_to, last_listed,
       c.title, c.company, c.location, c.salary_min, c.salary_max, c.description, c.url
FROM versions"""

POSTING_SURVIVAL_SQL = f"""WITH {FEED_CTES},
spans AS (
  SELECT external_id, min(day) AS first, max(day) AS last, arg_max(title, (snapshot, page, pos)) AS title
  FROM postings WHERE {_IDENTIFIED} GROUP BY external_id
),
aged AS (
  SELECT {ROLE_OF_TITLE} AS role, date_diff('day', first, last) + 1 AS age, last < (SELECT max(last) FROM spans) AS gone
  FROM spans WHERE first > (SELECT min(first) FROM spans)
),
closing AS (SELECT role, age, count(*) AS closed FROM aged WHERE gone GROUP BY role, age),
risk AS (
  SELECT c.role, c.age, c.closed, count(*) AS at_risk FROM closing c JOIN aged a ON a.role = c.role AND a.age >= c.age GROUP BY ALL
)
SELECT r.role, CAST(r.age AS INTEGER) AS age, r.at_risk, r.closed, product(1 - e.closed / e.at_risk) AS share_listed
FROM risk r JOIN risk e ON e.role = r.role AND e.age <= r.age GROUP BY ALL"""

_CALLS = "SELECT call_id, any_value(key_id) AS key_id, any_value(called_at) AS called_at FROM keyed_calls WHERE key_id IS NOT NULL GROUP BY call_id"

KEY_SESSIONS_SQL = f"""WITH calls AS ({_CALLS}),
opened AS (
  SELECT *, CASE WHEN called_at < lag(called_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM calls WINDOW w AS (PARTITION BY key_id ORDER BY called_at, call_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY key_id ORDER BY called_at, call_id ROWS UNBOUNDED PRECEDING) AS session FROM opened)
SELECT key_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls FROM numbered GROUP BY key_id, session"""

BURST_REQUESTS_SQL = f"""WITH calls AS ({_CALLS}),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY key_id ORDER BY epoch_us(called_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS calls_in_minute
  FROM calls
)
SELECT call_id, key_id, called_at, calls_in_minute FROM counted WHERE calls_in_minute > 60"""
