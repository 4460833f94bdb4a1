"""Questions over a data folder's landed rows, page files and responses,
and insights over its stored tables. Each function takes a session and the
folder and returns a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import approx, bundles, cleaning, history, insights, models, similarity, versions
from hirelake.operators.cleaning import clean_landed_postings
from hirelake.operators.filters import STANDARD
from hirelake.session import scratch_path
from hirelake.sources import raw_pages as rp
from hirelake.sources import responses as rs
from hirelake.sources import tables


def clean_postings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_landed_postings(tables.postings(spark, root))


def unsalaried_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.unsalaried_share_by_day(tables.postings(spark, root))


def salary_period_mix(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.salary_period_mix(tables.postings(spark, root))


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.posting_versions(tables.postings(spark, root))


def repost_salary_changes(spark: SparkSession, root: str) -> DataFrame:
    return versions.repost_salary_changes(cleaning.clean_landed_postings(tables.postings(spark, root)))


def stored_version_drift(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaning.clean_landed_postings(tables.postings(spark, root))
    return versions.stored_version_drift(clean, tables.jobs(spark, root))


def posting_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return versions.posting_lag_distribution(tables.postings(spark, root))


def ingest_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return versions.ingest_day_summary(tables.postings(spark, root), tables.jobs(spark, root))


def employer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return insights.employer_name_variants(tables.postings(spark, root))


def query_overlap(spark: SparkSession, root: str) -> DataFrame:
    return insights.query_overlap(tables.postings(spark, root))


def location_salary_stats(spark: SparkSession, root: str, min_postings: int = 10) -> DataFrame:
    return insights.location_salary_stats(tables.jobs(spark, root), min_postings)


def top_skills_by_title(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return insights.top_skills_by_title(tables.jobs(spark, root), tables.job_skills(spark, root), k)


def skill_bundles(spark: SparkSession, root: str, min_postings: int = 5, min_share: float = 0.01) -> DataFrame:
    """Skills that each title's postings ask for together."""
    return bundles.skill_bundles(tables.jobs(spark, root), tables.job_skills(spark, root), min_postings, min_share)


def emerging_skills(spark: SparkSession, root: str, since: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    return insights.emerging_skills(tables.jobs(spark, root), tables.job_skills(spark, root), since)


def skill_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    return insights.skill_spelling_groups(tables.job_skills(spark, root))


def keyword_match_counts(spark: SparkSession, root: str,
                         keywords: list[str] | None = None) -> DataFrame:
    return insights.keyword_match_counts(tables.jobs(spark, root), insights.DEFAULT_KEYWORDS if keywords is None else keywords)


def skill_cooccurrence(spark: SparkSession, root: str, min_postings: int = 5) -> DataFrame:
    return insights.skill_cooccurrence(tables.job_skills(spark, root), min_postings)


def approx_distinct_companies_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_companies_by_day(tables.postings(spark, root))


def approx_distinct_postings_by_query(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_postings_by_query(tables.postings(spark, root))


def approx_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_trend(tables.jobs(spark, root), STANDARD)


def approx_top_skills(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx.approx_top_skills(tables.job_skills(spark, root), k)


def sample_postings(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_postings(tables.postings(spark, root), fraction, seed)


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all landed postings, written as a table and read back."""
    path = scratch_path(spark, "posting-history")
    history.posting_history(clean_landed_postings(tables.postings(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def vacancies_by_day(spark: SparkSession, root: str) -> DataFrame:
    return history.vacancies_by_day(tables.postings(spark, root))


def open_vacancies_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Real vacancies open, opened and last seen on each day."""
    return history.open_vacancies_by_day(tables.postings(spark, root))


def normalize_pay(spark: SparkSession, root: str) -> DataFrame:
    """Every landed offer on yearly pay."""
    return history.normalize_pay(tables.postings(spark, root))


def yearly_pay_by_title(spark: SparkSession, root: str) -> DataFrame:
    return history.yearly_pay_by_title(tables.postings(spark, root))


def skill_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """What postings that ask for a skill pay against others of their title."""
    return history.skill_pay_gap(tables.postings(spark, root))


def list_raw_files(spark: SparkSession, root: str, prefix: str = "raw/") -> DataFrame:
    return rp.list_raw_files(tables.raw_pages(spark, root), prefix)


def latest_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    return rp.latest_raw_folder(tables.raw_pages(spark, root))


def read_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    return rp.read_raw_pages(tables.raw_pages(spark, root))


def landing_file_health(spark: SparkSession, root: str) -> DataFrame:
    return rp.landing_file_health(tables.raw_pages(spark, root))


def profile_raw_fields(spark: SparkSession, root: str) -> DataFrame:
    return rp.profile_raw_fields(tables.raw_pages(spark, root))


def flatten_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    return rp.flatten_raw_pages(tables.raw_pages(spark, root))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Searches that broke off at a failed page, with the page to resume from."""
    return rs.refetch_plan(tables.responses(spark, root))


def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return rs.response_status_summary(tables.responses(spark, root))


def employer_clusters(spark: SparkSession, root: str) -> DataFrame:
    return similarity.employer_clusters(tables.postings(spark, root))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_postings(tables.postings(spark, root))


def skill_rank(spark: SparkSession, root: str) -> DataFrame:
    return similarity.skill_rank(tables.job_skills(spark, root))


def posting_skill_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return models.posting_skill_clusters(tables.jobs(spark, root), tables.job_skills(spark, root), k)


def salary_regression(spark: SparkSession, root: str) -> DataFrame:
    return models.salary_regression(tables.jobs(spark, root), tables.job_skills(spark, root),
                                    tables.postings(spark, root))


# --- Reference SQL (DuckDB), used by the tests ------------------------------

# The 29 characters Python's str.isspace accepts, for DuckDB's trim.
_WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WS_SQL = "'" + _WS_CHARS + "'"
_WS_RE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in _WS_CHARS) + "]"

_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _salary_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{_NUM_RE}') "
            f"THEN round(trim({col})::DECIMAL(38,10), 4)::DECIMAL(18,4) END")


def _date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({col}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast(substr({col}, 1, 10) AS DATE) END")


CLEAN_ROWS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN json_valid(job_highlights) THEN json_extract(job_highlights, '$.Qualifications') END AS q
  FROM postings),
s AS (
  SELECT *, CASE
      WHEN json_type(q) = 'ARRAY' THEN list_transform(
          list_filter(json_extract(q, '$[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$'))
      WHEN json_type(q) = 'VARCHAR' THEN string_split(json_extract_string(q, '$'), '-')
      ELSE []::VARCHAR[] END AS items,
    {_salary_sql('job_min_salary')} AS lo, {_salary_sql('job_max_salary')} AS hi
  FROM p),
clean AS (
  SELECT ingest_date, page, job_id, job_title AS title, employer_name AS company, job_location AS location,
         coalesce(lo, hi) AS salary_min, coalesce(hi, lo) AS salary_max,
         ((coalesce(lo, hi) + coalesce(hi, lo)) * 0.5)::DECIMAL(21,6) AS avg_salary,
         {_date_sql('job_posted_at_datetime_utc')} AS date_posted,
         list_sort(list_distinct(list_filter(list_transform(items, lambda x: lower(trim(x, {_WS_SQL}))),
                                             lambda x: x IS NOT NULL AND x <> ''))) AS skills
  FROM s WHERE lo IS NOT NULL OR hi IS NOT NULL)
"""

CLEAN_POSTINGS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

QUARANTINE_POSTINGS_SQL = f"""
SELECT ingest_date, page, job_id, job_min_salary, job_max_salary, job_posted_at_datetime_utc, reason FROM (
  SELECT *, CASE
    WHEN job_id IS NULL OR trim(job_id) = '' THEN 'null_id'
    WHEN (job_min_salary IS NOT NULL AND trim(job_min_salary) <> ''
          AND NOT regexp_full_match(trim(job_min_salary), '{_NUM_RE}'))
      OR (job_max_salary IS NOT NULL AND trim(job_max_salary) <> ''
          AND NOT regexp_full_match(trim(job_max_salary), '{_NUM_RE}')) THEN 'bad_salary'
    WHEN {_salary_sql('job_min_salary')} IS NULL AND {_salary_sql('job_max_salary')} IS NULL THEN 'no_salary'
    WHEN job_posted_at_datetime_utc IS NOT NULL AND {_date_sql('job_posted_at_datetime_utc')} IS NULL THEN 'bad_date'
    END AS reason
  FROM postings) WHERE reason IS NOT NULL
"""

UNSALARIED_SHARE_BY_DAY_SQL = f"""
SELECT ingest_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lo IS NULL AND hi IS NULL)::BIGINT AS unsalaried,
       count(*) FILTER (WHERE (lo IS NULL) <> (hi IS NULL))::BIGINT AS one_bound,
       (count(*) FILTER (WHERE lo IS NULL AND hi IS NULL))::DOUBLE / count(*) AS share
FROM (SELECT ingest_date, {_salary_sql('job_min_salary')} AS lo, {_salary_sql('job_max_salary')} AS hi
      FROM postings) GROUP BY 1
"""

POSTING_VERSIONS_SQL = """
SELECT job_id, count(*)::BIGINT AS deliveries, count(DISTINCT ingest_date)::BIGINT AS days,
       min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest,
       count(DISTINCT (coalesce(job_min_salary, chr(0)) || chr(1) || coalesce(job_max_salary, chr(0))))::BIGINT
         AS salary_versions,
       count(DISTINCT query)::BIGINT AS queries
FROM postings WHERE job_id IS NOT NULL GROUP BY job_id
"""

_FIRST_SQL = """
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_date, page, title NULLS FIRST,
        company NULLS FIRST, location NULLS FIRST, salary_min, salary_max, date_posted NULLS FIRST, skills) AS rn
    FROM clean WHERE job_id IS NOT NULL) WHERE rn = 1)
"""

REPOST_SALARY_CHANGES_SQL = CLEAN_ROWS_SQL + "," + _FIRST_SQL + """
SELECT DISTINCT c.job_id, f.ingest_date AS first_ingest, f.salary_min AS first_min, f.salary_max AS first_max,
       c.ingest_date, c.page, c.salary_min, c.salary_max
FROM clean c JOIN first f USING (job_id)
WHERE (c.ingest_date > f.ingest_date OR (c.ingest_date = f.ingest_date AND c.page > f.page))
  AND (c.salary_min IS DISTINCT FROM f.salary_min OR c.salary_max IS DISTINCT FROM f.salary_max)
"""

STORED_VERSION_DRIFT_SQL = CLEAN_ROWS_SQL + """
, landed AS (SELECT DISTINCT job_id, ingest_date, title, salary_min, salary_max FROM clean
             WHERE job_id IS NOT NULL AND job_id IN (SELECT job_id FROM jobs))
SELECT l.job_id, l.ingest_date, l.title, l.salary_min, l.salary_max, s.stored_min, s.stored_max
FROM landed l
JOIN (SELECT job_id, min(salary_min) AS stored_min, min(salary_max) AS stored_max FROM jobs GROUP BY 1) s
  USING (job_id)
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = l.job_id AND j.title IS NOT DISTINCT FROM l.title
                  AND j.salary_min = l.salary_min AND j.salary_max = l.salary_max)
"""

POSTING_LAG_DISTRIBUTION_SQL = f"""
WITH pick AS (
  SELECT * FROM (
    SELECT job_id, ingest_date, query, job_posted_at_datetime_utc AS ts,
           row_number() OVER (PARTITION BY job_id, ingest_date
                              ORDER BY page, query, job_posted_at_datetime_utc NULLS LAST) AS rn
    FROM postings WHERE job_id IS NOT NULL) WHERE rn = 1),
d AS (SELECT query, ingest_date - {_date_sql('ts')} AS lag FROM pick WHERE {_date_sql('ts')} IS NOT NULL)
SELECT query, CASE WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag = 2 THEN '2'
                   WHEN lag <= 6 THEN '3-6' WHEN lag <= 29 THEN '7-29' WHEN lag <= 89 THEN '30-89'
                   ELSE '90+' END AS bucket, count(*)::BIGINT AS rows
FROM d GROUP BY 1, 2
"""

INGEST_DAY_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT ingest_date, job_id FROM postings WHERE job_id IS NOT NULL),
firsts AS (SELECT job_id, min(ingest_date) AS f FROM ids GROUP BY 1),
per AS (
  SELECT i.ingest_date, count(*) AS distinct_ids,
         count(*) FILTER (WHERE i.ingest_date = f.f AND i.job_id NOT IN (SELECT job_id FROM jobs)) AS new_ids
  FROM ids i JOIN firsts f USING (job_id) GROUP BY 1),
r AS (SELECT ingest_date, count(*) AS rows FROM postings GROUP BY 1),
u AS (SELECT ingest_date, count(*) AS uniq FROM (SELECT DISTINCT * FROM postings) GROUP BY 1)
SELECT r.ingest_date, r.rows::BIGINT AS rows, coalesce(distinct_ids, 0)::BIGINT AS distinct_ids,
       coalesce(new_ids, 0)::BIGINT AS new_ids, (coalesce(distinct_ids, 0) - coalesce(new_ids, 0))::BIGINT AS seen_ids,
       (r.rows - u.uniq)::BIGINT AS copies
FROM r JOIN u USING (ingest_date) LEFT JOIN per USING (ingest_date)
"""

EMPLOYER_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT employer_name AS spelling, count(*) AS rows FROM postings
           WHERE employer_name IS NOT NULL GROUP BY 1),
b AS (SELECT spelling, rows,
             trim(regexp_replace(regexp_replace(lower(spelling), '[.,]', '', 'g'), '{_WS_RE}+', ' ', 'g'),
                  {_WS_SQL}) AS base FROM s),
k AS (SELECT spelling, rows, CASE WHEN regexp_matches(base, ' (inc|llc|corp|ltd|co)$')
                                  THEN regexp_replace(base, ' (inc|llc|corp|ltd|co)$', '') ELSE base END AS name_key
      FROM b),
n AS (SELECT name_key, count(*) AS spellings FROM k GROUP BY 1 HAVING count(*) >= 2)
SELECT name_key, spelling, rows::BIGINT AS rows, spellings::BIGINT AS spellings FROM k JOIN n USING (name_key)
"""

QUERY_OVERLAP_SQL = """
WITH ids AS (SELECT DISTINCT job_id, query FROM postings WHERE job_id IS NOT NULL),
n AS (SELECT query, count(*) AS n FROM ids GROUP BY 1)
SELECT a.query AS query_a, b.query AS query_b, count(*)::BIGINT AS shared,
       any_value(na.n)::BIGINT AS a_ids, any_value(nb.n)::BIGINT AS b_ids
FROM ids a JOIN ids b ON a.job_id = b.job_id AND a.query < b.query
JOIN n na ON na.query = a.query JOIN n nb ON nb.query = b.query
GROUP BY 1, 2
"""

LOCATION_SALARY_STATS_SQL = """
WITH one AS (
  SELECT * FROM (SELECT location, avg_salary,
                        row_number() OVER (PARTITION BY job_id ORDER BY avg_salary, location NULLS FIRST) AS rn
                 FROM jobs WHERE job_id IS NOT NULL) WHERE rn = 1)
SELECT location, count(*)::BIGINT AS postings,
       median(avg_salary) AS median_salary,
       min(avg_salary) AS min_salary, max(avg_salary) AS max_salary
FROM one GROUP BY location HAVING count(*) >= 10
"""

TOP_SKILLS_BY_TITLE_SQL = f"""
WITH t AS (SELECT DISTINCT job_id,
                  lower(trim(regexp_replace(title, '{_WS_RE}+', ' ', 'g'), {_WS_SQL})) AS title
           FROM jobs WHERE job_id IS NOT NULL AND title IS NOT NULL),
s AS (SELECT DISTINCT job_id, skill FROM job_skills WHERE job_id IS NOT NULL AND skill <> 'nan'),
c AS (SELECT title, skill, count(*) AS postings FROM t JOIN s USING (job_id) GROUP BY 1, 2)
SELECT title, rank::INT AS rank, skill, postings::BIGINT AS postings FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY postings DESC, skill) AS rank FROM c)
WHERE rank <= 5
"""

_CLEAN_SKILL_SQL = "trim(regexp_replace(lower(regexp_replace(skill, '[^a-z0-9+#. /-]', ' ', 'g')), '\\s+', ' ', 'g'))"

EMERGING_SKILLS_SQL = f"""
WITH d AS (SELECT job_id, min(date_posted) AS d FROM jobs
           WHERE job_id IS NOT NULL AND date_posted IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT job_id, {_CLEAN_SKILL_SQL} AS skill FROM job_skills WHERE job_id IS NOT NULL)
SELECT skill, min(d) AS first_seen, count(*)::BIGINT AS postings,
       count(*) FILTER (WHERE d >= DATE '2025-10-01')::BIGINT AS recent_postings
FROM s JOIN d USING (job_id) WHERE skill <> '' GROUP BY skill
"""

SKILL_SPELLING_GROUPS_SQL = f"""
WITH r AS (SELECT skill, count(*) AS rows FROM job_skills GROUP BY skill),
k AS (SELECT skill, rows, regexp_replace({_CLEAN_SKILL_SQL}, '[ ./-]', '', 'g') AS group_key
      FROM r WHERE {_CLEAN_SKILL_SQL} <> ''),
g AS (SELECT group_key, count(*) AS skills FROM k WHERE group_key <> '' GROUP BY 1 HAVING count(*) >= 2)
SELECT group_key, skill, rows::BIGINT AS rows, skills::BIGINT AS skills FROM k JOIN g USING (group_key)
"""

KEYWORD_MATCH_COUNTS_SQL = """
WITH f AS (SELECT * FROM jobs WHERE date_posted BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                               AND avg_salary BETWEEN 0 AND 250000),
k AS (SELECT * FROM (VALUES ('data'), ('engineer'), ('remote'), ('nurse'), ('analyst')) t(keyword))
SELECT keyword, (SELECT count(DISTINCT job_id) FROM f
                 WHERE title ILIKE '%' || keyword || '%' OR company ILIKE '%' || keyword || '%'
                    OR location ILIKE '%' || keyword || '%')::BIGINT AS postings
FROM k
"""

SKILL_COOCCURRENCE_SQL = """
WITH s AS (SELECT DISTINCT job_id, skill FROM job_skills WHERE job_id IS NOT NULL AND skill IS NOT NULL),
n AS (SELECT skill, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
      FROM s a JOIN s b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT skill_a, skill_b, postings::BIGINT AS postings, na.n::BIGINT AS a_postings, nb.n::BIGINT AS b_postings
FROM p JOIN n na ON na.skill = skill_a JOIN n nb ON nb.skill = skill_b
"""

LIST_RAW_FILES_SQL = """
SELECT path, CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[2] END AS folder,
       CASE WHEN regexp_full_match(path, 'raw/[^/]*/page_[0-9]+\\.json')
            THEN try_cast(regexp_extract(path, 'page_([0-9]+)\\.json$', 1) AS INTEGER) END AS page,
       regexp_full_match(path, 'raw/[^/]*/page_[0-9]+\\.json') AS is_page
FROM raw_pages WHERE starts_with(path, 'raw/')
"""

LATEST_RAW_FOLDER_SQL = """
WITH f AS (SELECT path, string_split(path, '/')[2] AS folder FROM raw_pages
           WHERE len(string_split(path, '/')) >= 3),
m AS (SELECT max(folder) AS folder FROM f)
SELECT folder, count(*) FILTER (WHERE regexp_full_match(path, 'raw/[^/]*/page_[0-9]+\\.json'))::BIGINT AS files,
       count(*)::BIGINT AS objects
FROM f JOIN m USING (folder) GROUP BY folder
"""

RESPONSE_STATUS_SUMMARY_SQL = """
WITH r AS (
  SELECT query, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, status,
         status BETWEEN 200 AND 299 AS ok,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_extract(body, '$.data') END AS data
  FROM responses)
SELECT query, day, count(*)::BIGINT AS requests, count(*) FILTER (WHERE ok)::BIGINT AS ok,
       count(*) FILTER (WHERE status = 429)::BIGINT AS rate_limited,
       count(*) FILTER (WHERE NOT ok AND status <> 429)::BIGINT AS failed,
       count(*) FILTER (WHERE ok AND obj AND (data IS NULL OR json_type(data) = 'NULL'
                          OR (json_type(data) = 'ARRAY' AND json_array_length(data) = 0)))::BIGINT AS empty,
       count(*) FILTER (WHERE ok AND NOT coalesce(obj, false))::BIGINT AS unparseable,
       coalesce(sum(CASE WHEN ok AND json_type(data) = 'ARRAY' THEN json_array_length(data) ELSE 0 END), 0)::BIGINT
         AS postings
FROM r GROUP BY 1, 2
"""

_PAGE_RE = "raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/page_[0-9]+\\.json"

PAGE_OBJECTS_SQL = f"""
pages AS (
  SELECT path, modified_at, try_cast(regexp_extract(path, 'raw/([^/]*)/', 1) AS DATE) AS ingest_date,
         try_cast(regexp_extract(path, 'page_([0-9]+)\\.json$', 1) AS INTEGER) AS page, content
  FROM raw_pages
  WHERE regexp_full_match(path, '{_PAGE_RE}') AND try_cast(regexp_extract(path, 'raw/([^/]*)/', 1) AS DATE) IS NOT NULL
    AND CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END),
elems AS (
  SELECT path, modified_at, ingest_date, page, unnest(json_extract(content, '$[*]')) AS e,
         unnest(range(json_array_length(content)::BIGINT)) AS position FROM pages),
objs AS (SELECT * FROM elems WHERE json_type(e) = 'OBJECT')
"""


def _text_sql(member: str) -> str:
    return f"CASE WHEN json_type(e, '$.{member}') = 'VARCHAR' THEN json_extract_string(e, '$.{member}') END"


def _raw_salary_text_sql(member: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{member}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(e, '$.{member}') END")


READ_RAW_PAGES_SQL = f"""
WITH {PAGE_OBJECTS_SQL}
SELECT path, ingest_date, page, position::INT AS position,
       {_text_sql('job_id')} AS job_id, {_text_sql('job_title')} AS job_title,
       {_text_sql('employer_name')} AS employer_name, {_text_sql('job_location')} AS job_location,
       CASE WHEN regexp_full_match(trim({_raw_salary_text_sql('job_min_salary')}), '{_NUM_RE}')
            THEN trim({_raw_salary_text_sql('job_min_salary')})::DOUBLE END AS job_min_salary,
       CASE WHEN regexp_full_match(trim({_raw_salary_text_sql('job_max_salary')}), '{_NUM_RE}')
            THEN trim({_raw_salary_text_sql('job_max_salary')})::DOUBLE END AS job_max_salary,
       {_text_sql('job_posted_at_datetime_utc')} AS job_posted_at_datetime_utc
FROM objs
"""

LANDING_FILE_HEALTH_SQL = f"""
WITH c AS (
  SELECT path,
         regexp_full_match(path, '{_PAGE_RE}')
           AND try_cast(regexp_extract(path, 'raw/([^/]*)/', 1) AS DATE) IS NOT NULL AS is_page,
         CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS is_arr,
         content FROM raw_pages),
s AS (SELECT path, CASE WHEN NOT is_page THEN 'stray' WHEN NOT is_arr THEN 'broken'
                        WHEN json_array_length(CASE WHEN is_arr THEN content END) = 0 THEN 'empty' ELSE 'ok' END AS status,
             CASE WHEN is_arr THEN content END AS arr FROM c)
SELECT path, status,
       CASE WHEN status IN ('ok', 'empty') THEN json_array_length(arr)::BIGINT END AS postings,
       CASE WHEN status = 'ok' THEN len(list_filter(json_extract(arr, '$[*]'),
              lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.job_id'), 'NULL') = 'NULL'))::BIGINT END
         AS null_ids
FROM s
"""


def _norm_sql(col: str) -> str:
    return f"lower(trim(regexp_replace({col}, '{_WS_RE}+', ' ', 'g'), {_WS_SQL}))"


_NAME_KEY_SQL = f"""CASE WHEN regexp_matches(b, ' (inc|llc|corp|ltd|co)$')
  THEN regexp_replace(b, ' (inc|llc|corp|ltd|co)$', '') ELSE b END"""

EMPLOYER_CLUSTERS_SQL = f"""
WITH RECURSIVE s AS (SELECT employer_name AS id, count(*) AS rows FROM postings
                     WHERE employer_name IS NOT NULL GROUP BY 1),
kb AS (SELECT id, trim(regexp_replace(regexp_replace(lower(id), '[.,]', '', 'g'), '{_WS_RE}+', ' ', 'g'),
                       {_WS_SQL}) AS b FROM s),
k AS (SELECT id, {_NAME_KEY_SQL} AS k FROM kb),
ids AS (SELECT DISTINCT job_id, employer_name AS id FROM postings
        WHERE job_id IS NOT NULL AND employer_name IS NOT NULL),
links AS (SELECT a.id AS src, b.id AS dst FROM ids a JOIN ids b USING (job_id) WHERE a.id <> b.id
          UNION SELECT a.id, b.id FROM k a JOIN k b USING (k) WHERE a.id <> b.id),
reach(id, comp) AS (SELECT id, id FROM s
                    UNION SELECT links.dst, reach.comp FROM reach JOIN links ON links.src = reach.id),
comp AS (SELECT id, min(comp) AS cluster FROM reach GROUP BY id)
SELECT comp.id AS spelling, cluster, (count(*) OVER (PARTITION BY cluster))::BIGINT AS cluster_size,
       s.rows::BIGINT AS rows
FROM comp JOIN s USING (id)
"""

NEAR_DUPLICATE_POSTINGS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT DISTINCT job_id, {_norm_sql('job_title')} AS t, {_norm_sql('employer_name')} AS c,
         {_norm_sql('job_location')} AS l,
         list_distinct(list_filter(regexp_split_to_array(lower(job_description), '{_WS_RE}+'),
                                   lambda w: w <> '')) AS words
  FROM postings WHERE job_id IS NOT NULL AND job_description IS NOT NULL AND job_title IS NOT NULL
    AND employer_name IS NOT NULL AND job_location IS NOT NULL),
links AS (
  SELECT DISTINCT a.job_id AS src, b.job_id AS dst FROM r a JOIN r b
    ON a.t = b.t AND a.c = b.c AND a.l = b.l AND a.job_id < b.job_id
  WHERE len(a.words) > 0 AND len(b.words) > 0
    AND len(list_intersect(a.words, b.words)) * 10
        >= (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words))) * 9),
e AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(id, comp) AS (SELECT DISTINCT src, src FROM e
                    UNION SELECT e.dst, reach.comp FROM reach JOIN e ON e.src = reach.id),
g AS (SELECT id, min(comp) AS group_id FROM reach GROUP BY id)
SELECT id AS job_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS size FROM g
"""


APPROX_TOP_SKILLS_SQL = """
SELECT skill, count(*)::BIGINT AS c FROM job_skills GROUP BY skill
ORDER BY c DESC, skill ASC NULLS LAST LIMIT 20
"""

SALARY_PERIOD_MIX_SQL = f"""
WITH s AS (SELECT date_trunc('month', ingest_date)::DATE AS month, job_salary_period AS period,
                  {_salary_sql('job_min_salary')} AS lo, {_salary_sql('job_max_salary')} AS hi FROM postings),
m AS (SELECT month, period, ((coalesce(lo, hi) + coalesce(hi, lo)) * 0.5)::DECIMAL(21,6) AS mid FROM s)
SELECT month, period, count(*)::BIGINT AS rows, count(mid)::BIGINT AS salaried,
       min(mid) AS min_salary, max(mid) AS max_salary, avg(mid)::DOUBLE AS mean_salary
FROM m GROUP BY 1, 2
"""
