"""Dashboard questions over a data folder's stored tables.

Each function takes a session and the folder holding ``jobs`` and
``job_skills`` and returns the lazy result of one dashboard question.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.categories import BREAKDOWN_RULES, DEFINITIONS, OTHER, OVERVIEW_RULES
from hirelake.operators import dashboard as dash
from hirelake.operators import distinct_counts, forecast, quality, skills
from hirelake.operators.filters import NO_FILTER, STANDARD, JobFilter
from hirelake.session import scratch_path
from hirelake.sources import tables


def job_listing(spark: SparkSession, root: str, flt: JobFilter = STANDARD, n: int | None = 1000) -> DataFrame:
    return dash.job_listing(tables.jobs(spark, root), flt, n)


def daily_trend(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return dash.daily_trend(tables.jobs(spark, root), flt)


def daily_trend_all(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings per posting day over all stored postings."""
    return dash.daily_trend(tables.jobs(spark, root), NO_FILTER)


def top_companies(spark: SparkSession, root: str, flt: JobFilter = STANDARD, topn: int = 15) -> DataFrame:
    return dash.top_companies(tables.jobs(spark, root), flt, topn)


def salary_histogram(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return dash.salary_histogram(tables.jobs(spark, root), flt)


def listing_kpis(spark: SparkSession, root: str, flt: JobFilter = STANDARD, n: int | None = 1000) -> DataFrame:
    return dash.listing_kpis(dash.job_listing(tables.jobs(spark, root), flt, n))


def skill_categories(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.skill_categories(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def category_breakdown(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.category_breakdown(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def category_skill_counts(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.category_skill_counts(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def category_report(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.category_report(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def salary_by_category(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.salary_by_category(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def approx_salary_quantiles_by_category(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.approx_salary_quantiles_by_category(
        tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def monthly_category_demand(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    return skills.monthly_category_demand(tables.jobs(spark, root), tables.job_skills(spark, root), flt)


def company_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return skills.company_category_mix(tables.jobs(spark, root), tables.job_skills(spark, root))


def posting_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Expected new postings per skill category in the coming weeks."""
    return forecast.forecast(forecast.category_days(tables.jobs(spark, root), tables.job_skills(spark, root)), weeks)


def rolling_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings, companies and locations of every day and the 30 before it."""
    summaries = distinct_counts.DailySummaries(spark, scratch_path(spark, "daily-summaries"))
    summaries.add(tables.jobs(spark, root), 0)
    return summaries.rolling()


def dq_job_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_job_counts(tables.jobs(spark, root))


def dq_skill_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_skill_rows(tables.job_skills(spark, root))


def dq_top_skills(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_top_skills(tables.job_skills(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_violations(tables.jobs(spark, root))


def orphan_skills(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_skills(tables.jobs(spark, root), tables.job_skills(spark, root))


def salary_range_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.salary_range_anomalies(tables.jobs(spark, root))


def skills_per_posting(spark: SparkSession, root: str) -> DataFrame:
    return quality.skills_per_posting(tables.jobs(spark, root), tables.job_skills(spark, root))


def stored_skill_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.stored_skill_coverage(tables.jobs(spark, root), tables.job_skills(spark, root))


# --- Reference SQL (DuckDB) for the standard filter, used by the tests -----

STANDARD_WHERE_SQL = (
    "date_posted BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' "
    "AND avg_salary BETWEEN 0 AND 250000 "
    "AND (title ILIKE '%data%' OR company ILIKE '%data%' OR location ILIKE '%data%')"
)

JOB_LISTING_SQL = f"""
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted
FROM jobs WHERE {STANDARD_WHERE_SQL}
ORDER BY date_posted DESC, job_id DESC LIMIT 1000
"""

DAILY_TREND_SQL = f"""
SELECT date_posted AS d, count(DISTINCT job_id)::BIGINT AS jobs
FROM jobs WHERE {STANDARD_WHERE_SQL} GROUP BY 1 ORDER BY 1
"""

DAILY_TREND_ALL_SQL = """
SELECT date_posted AS d, count(DISTINCT job_id)::BIGINT AS jobs
FROM jobs WHERE date_posted IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_COMPANIES_SQL = f"""
SELECT company, c, (row_number() OVER (ORDER BY c DESC, company ASC NULLS LAST))::INT AS rank
FROM (SELECT company, count(DISTINCT job_id)::BIGINT AS c FROM jobs
      WHERE {STANDARD_WHERE_SQL} GROUP BY company)
ORDER BY c DESC, company ASC NULLS LAST LIMIT 15
"""

SALARY_HISTOGRAM_SQL = f"""
SELECT bin, bin_min, bin_max, c,
       CAST(trunc(bin_min) AS BIGINT)::VARCHAR || '–' || CAST(trunc(bin_max) AS BIGINT)::VARCHAR AS range
FROM (SELECT CAST(floor((avg_salary - 0) * 20 / (250000 - 0)) AS BIGINT) + 1 AS bin,
             min(avg_salary) AS bin_min, max(avg_salary) AS bin_max, count(*)::BIGINT AS c
      FROM jobs WHERE {STANDARD_WHERE_SQL} GROUP BY 1)
ORDER BY bin
"""

LISTING_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS jobs_shown, count(DISTINCT company)::BIGINT AS unique_companies,
       count(DISTINCT location)::BIGINT AS unique_locations
FROM ({JOB_LISTING_SQL})
"""

_SCRUB_SQL = "lower(regexp_replace(skill, '[^a-z0-9+#. /-]', ' ', 'g'))"

def _category_sql(skill: str, rules: list[tuple[str, list[str]]]) -> str:
    """The first category one of whose terms occurs in a skill."""
    found = " ".join(f"WHEN regexp_matches({skill}, '{'|'.join(terms)}') THEN '{name}'" for name, terms in rules)
    return f"CASE {found} ELSE '{OTHER}' END"


_OVERVIEW_CASE_SQL = _category_sql("s", OVERVIEW_RULES)

SKILL_CATEGORIES_SQL = f"""
WITH f AS (SELECT DISTINCT job_id FROM jobs WHERE {STANDARD_WHERE_SQL}),
b AS (SELECT s.job_id, {_SCRUB_SQL} AS s FROM job_skills s JOIN f USING (job_id))
SELECT {_OVERVIEW_CASE_SQL} AS cat, count(DISTINCT job_id)::BIGINT AS c
FROM b GROUP BY 1 ORDER BY c DESC, cat
"""

# One row per category and listed skill of passing postings: how often it is stored, and where.
CATEGORY_SKILL_ITEMS_SQL = f"""
SELECT {_category_sql('skill', BREAKDOWN_RULES)} AS cat, skill, count(*)::BIGINT AS c, list(DISTINCT job_id) AS ids
FROM (SELECT job_id, trim(regexp_replace({_SCRUB_SQL}, '\\s+', ' ', 'g')) AS skill FROM job_skills)
WHERE job_id IN (SELECT job_id FROM jobs WHERE {STANDARD_WHERE_SQL})
  AND length(skill) BETWEEN 2 AND 50 AND length(skill) - length(replace(skill, ' ', '')) < 4
  AND NOT regexp_matches(skill, '{'|'.join(skills.STOP_TERMS)}')
GROUP BY ALL
"""

CATEGORY_SKILL_COUNTS_SQL = f"SELECT cat, skill, c FROM ({CATEGORY_SKILL_ITEMS_SQL})"

CATEGORY_BREAKDOWN_SQL = f"""
SELECT cat, len(list_distinct(flatten(list(ids))))::BIGINT AS postings, sum(c)::BIGINT AS occurrences,
       string_agg(format('{{}} ({{}})', skill, c), ', ' ORDER BY c DESC, skill) AS included_skills
FROM ({CATEGORY_SKILL_ITEMS_SQL}) GROUP BY cat ORDER BY 2 DESC, 3 DESC, 1
"""

DQ_JOB_COUNTS_SQL = "SELECT count(*)::BIGINT AS jobs, count(DISTINCT job_id)::BIGINT AS distinct_jobs FROM jobs"

DQ_SKILL_ROWS_SQL = "SELECT count(*)::BIGINT AS skill_rows FROM job_skills"

DQ_TOP_SKILLS_SQL = """
SELECT skill, c, (row_number() OVER (ORDER BY c DESC, skill ASC NULLS LAST))::INT AS rank
FROM (SELECT skill, count(*)::BIGINT AS c FROM job_skills GROUP BY skill)
ORDER BY c DESC, skill ASC NULLS LAST LIMIT 10
"""

KEY_VIOLATIONS_SQL = """
SELECT job_id, count(*)::BIGINT AS c FROM jobs GROUP BY job_id
HAVING job_id IS NULL OR count(*) > 1
"""

ORPHAN_SKILLS_SQL = """
SELECT job_id, skill FROM job_skills s
WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = s.job_id)
"""

SALARY_RANGE_ANOMALIES_SQL = """
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted,
       salary_min - salary_max AS gap
FROM jobs WHERE salary_min > salary_max
"""

SKILLS_PER_POSTING_SQL = """
WITH ids AS (SELECT DISTINCT job_id FROM jobs WHERE job_id IS NOT NULL),
n AS (SELECT job_id, count(DISTINCT skill) AS k FROM job_skills WHERE job_id IS NOT NULL GROUP BY 1)
SELECT coalesce(k, 0)::BIGINT AS n_skills, count(*)::BIGINT AS postings
FROM ids LEFT JOIN n USING (job_id) GROUP BY 1 ORDER BY 1
"""


RESULTS = ["listing", "trend", "companies", "salary_histogram", "category_report", "kpis"]


def dashboard_results(jobs: DataFrame, skills_df: DataFrame, flt: JobFilter, n: int = 1000,
                      topn: int = 15, persist: bool = True) -> dict[str, DataFrame]:
    """All result tables of one dashboard view, keyed by ``RESULTS`` names,
    plus ``filtered``: the passing postings they all read. With ``persist``
    the filtered postings are kept (memory, spilling to disk) so the six
    results share one scan; the caller unpersists ``filtered`` when done."""
    filtered = flt.apply(jobs)
    if persist:
        filtered = filtered.persist(StorageLevel.MEMORY_AND_DISK)
    everything = JobFilter("", None, None, None, None)
    listing = dash.job_listing(filtered, everything, n)
    hist = dash.salary_histogram(filtered, JobFilter("", None, None, flt.smin, flt.smax))
    return {
        "listing": listing,
        "trend": dash.daily_trend(filtered, everything),
        "companies": dash.top_companies(filtered, everything, topn),
        "salary_histogram": hist,
        "category_report": skills.category_report(filtered, skills_df, everything),
        "kpis": dash.listing_kpis(listing),
        "filtered": filtered,
    }


def dashboard_refresh(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    """One dashboard view as a single table: ``result, row`` with each
    result row as JSON text, in the dashboard's order. It runs as one query,
    so nothing is kept between results."""
    parts = dashboard_results(tables.jobs(spark, root), tables.job_skills(spark, root), flt, persist=False)
    out = None
    for i, name in enumerate(RESULTS):
        df = parts[name]
        rows = df.select(F.lit(i).alias("part"), F.lit(name).alias("result"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out.select("result", "row")

_PAIRS_SQL = f"""
pairs AS (SELECT DISTINCT job_id, cat FROM (
  SELECT job_id, {_OVERVIEW_CASE_SQL} AS cat FROM (SELECT job_id, {_SCRUB_SQL} AS s FROM job_skills
                                                   WHERE job_id IS NOT NULL)))
"""

SALARY_BY_CATEGORY_SQL = f"""
WITH {_PAIRS_SQL},
sal AS (SELECT job_id, min(avg_salary) AS salary FROM jobs WHERE {STANDARD_WHERE_SQL} GROUP BY 1)
SELECT cat, count(*)::BIGINT AS postings, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary)::DOUBLE AS mean_salary
FROM pairs JOIN sal USING (job_id) GROUP BY cat
"""

MONTHLY_CATEGORY_DEMAND_SQL = f"""
WITH {_PAIRS_SQL},
m AS (SELECT DISTINCT job_id, date_trunc('month', date_posted)::DATE AS month FROM jobs WHERE {STANDARD_WHERE_SQL})
SELECT month, cat, count(DISTINCT job_id)::BIGINT AS c FROM pairs JOIN m USING (job_id) GROUP BY 1, 2
"""

COMPANY_CATEGORY_MIX_SQL = f"""
WITH {_PAIRS_SQL},
cj AS (SELECT DISTINCT company, job_id FROM jobs WHERE job_id IS NOT NULL),
t AS (SELECT company, count(*) AS company_postings FROM cj GROUP BY company)
SELECT cj.company, cat, count(DISTINCT cj.job_id)::BIGINT AS postings, any_value(t.company_postings)::BIGINT AS company_postings
FROM cj JOIN pairs USING (job_id) JOIN t ON t.company IS NOT DISTINCT FROM cj.company
GROUP BY cj.company, cat
"""

STORED_SKILL_COVERAGE_SQL = """
WITH ids AS (SELECT job_id, min(date_posted) AS d FROM jobs WHERE job_id IS NOT NULL GROUP BY 1),
s AS (SELECT job_id, bool_and(skill = 'nan') AS nan_only FROM job_skills WHERE job_id IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS postings,
       count(*) FILTER (WHERE s.job_id IS NULL)::BIGINT AS no_skills,
       count(*) FILTER (WHERE coalesce(nan_only, false))::BIGINT AS nan_only
FROM ids LEFT JOIN s USING (job_id) GROUP BY 1
"""

CATEGORY_REPORT_SQL = f"""
WITH o AS ({SKILL_CATEGORIES_SQL}),
b AS ({CATEGORY_BREAKDOWN_SQL}),
d AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t in DEFINITIONS)}) v(category, description))
SELECT o.cat AS category, b.postings, b.occurrences, d.description AS category_includes, b.included_skills
FROM o LEFT JOIN b ON b.cat = o.cat LEFT JOIN d ON d.category = o.cat
WHERE EXISTS (SELECT 1 FROM b)
"""

SQL_FILTERED_JOBS_SQL = f"""
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted
FROM jobs WHERE {STANDARD_WHERE_SQL}
"""
