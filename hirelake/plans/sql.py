"""The dashboard filter answered through SQL text with named parameters.

The five filter values are bound by name (``spark.sql(text, args=...)``), so
a keyword holding quotes is only ever a value; ``%`` and ``_`` in it still act
as wildcards, as in the DataFrame filter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import like_pattern
from hirelake.operators.filters import STANDARD, JobFilter
from hirelake.sources import tables

# The largest amount that a stored average salary can hold.
WIDEST = Decimal("999999999999999.999999")

FILTERED_JOBS_SQL = """
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted
FROM jobs
WHERE date_posted BETWEEN :start_d AND :end_d
  AND avg_salary BETWEEN :smin AND :smax
  AND (:keyword = ''
       OR title ILIKE :pattern OR company ILIKE :pattern OR location ILIKE :pattern)
"""


def register_tables(spark: SparkSession, root: str) -> None:
    """Register the folder's stored tables as ``jobs`` and ``job_skills``."""
    tables.jobs(spark, root).createOrReplaceTempView("jobs")
    tables.job_skills(spark, root).createOrReplaceTempView("job_skills")


def run_sql(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL over the registered tables with values bound by name."""
    return spark.sql(sql, args=params or {})


def filter_params(flt: JobFilter) -> dict:
    return {
        "keyword": flt.keyword,
        "pattern": like_pattern(flt.keyword),
        "start_d": flt.start_d,
        "end_d": flt.end_d,
        # An open bound is the end of the column's range.
        "smin": -WIDEST if flt.smin is None else Decimal(str(flt.smin)),
        "smax": WIDEST if flt.smax is None else Decimal(str(flt.smax)),
    }


def sql_filtered_jobs(spark: SparkSession, root: str, flt: JobFilter = STANDARD) -> DataFrame:
    register_tables(spark, root)
    return run_sql(spark, FILTERED_JOBS_SQL, filter_params(flt))
