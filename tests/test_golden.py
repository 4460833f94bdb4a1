"""Two hand-written landed page files, loaded in order, then every dashboard
result checked against values worked out by hand.

All postings below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from hirelake import schemas
from hirelake.operators import skills as sk
from hirelake.operators.cleaning import clean_postings
from hirelake.operators.filters import JobFilter
from hirelake.plans.load import incremental_load
from hirelake.session import scratch_path


def posting(jid, title, employer, location, lo, hi, posted, quals="absent"):
    p = {"job_id": jid, "job_title": title, "employer_name": employer, "job_location": location,
         "job_min_salary": lo, "job_max_salary": hi,
         "job_posted_at_datetime_utc": f"2025-{posted}:00.000Z" if posted else None}
    if quals != "absent":
        p["job_highlights"] = {"Qualifications": quals}
    return p


PAGE_1 = [
    posting("j1", "Data Scientist", "Acme", "Austin, TX", 100000, 150000, "07-18T23:30",
            [" Python ", "python", "SQL", "Power BI", "", 7, None]),
    posting("j2", "ML Engineer", "DataWorks", "Remote", 90000, None, "07-19T00:00",
            "- AWS - scikit-learn - PowerBI"),
    posting("j3", "Data Analyst", None, "Austin, TX", None, 250000, "07-19T08:00"),
    posting("j4", "Data Engineer", "Acme", "Remote", None, None, "07-19T09:00", ["Hadoop"]),
    posting("j5", "Data Intern", "Acme", None, 25, 30, "07-17T12:00",
            ["Excellent communication", "R", "5+ years of Spark", "C++, Java",
             "Knowledge of state and federal laws"]),
    posting("j6", "Nurse", "Clinic", "Boston, MA", 60000, 70001, "07-19T10:00", ["Drug screen"]),
    posting("j7", "Data Architect", "Beta", "Remote", 120000, 130000, None, ["Docker"]),
]
PAGE_2 = [
    posting("j1", "Data Scientist", "Acme", "Austin, TX", 1, 2, "07-20T00:00", ["Azure"]),
    posting("j4", "Data Engineer", "Acme", "Remote", 80000, 100000, "07-19T09:00",
            ["PySpark", "MySQL", "Python and SQL"]),
]

FILTER = JobFilter("data", dt.date(2025, 7, 1), dt.date(2025, 7, 31), 0, 250000)


def test_report_keeps_overview_categories_missing_from_breakdown(spark):
    # Made-up stored rows: only "r" and "python"; "r" is Other in the overview
    # but is too short for the breakdown, so Other has null measures.
    jobs = spark.createDataFrame(
        [("a", "Data Eng", "X", "Y", Decimal("1"), Decimal("1"), Decimal("1"), dt.date(2025, 7, 2))],
        "job_id string, title string, company string, location string, salary_min decimal(18,4), "
        "salary_max decimal(18,4), avg_salary decimal(21,6), date_posted date")
    skills = spark.createDataFrame([("a", "r"), ("a", "python")], "job_id string, skill string")
    rows = {r.category: r for r in sk.category_report(jobs, skills, FILTER).collect()}
    assert set(rows) == {"Other", "Programming"}
    assert rows["Other"].postings is None and rows["Other"].included_skills is None
    only_powerbi = spark.createDataFrame([("a", "powerbi")], "job_id string, skill string")
    rows = [tuple(r) for r in sk.category_report(jobs, only_powerbi, FILTER)
            .select("category", "postings").collect()]
    assert rows == [("Other", None)]


def test_report_reads_each_table_once(spark):
    jobs, skills = scratch_path(spark, "jobs"), scratch_path(spark, "skills")
    spark.createDataFrame([], schemas.JOBS).write.parquet(jobs)
    spark.createDataFrame([], schemas.JOB_SKILLS).write.parquet(skills)
    report = sk.category_report(spark.read.schema(schemas.JOBS).parquet(jobs),
                                spark.read.schema(schemas.JOB_SKILLS).parquet(skills), FILTER)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
