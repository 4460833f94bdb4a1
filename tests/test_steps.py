"""Single steps of the pipeline on small hand-made rows, odd values included.

All rows below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hirelake import schemas
from hirelake.operators import skills as sk
from hirelake.operators.cleaning import dedupe_skills, explode_skills
from hirelake.operators.filters import (
    JobFilter,
    filter_date_range,
    filter_jobs,
    filter_keyword,
    filter_salary_range,
)


def jobs_df(spark):
    rows = [
        ("a", "Data Engineer", "Acme", "Remote", Decimal("10"), Decimal("20"), Decimal("15"), dt.date(2025, 7, 1)),
        ("b", "Nurse", "DataWorks", None, Decimal("0"), Decimal("0"), Decimal("0"), dt.date(2025, 7, 31)),
        ("c", "Analyst", None, "Austin", Decimal("250000"), Decimal("250000"), Decimal("250000"), None),
        ("d", "data intern", "X", "Y", Decimal("250001"), Decimal("250001"), Decimal("250001"), dt.date(2025, 8, 1)),
    ]
    return spark.createDataFrame(rows, schemas.JOBS)


def ids(df):
    return sorted(r.job_id for r in df.collect())


def test_filter_steps(spark):
    j = jobs_df(spark)
    assert ids(filter_date_range(j, dt.date(2025, 7, 1), dt.date(2025, 7, 31))) == ["a", "b"]
    assert ids(filter_date_range(j, None, None)) == ["a", "b", "d"]
    assert ids(filter_salary_range(j, 0, 250000)) == ["a", "b", "c"]
    assert ids(filter_keyword(j, "DATA")) == ["a", "b", "d"]
    assert ids(filter_keyword(j, "")) == ["a", "b", "c", "d"]
    flt = JobFilter("data", dt.date(2025, 7, 1), dt.date(2025, 7, 31), 0, 250000)
    assert ids(filter_jobs(j, flt)) == ["a", "b"]


def test_explode_and_dedupe_skills(spark):
    rows = spark.createDataFrame([("a", ["sql", "python"]), ("b", []), ("c", None)],
                                 "job_id string, skills array<string>")
    assert sorted(tuple(r) for r in explode_skills(rows).collect()) == [("a", "python"), ("a", "sql")]
    pairs = spark.createDataFrame(
        [("a", " SQL "), ("a", "sql"), ("a", None), ("b", "Python "), (None, "x"), (None, "X")],
        "job_id string, skill string")
    got = sorted((r.job_id or "", r.skill) for r in dedupe_skills(pairs).collect())
    assert got == [("", "x"), ("a", "sql"), ("b", "python")]


def test_join_and_scope_steps(spark):
    j = jobs_df(spark)
    skills = spark.createDataFrame([("a", "sql"), ("a", "sql"), ("c", "aws"), (None, "r")], schemas.JOB_SKILLS)
    flt = JobFilter("", None, None, 0, 250000)
    joined = sorted(tuple(r) for r in sk.join_job_skills(skills, flt.apply(j)).collect())
    assert joined == [("a", "sql"), ("a", "sql")]
    assert sk.skills_in_scope(skills, j, flt).count() == 2


def test_command_line_runs_a_question(spark, sf001, capsys):
    from hirelake.__main__ import JOBS, main
    from hirelake.session import scratch_path
    assert main(["--list"]) == 0
    assert "daily_trend" in capsys.readouterr().out
    out = scratch_path(spark, "cli")
    assert main(["daily_trend", sf001, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["daily_trend"](spark, sf001).count()
