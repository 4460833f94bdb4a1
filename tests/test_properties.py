"""Invariants over randomly generated stored postings and skills.

The generated rows are made up for the test; they include null companies and
locations, repeated ids, boundary salaries and skills with odd characters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake import schemas
from hirelake.operators import dashboard as dash
from hirelake.operators import skills as sk
from hirelake.operators.filters import JobFilter

TITLES = ["Data Engineer", "data analyst", "Nurse", "ML Engineer", None]
COMPANIES = ["Acme", "DataWorks", "acme ", None]
SKILLS = ["python", "SQL", "power bi", "powerbi", "excel", "aws", "r", "c++, java", "drug screen",
          "machine  learning", "Résumé", "spark", "", "nan", "5+ years of sql"]

job = st.tuples(
    st.sampled_from([f"j{i}" for i in range(12)]),
    st.sampled_from(TITLES),
    st.sampled_from(COMPANIES),
    st.sampled_from(["Remote", "Austin, TX", None]),
    st.sampled_from([Decimal("0"), Decimal("27.5"), Decimal("90000"), Decimal("125000.5"),
                     Decimal("250000"), Decimal("250000.000001"), Decimal("-5")]),
    st.one_of(st.none(), st.dates(dt.date(2025, 6, 25), dt.date(2025, 8, 5))),
)
skill = st.tuples(st.sampled_from([f"j{i}" for i in range(12)] + [None]), st.sampled_from(SKILLS))
FLT = JobFilter("data", dt.date(2025, 7, 1), dt.date(2025, 7, 31), 0, 250000)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, jobs, skills):
    rows = [(j, t, c, loc, a, a, a, d) for j, t, c, loc, a, d in jobs]
    jdf = spark.createDataFrame(rows, schemas.JOBS)
    sdf = spark.createDataFrame(skills, schemas.JOB_SKILLS)
    return jdf, sdf


@SETTINGS
@given(jobs=st.lists(job, min_size=1, max_size=25))
def test_histogram_and_trend_add_up(spark, jobs):
    jdf, _ = frames(spark, jobs, [])
    passing = FLT.apply(jdf)
    hist = dash.salary_histogram(jdf, FLT).collect()
    assert sum(r.c for r in hist) == passing.count()
    assert all(1 <= r.bin <= 21 for r in hist)
    ids_with_one_date = passing.groupBy("job_id").agg({"date_posted": "count"}).count()
    trend = dash.daily_trend(jdf, FLT).collect()
    if passing.select("job_id", "date_posted").distinct().count() == ids_with_one_date:
        assert sum(r.jobs for r in trend) == ids_with_one_date


@SETTINGS
@given(jobs=st.lists(job, min_size=1, max_size=20), skills=st.lists(skill, max_size=40))
def test_breakdown_postings_never_exceed_occurrences(spark, jobs, skills):
    jdf, sdf = frames(spark, jobs, skills)
    rows = sk.category_breakdown(jdf, sdf, FLT).collect()
    assert all(r.postings <= r.occurrences for r in rows)
    counts = sk.category_skill_counts(jdf, sdf, FLT).collect()
    for r in rows:
        assert sum(c.c for c in counts if c.cat == r.cat) == r.occurrences
    report = sk.category_report(jdf, sdf, FLT).collect()
    overview = {r.cat for r in sk.skill_categories(jdf, sdf, FLT).collect()}
    assert (not rows and not report) or {r.category for r in report} == overview


@SETTINGS
@given(jobs=st.lists(job, min_size=1, max_size=25))
def test_listing_kpis_follow_the_listing(spark, jobs):
    jdf, _ = frames(spark, jobs, [])
    for n in (3, None):
        listing = dash.job_listing(jdf, FLT, n).collect()
        k = dash.listing_kpis(dash.job_listing(jdf, FLT, n)).first()
        assert k.jobs_shown == len(listing)
        assert k.unique_companies == len({r.company for r in listing if r.company is not None})
        assert k.unique_locations == len({r.location for r in listing if r.location is not None})
