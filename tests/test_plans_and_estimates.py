"""Plan shapes (pushdown, distributed top-k, no Python per row) and the
estimates' error bounds, page-file profiling against a plain-Python reading,
and the export's convergence."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import os
import re

from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators import approx, dashboard as dash
from hirelake.operators.filters import STANDARD
from hirelake.plans import dashboard, landed, load
from hirelake.sources import tables


def plan(df) -> str:
    """The formatted physical plan as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def all_queries(spark, folder):
    return [
        dashboard.job_listing(spark, folder), dashboard.daily_trend(spark, folder),
        dashboard.top_companies(spark, folder), dashboard.salary_histogram(spark, folder),
        dashboard.category_report(spark, folder), landed.clean_postings(spark, folder),
        landed.read_raw_pages(spark, folder), landed.near_duplicate_postings(spark, folder),
        landed.query_overlap(spark, folder), landed.skill_cooccurrence(spark, folder),
    ]


def test_no_python_evaluation_in_plans(spark, sf001):
    for df in all_queries(spark, sf001):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_filter_ranges_reach_the_scan(spark, sf001):
    text = plan(dashboard.daily_trend(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(date_posted,2025-01-01)" in text
    assert "LessThanOrEqual(avg_salary" in text


def test_listing_is_a_distributed_top_k(spark, sf001):
    text = plan(dashboard.job_listing(spark, sf001))
    assert "TakeOrderedAndProject" in text and "Sort [" not in text
    text = plan(dashboard.top_companies(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_listing_without_limit_returns_every_passing_row(spark, sf001):
    jobs = tables.jobs(spark, sf001)
    assert dash.job_listing(jobs, STANDARD, None).count() == STANDARD.apply(jobs).count()


def exact_and_estimate(est, exact, key, col):
    e = {r[key]: r[col] for r in est.collect()}
    x = {r[key]: r[col] for r in exact.collect()}
    return e, x


def test_approx_distinct_companies_by_day(spark, sf001):
    p = tables.postings(spark, sf001)
    exact = p.groupBy("ingest_date").agg(F.count_distinct("employer_name").alias("companies"))
    e, x = exact_and_estimate(approx.approx_distinct_companies_by_day(p), exact, "ingest_date", "companies")
    assert set(e) == set(x)
    rel = [abs(e[k] - x[k]) / max(x[k], 1) for k in x]
    assert max(rel) <= 0.15 and sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


def test_approx_distinct_postings_by_query(spark, sf001):
    p = tables.postings(spark, sf001)
    got = {r.query: r for r in approx.approx_distinct_postings_by_query(p).collect()}
    exact = {r.query: r for r in p.groupBy("query").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("job_id").alias("ids"),
        F.count_distinct("employer_name").alias("companies")).collect()}
    assert set(got) == set(exact)
    for q, x in exact.items():
        assert got[q].rows == x.rows
        assert abs(got[q].ids - x.ids) <= 0.05 * x.ids
        assert abs(got[q].companies - x.companies) <= 0.05 * x.companies


def test_approx_daily_trend(spark, sf001):
    jobs = tables.jobs(spark, sf001)
    e, x = exact_and_estimate(approx.approx_daily_trend(jobs, STANDARD), dash.daily_trend(jobs, STANDARD),
                              "d", "jobs")
    assert set(e) == set(x)
    assert all(abs(e[k] - x[k]) <= (2 if x[k] < 40 else 0.05 * x[k]) for k in x)


def test_approx_top_skills(spark, sf001):
    s = tables.job_skills(spark, sf001)
    n = s.count()
    exact = {r.skill: r.c for r in s.groupBy("skill").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.skill: r.c for r in approx.approx_top_skills(s, 20).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) <= 20
    assert all(abs(c - exact[k]) <= 0.01 * n for k, c in got.items())
    assert all(k in got for k, c in exact.items() if c > kth + 0.02 * n)
    assert all(exact[k] >= kth - 0.02 * n for k in got)


def test_approx_quartiles(spark, sf001):
    from hirelake.operators import skills as sk
    jobs, skills = tables.jobs(spark, sf001), tables.job_skills(spark, sf001)
    pairs = sk.category_salary_pairs(jobs, skills, STANDARD)
    values = {}
    for r in pairs.collect():
        values.setdefault(r.cat, []).append(float(r.salary))
    for r in sk.approx_salary_quantiles_by_category(jobs, skills, STANDARD).collect():
        v = values[r.cat]
        assert r.n == len(v)
        for q, est in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            below = sum(x < est for x in v)
            at_or_below = sum(x <= est for x in v)
            assert below <= (q + 0.01) * len(v) and at_or_below >= (q - 0.01) * len(v)


def test_sample_is_reproducible_and_near_its_fraction(spark, sf001):
    p = tables.postings(spark, sf001)
    a = approx.sample_postings(p, 0.1, seed=5)
    b = approx.sample_postings(p, 0.1, seed=5)
    ra = sorted(map(str, a.collect()))
    assert ra == sorted(map(str, b.collect()))
    n = p.count()
    sd = math.sqrt(n * 0.1 * 0.9)
    assert abs(len(ra) - 0.1 * n) <= 4 * sd


def python_profile(objects):
    """Field profile of valid page files, read with the json module."""
    stats = {}
    for path, content in objects:
        if not re.fullmatch(r"raw/\d{4}-\d{2}-\d{2}/page_\d+\.json", path):
            continue
        try:
            arr = json.loads(content)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for obj in arr:
            if not isinstance(obj, dict):
                continue
            fields = {}

            def walk(prefix, o):
                for k, v in o.items():
                    if isinstance(v, dict):
                        walk(prefix + k + ".", v)
                    else:
                        fields[prefix + k] = v
            walk("", obj)
            for f, v in fields.items():
                s = stats.setdefault(f, [0, 0, set()])
                s[0] += 1
                if v is not None:
                    s[1] += 1
                    s[2].add("string" if isinstance(v, str) else "boolean" if isinstance(v, bool)
                             else "array" if isinstance(v, list) else "number")
    return {f: (a, b, sorted(t)) for f, (a, b, t) in stats.items()}


def test_rebuild_then_load_inserts_nothing(spark, sf001):
    from hirelake.operators.cleaning import clean_landed_postings
    from hirelake.session import scratch_path
    from hirelake.sources.store import PostingStore
    store = PostingStore(spark, scratch_path(spark, "rebuild-test"))
    clean = clean_landed_postings(tables.postings(spark, sf001))
    load.rebuild(store, clean)
    n = store.loaded().count()
    report = load.incremental_load(store, clean)
    assert report.postings == 0 and store.loaded().count() == n


def test_quarantine_diverts_failing_rows_and_passes_the_rest(spark, sf001):
    from hirelake.operators.cleaning import quarantine_postings
    from hirelake.plans.landing import divert_quarantine
    from hirelake.session import scratch_path
    postings = tables.postings(spark, sf001)
    path = scratch_path(spark, "q")
    passing = divert_quarantine(postings, path)
    failed = spark.read.parquet(path)
    assert failed.count() == quarantine_postings(postings).count()
    assert passing.count() + failed.count() == postings.count()
    assert passing.columns == postings.columns


def test_small_and_large_batch_loads_agree(spark, sf001):
    from hirelake.operators.cleaning import clean_landed_postings
    from hirelake.session import scratch_path
    from hirelake.sources.store import PostingStore
    clean = clean_landed_postings(tables.postings(spark, sf001))
    out = []
    for limit in ("-1", "1g"):  # joins by shuffle, then by broadcast
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        store = PostingStore(spark, scratch_path(spark, "load"), base_jobs=tables.jobs(spark, sf001))
        report = load.incremental_load(store, clean)
        out.append((report.postings, report.skills,
                    sorted(map(tuple, store.loaded().select("job_id", "avg_salary", "skills").collect()))))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert out[0] == out[1] and out[0][0] > 0


def test_small_batch_load_does_not_shuffle_the_stored_ids(spark, sf001):
    from hirelake.operators.versions import new_jobs_only
    jobs = tables.jobs(spark, sf001)
    batch = jobs.limit(5).select("job_id").persist()
    batch.count()
    text = plan(new_jobs_only(batch, jobs))
    batch.unpersist()
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_dashboard_refresh_equals_the_single_results(spark, sf001):
    got = {}
    for r in dashboard.dashboard_refresh(spark, sf001).collect():
        got.setdefault(r.result, []).append(json.loads(r.row))
    assert set(got) == set(dashboard.RESULTS)
    trend = {row["d"]: row["jobs"] for row in got["trend"]}
    assert trend == {str(r.d): r.jobs for r in dashboard.daily_trend(spark, sf001).collect()}
    assert len(got["listing"]) == dashboard.job_listing(spark, sf001).count()
    ranked = sorted(got["companies"], key=lambda row: row["rank"])
    assert [row.get("company") for row in ranked] == \
        [r.company for r in dashboard.top_companies(spark, sf001).collect()]


def test_winner_of_a_hot_id_is_aggregated_map_side(spark):
    from hirelake.operators.versions import first_seen_posting
    # Made-up deliveries: one id holds a third of all rows.
    rows = [("hot", dt.date(2025, 7, 1 + i % 20), i % 7 + 1, f"t{i % 5}") for i in range(3000)]
    rows += [(f"id{i}", dt.date(2025, 7, 2), 1, "t") for i in range(6000)]
    df = spark.createDataFrame(rows, "job_id string, ingest_date date, page int, title string").select(
        "*", F.lit(None).cast("string").alias("company"), F.lit(None).cast("string").alias("location"),
        F.lit(1).cast(schemas.SALARY).alias("salary_min"), F.lit(1).cast(schemas.SALARY).alias("salary_max"),
        F.lit(1).cast(schemas.AVG_SALARY).alias("avg_salary"), F.lit(None).cast("date").alias("date_posted"),
        F.array().cast("array<string>").alias("skills"))
    winners = first_seen_posting(df)
    assert "partial_min" in plan(winners)
    hot = winners.where("job_id = 'hot'").first()
    assert (hot.ingest_date, hot.page, hot.title) == (dt.date(2025, 7, 1), 1, "t0")
    assert winners.count() == 6001
