"""Refreshing from responses, resuming broken searches and dumping the store,
with answers worked out by hand. All responses and postings are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hirelake import schemas
from hirelake.operators.filters import JobFilter
from hirelake.plans import dump, load
from hirelake.session import scratch_path
from hirelake.sources import responses as rs
from hirelake.sources.store import PostingStore

GOOD, EMPTY, BROKEN = '{"data":[{"job_id":"a"}]}', '{"data":[]}', '{"data":[{"job'


def captures(spark, *rows):
    """Responses from (search, page, status, minute, body)."""
    at = lambda minute: dt.datetime(2025, 1, 1 + minute // 1440, 0, minute % 60)
    return spark.createDataFrame([(q, p, s, at(m), b) for q, p, s, m, b in rows],
                                 "query string, page int, status int, fetched_at timestamp, body string")


def test_broken_searches_resume_at_their_first_lost_page(spark):
    rows = [
        # Page 2 fails twice (one capture repeated), then 3 and 5 are good.
        ("a", 1, 200, 0, GOOD), ("a", 2, 429, 1, ""), ("a", 2, 429, 1, ""), ("a", 2, 500, 2, "x"), ("a", 3, 200, 3, GOOD), ("a", 5, 200, 4, GOOD),
        # Ends with an empty page, in three spellings: complete.
        ("b", 1, 200, 0, GOOD), ("b", 2, 200, 1, EMPTY), ("b", 3, 200, 1, GOOD),
        ("c", 1, 200, 0, '{"data":null}'), ("d", 1, 200, 0, "{}"), ("d", 1, 500, 1, ""),
        # Nothing was asked for behind the last good page: complete.
        ("e", 1, 200, 0, GOOD), ("e", 2, 200, 0, GOOD),
        # Page 1 was never captured; page 11 is beyond the limit.
        ("f", 2, 200, 0, GOOD), ("f", 11, 200, 0, GOOD),
        # A truncated answer and an empty list that is no object; the same search is complete on the next day.
        ("g", 1, 200, 5, BROKEN), ("g", 1, 204, 5, "[]"), ("g", 1, 200, 1440, GOOD),
        ("h", 11, 500, 0, ""), ("h", 0, 500, 0, ""),
        *[("i", p, 200, 0, GOOD) for p in range(1, 11)], ("i", 11, 500, 0, ""),
    ]
    got = sorted(tuple(r) for r in rs.refetch_plan(captures(spark, *rows)).collect())
    day = dt.date(2025, 1, 1)
    assert got == [("a", day, 2, 2, 500, 2), ("f", day, 1, 0, None, 1), ("g", day, 1, 2, 204, 0)]


def posting(job_id, title="data", low=10, day="2025-02-01", **more):
    return {"job_id": job_id, "job_title": title, "job_min_salary": low, "job_posted_at_datetime_utc": day + "T00:00:00Z", **more}


def test_refresh_lands_loads_and_answers_once(spark):
    folder = scratch_path(spark, "folder")
    body = json.dumps({"data": [posting("new", low="12.5", job_highlights={"Qualifications": ["SQL"]}), posting("old", day="2025-03-01"),
                                posting("late", low=None, job_max_salary=5, day="2025-03-01"), posting("unpaid", low=None), posting(None),
                                posting("other", title=7), posting("new", title="data again")]})
    captures(spark, ("q", 1, 200, 0, body), ("q", 1, 200, 0, body)).write.parquet(f"{folder}/responses.parquet")
    old = [("old", "data", None, None, Decimal(1), Decimal(1), Decimal(1), dt.date(2025, 2, 1))] * 2
    spark.createDataFrame(old, schemas.JOBS).write.parquet(f"{folder}/jobs.parquet")
    spark.createDataFrame([], schemas.JOB_SKILLS).write.parquet(f"{folder}/job_skills.parquet")
    store = PostingStore(spark, f"{folder}/store", spark.read.parquet(f"{folder}/jobs.parquet"), spark.read.parquet(f"{folder}/job_skills.parquet"))
    run = lambda flt: sorted((r.d.month, r.jobs, r.new_jobs) for r in load.daily_refresh(spark, folder, flt, store, f"{folder}/landing").collect())
    assert run(JobFilter("data", None, None, 0, 100)) == [(2, 2, 1), (3, 1, 1)]
    assert store.job_skills().collect() == [("new", "sql")]
    assert run(JobFilter("data", None, None, 0, 100)) == [(2, 2, 0), (3, 1, 0)]
    assert run(JobFilter("", None, None, 0, 100)) == [(2, 3, 0), (3, 1, 0)]


def test_dumped_values_come_back_equal(spark):
    texts = ["a\tb", "a\nb\r\n", "\\", "\\\\n", "\\\n\\t", "\\N", "", "é \u0085\x0b\x00", None, "x" * 200_000, "\\\t\\", "end\\"]
    jobs = [(f"id{i}\t", t, None, t, Decimal("90100"), Decimal("0.0001"), Decimal("-0.000001"), dt.date(2025, 1, i + 1))
            for i, t in enumerate(texts)]
    rows = [*jobs, ("id0\t", "b", None, None, None, None, None, None), (None,) * 8, jobs[1]]
    skills = [("id1\t", "c\\d"), ("id1\t", "c\\d"), ("id2\t", ""), ("gone", "x"), (None, "x")]
    path = scratch_path(spark, "dump")
    dump.write_dump(spark.createDataFrame(rows, schemas.JOBS), spark.createDataFrame(skills, schemas.JOB_SKILLS), path)
    assert sorted(map(tuple, dump.read_dump(spark, path, "jobs").collect())) == sorted(jobs)
    assert sorted(map(tuple, dump.read_dump(spark, path, "job_skills").collect())) == [("id1\t", "c\\d"), ("id2\t", "")]
    written = {r.line for r in dump.read_lines(spark, path, "jobs").collect()}
    assert "id0\\t\ta\\tb\t\\N\ta\\tb\t90100.0000\t0.0001\t-0.000001\t2025-01-01" in written
    statements = [r.value for r in spark.read.text(f"{path}/schema").collect()]
    assert statements[1].startswith("CREATE TABLE IF NOT EXISTS jobs (job_id TEXT PRIMARY KEY, title TEXT")
    assert statements[2].endswith("(job_id TEXT REFERENCES jobs (job_id), skill TEXT);")
