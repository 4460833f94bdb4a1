"""Versions, vacancies, pay and the lasting store, with answers worked out by
hand. The postings are made up."""

from __future__ import annotations

import datetime as dt
import os

from hirelake import __main__ as command_line
from hirelake import schemas
from hirelake.plans import load
from hirelake.session import scratch_path
from hirelake.sources import tables
from hirelake.sources.store import PostingStore


def landed(spark, *rows):
    """Landed postings from (day, page, id, title, min, max, period, description)."""
    names = [f.name for f in schemas.POSTINGS.fields]
    full = []
    for day, page, job, title, low, high, period, text in rows:
        r = dict.fromkeys(names)
        r |= {"ingest_date": dt.date(2025, 1, day), "query": "q", "page": page, "job_id": job, "job_title": title,
              "employer_name": "c", "job_location": "l", "job_min_salary": low, "job_max_salary": high,
              "job_salary_period": period, "job_posted_at_datetime_utc": f"2025-01-{day:02d}T00:00:00.000Z",
              "job_description": text}
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, schemas.POSTINGS)


def test_loads_last_and_questions_see_them(spark, sf001):
    folder = scratch_path(spark, "folder")
    for name in ("jobs", "job_skills", "postings", "raw_pages"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    before = tables.jobs(spark, folder).count()
    command_line.main(["load_postings", folder, f"{folder}/first"])
    inserted = spark.read.parquet(f"{folder}/first").count()
    assert inserted > 0 and tables.jobs(spark, folder).count() == before + inserted
    command_line.main(["load_postings", folder, f"{folder}/second"])
    assert spark.read.parquet(f"{folder}/second").count() == 0
    command_line.main(["daily_trend", folder, f"{folder}/trend", "--keyword", "", "--from", "2025-03-01", "--to", "2025-03-31"])
    days = [r.d for r in spark.read.parquet(f"{folder}/trend").collect()]
    assert days and min(days) >= dt.date(2025, 3, 1) and max(days) <= dt.date(2025, 3, 31)
    layout = tables.posting_store(spark, folder).month_layout().collect()
    assert sum(r.postings for r in layout) == inserted and all(r.files > 0 and r.bytes > 0 for r in layout)


def test_load_report_counts_what_a_load_per_folder_inserts(spark, sf001):
    report = {r.load_date: (r.postings, r.skills) for r in load.load_report(spark, sf001).collect()}
    pages = tables.raw_pages(spark, sf001)
    store = load._store_over(spark, sf001, "by-folder")
    for day in sorted(report)[:3]:
        one = load.backfill(store, pages.where(pages["path"].startswith(f"raw/{day}/")))
        assert (one.postings, one.skills) == report[day]


def test_a_new_store_is_known_to_be_empty_before_anything_runs(spark):
    loaded = PostingStore(spark, scratch_path(spark, "new-store")).loaded()
    assert loaded.columns == schemas.STORED.names
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in schemas.STORED]
    assert all(f.nullable for f in loaded.schema)
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan <empty>" in plan, plan
    assert loaded.count() == 0
