"""Landing, migration and backfill on small hand-made inputs with odd cases:
empty and failed pages, retries, broken and stray files, page numbers of
different width, repeated and null ids.

All responses and page files below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelake.plans import landing
from hirelake.plans.load import backfill
from hirelake.session import scratch_path
from hirelake.sources import responses as rs
from hirelake.sources.store import PostingStore

UTC = dt.timezone.utc


def body(*ids, extra=None):
    data = [{"job_id": i, "job_title": "Data Engineer", "job_min_salary": 10, "job_max_salary": 20,
             "job_highlights": {"Qualifications": ["SQL"]}, "x_unknown": {"a": [1, 2]}} for i in ids]
    if extra:
        data.append(extra)
    return json.dumps({"status": "OK", "data": data})


def ts(day, minute):
    return dt.datetime(2025, 7, day, 23, minute, tzinfo=UTC)


def responses(spark):
    rows = [
        # run ("data", 07-19): pages 1, 2 good; 3 empty; 4 good but after the gap
        ("data", 1, 200, ts(19, 1), body("a", "b")),
        ("data", 2, 429, ts(19, 2), "rate limited"),
        ("data", 2, 200, ts(19, 3), body("c", extra={"job_id": None, "n": 1})),
        ("data", 2, 200, ts(19, 3), body("c", extra={"job_id": None, "n": 1})),
        ("data", 3, 200, ts(19, 4), json.dumps({"status": "OK", "data": []})),
        ("data", 4, 200, ts(19, 5), body("d")),
        # run ("data", 07-20): page 1 broken, so nothing lands for that run
        ("data", 1, 200, ts(20, 1), '{"status": "OK", "data": [{"job_id": "e"'),
        # run ("nurse", 07-19): a retried page 1, the later capture wins
        ("nurse", 1, 200, ts(19, 10), body("n1")),
        ("nurse", 1, 200, ts(19, 20), body("n2")),
        ("nurse", 2, 500, ts(19, 21), ""),
    ]
    return spark.createDataFrame(rows, "query string, page int, status int, fetched_at timestamp, body string")


def test_ingest_responses_runs_and_pages(spark):
    got = sorted((r.ingest_date.day, r.query, r.page, r.position, r.job_id)
                 for r in rs.ingest_responses(responses(spark)).collect())
    assert got == [(19, "data", 1, 0, "a"), (19, "data", 1, 1, "b"), (19, "data", 2, 0, "c"),
                   (19, "data", 2, 1, None), (19, "nurse", 1, 0, "n2")]


def test_ingest_responses_keeps_unknown_members_and_caps_pages(spark):
    rows = rs.ingest_responses(responses(spark)).where("job_id = 'a'").collect()
    assert json.loads(rows[0].posting)["x_unknown"] == {"a": [1, 2]}
    capped = rs.ingest_responses(responses(spark), max_pages=1)
    assert sorted({r.page for r in capped.collect()}) == [1]


def test_ingest_days_do_not_follow_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = {r.ingest_date for r in rs.ingest_responses(responses(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {dt.date(2025, 7, 19)}


def test_land_responses_writes_partitions_and_nothing_for_empty_runs(spark):
    path = scratch_path(spark, "landing")
    landing.land_responses(responses(spark), path)
    landed = spark.read.parquet(path)
    assert landed.count() == 5
    assert {r.ingest_date for r in landed.select("ingest_date").distinct().collect()} == {dt.date(2025, 7, 19)}


def page(*postings):
    return json.dumps(list(postings))


def posting(jid, lo, hi, quals=("SQL",)):
    return {"job_id": jid, "job_title": "Data Engineer", "employer_name": "Acme", "job_location": "Remote",
            "job_min_salary": lo, "job_max_salary": hi, "job_posted_at_datetime_utc": "2025-07-18T10:00:00Z",
            "job_highlights": {"Qualifications": list(quals)}}


def objects(spark):
    t = dt.datetime(2025, 7, 21, 12)
    rows = [
        ("raw/2025-07-20/page_1.json", t, page(posting("old", 1, 2))),
        ("raw/2025-07-21/", t, ""),
        ("raw/2025-07-21/page_10.json", t, page(posting("x", 100, 200), posting("y", None, None))),
        ("raw/2025-07-21/page_2.json", t, page(posting("x", 5, 6), posting("y", "7", None),
                                               posting(None, 1, 1), posting("y", 9, 9))),
        ("raw/2025-07-21/page_02.json", t, page(posting("z", 3, 4))),
        ("raw/2025-07-21/page_3.json", t, '[{"job_id": "broken"'),
        ("raw/2025-07-21/page_4.json.tmp", t, page(posting("tmp", 1, 1))),
        ("raw/2025-07-21/_SUCCESS", t, ""),
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def test_backfill_loads_only_the_latest_folder_in_page_order(spark):
    store = PostingStore(spark, scratch_path(spark, "store"))
    report = backfill(store, objects(spark))
    got = {r.job_id: (float(r.salary_min), float(r.salary_max)) for r in store.loaded().collect()}
    # page_2 comes before page_10; the first salaried version wins; null ids,
    # broken files, stray objects and the older folder are left out.
    assert got == {"x": (5.0, 6.0), "y": (7.0, 7.0), "z": (3.0, 4.0)}
    assert (report.postings, report.skills) == (3, 3)
    assert backfill(store, objects(spark)).postings == 0


def test_backfill_without_folders_does_nothing(spark):
    empty = objects(spark).where(F.lit(False))
    assert backfill(PostingStore(spark, scratch_path(spark, "store")), empty) is None


def test_migration_twice_adds_nothing(spark):
    path = scratch_path(spark, "migrated")
    first = landing.migrate(spark, objects(spark), path).count()
    assert first == 1 + 2 + 4 + 1
    landing.migrate(spark, objects(spark), path)
    landed = spark.read.parquet(path)
    assert landed.count() == first
    assert landed.where("query IS NOT NULL").count() == 0


def test_dashboard_results_share_one_persisted_filter(spark, sf001):
    from hirelake.operators.filters import STANDARD
    from hirelake.plans.dashboard import RESULTS, dashboard_results
    from hirelake.sources import tables
    parts = dashboard_results(tables.jobs(spark, sf001), tables.job_skills(spark, sf001), STANDARD)
    assert parts["filtered"].is_cached
    assert parts["kpis"].first().jobs_shown == parts["listing"].count()
    assert all(parts[name].columns for name in RESULTS)
    parts["filtered"].unpersist()
