"""Streaming jobs on small hand-made landed rows: a stream equals the batch
job, a restart from the checkpoint neither loses nor repeats rows, and a
replayed micro-batch changes nothing.

All postings below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.cleaning import clean_landed_postings, quarantine_postings
from hirelake.operators.filters import JobFilter
from hirelake.operators.versions import LANDED_ORDER, postings_to_load
from hirelake.plans.load import incremental_load
from hirelake.session import scratch_path
from hirelake.sources.store import PostingStore
from hirelake.streaming import jobs

OUT = [*schemas.JOB_COLUMNS, "skills"]


def row(day, page, jid, lo, hi, title="Data Engineer", employer="Acme", quals=("SQL",), posted="2025-03-01"):
    hl = json.dumps({"Qualifications": list(quals)})
    return (dt.date(2025, 3, day), "data", page, jid, title, employer, "Remote", False, "FULLTIME",
            lo, hi, None, f"{posted}T10:00:00.000Z" if posted else None, hl, "desc", None)


DAYS = {
    1: [row(1, 1, "a", "100", "200"), row(1, 2, "b", None, None), row(1, 2, "b2", "abc", "N/A"),
        row(1, 1, None, "5", "6")],
    2: [row(2, 1, "b", "300", "400", quals=("Python", "AWS")), row(2, 1, "a", "1", "2"),
        row(2, 3, "c", "50", "", posted="yesterday"), row(2, 3, "c", "50", "", posted="yesterday")],
    3: [row(3, 1, "d", "70", "80", employer=None, posted="2024-12-30"), row(3, 2, "a", "9", "9"),
        row(3, 10, "e", "10", "20", employer="Acme"), row(3, 2, "e", "11", "21")],
}
STORED = [("s", "t", "c", "l", 1, 1, 1, None)]


def write_day(spark, folder, day):
    spark.createDataFrame(DAYS[day], schemas.POSTINGS).coalesce(1).write.mode("append").parquet(folder)


def batch_load(spark, stored):
    rows = [r for d in sorted(DAYS) for r in DAYS[d]]
    clean = clean_landed_postings(spark.createDataFrame(rows, schemas.POSTINGS))
    return sorted(tuple(r) for r in postings_to_load(clean, stored).select(*OUT).collect())


def stored_jobs(spark):
    return spark.createDataFrame(STORED, "job_id string, title string, company string, location string, "
                                 "salary_min int, salary_max int, avg_salary int, date_posted date").select(
        "job_id", "title", "company", "location",
        *[F.col(c).cast(schemas.SALARY) for c in ["salary_min", "salary_max"]],
        F.col("avg_salary").cast(schemas.AVG_SALARY), "date_posted")


def test_stream_load_restart_equals_batch(spark):
    src = scratch_path(spark, "src")
    ck = scratch_path(spark, "ck")
    stored = stored_jobs(spark)
    store = PostingStore(spark, scratch_path(spark, "store"), base_jobs=stored)
    stream = spark.readStream.schema(schemas.POSTINGS).option("maxFilesPerTrigger", 1).parquet
    write_day(spark, src, 1)
    write_day(spark, src, 2)
    jobs.run(jobs.load_postings_stream(stream(src), store, ck))
    first = store.loaded().count()
    write_day(spark, src, 3)
    jobs.run(jobs.load_postings_stream(stream(src), store, ck))
    got = sorted(tuple(r) for r in store.loaded().select(*OUT).collect())
    assert got == batch_load(spark, stored)
    assert {r[0] for r in got} == {"a", "b", "c", "d", "e"}
    assert 0 < first < len(got)


def test_replayed_batch_inserts_nothing(spark):
    store = PostingStore(spark, scratch_path(spark, "store"))
    batch = spark.createDataFrame(DAYS[1], schemas.POSTINGS)
    r1 = incremental_load(store, clean_landed_postings(batch), LANDED_ORDER, load_id="epoch-000000000000")
    r2 = incremental_load(store, clean_landed_postings(batch), LANDED_ORDER, load_id="epoch-000000000000")
    assert r1.postings == 1 and (r2.postings, r2.skills) == (r1.postings, r1.skills)
    assert store.loaded().count() == 1


def test_stream_counts_and_alerts(spark):
    src = scratch_path(spark, "src")
    for d in sorted(DAYS):
        write_day(spark, src, d)
    store = PostingStore(spark, scratch_path(spark, "store"))
    stream = spark.readStream.schema(schemas.POSTINGS).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run(jobs.load_postings_stream(stream, store, scratch_path(spark, "ck")))
    result = jobs.UpdatedCounts(spark, scratch_path(spark, "daily"), ["d"])
    jobs.run(jobs.running_counts(jobs.daily_counts(jobs.inserted_stream(store)), result,
                                 scratch_path(spark, "ck-d")))
    daily = {r.d: r.jobs for r in result.read("d date, jobs bigint").collect()}
    assert daily == {dt.date(2025, 3, 1): 3, None: 1, dt.date(2024, 12, 30): 1}
    alerts = scratch_path(spark, "alerts")
    jobs.run(jobs.keyword_alerts_stream(jobs.inserted_stream(store), JobFilter("data", None, None, 0, 250),
                                        alerts, scratch_path(spark, "ck-a")))
    got = sorted((r.job_id, r.ingest_date) for r in spark.read.parquet(alerts).collect())
    assert got == [("a", dt.date(2025, 3, 1)), ("c", dt.date(2025, 3, 2)), ("d", dt.date(2025, 3, 3)),
                   ("e", dt.date(2025, 3, 3))]


def test_quarantine_and_company_streams_equal_batch(spark):
    src = scratch_path(spark, "src")
    for d in sorted(DAYS):
        write_day(spark, src, d)
    all_rows = spark.createDataFrame([r for d in sorted(DAYS) for r in DAYS[d]], schemas.POSTINGS)
    stream = spark.readStream.schema(schemas.POSTINGS).option("maxFilesPerTrigger", 1).parquet(src)
    q = scratch_path(spark, "quarantine")
    jobs.run(jobs.quarantine_stream(stream, q, scratch_path(spark, "ck-q")))
    got = sorted(tuple(r) for r in spark.read.parquet(q).collect())
    assert got == sorted(tuple(r) for r in quarantine_postings(all_rows).collect())
    assert sorted({r[-1] for r in got}) == ["bad_date", "bad_salary", "no_salary", "null_id"]
    posts = jobs.UpdatedCounts(spark, scratch_path(spark, "cp"), ["employer_name"])
    rows = jobs.UpdatedCounts(spark, scratch_path(spark, "cr"), ["employer_name"])
    jobs.run(jobs.running_counts(jobs.company_postings(stream), posts, scratch_path(spark, "ck-cp")))
    jobs.run(jobs.running_counts(jobs.company_rows(stream), rows, scratch_path(spark, "ck-cr")))
    final = jobs.join_company_counts(posts.read("employer_name string, postings bigint"),
                                     rows.read("employer_name string, rows bigint"))
    got = sorted((r.employer_name or "", r.postings, r.rows) for r in final.collect())
    assert got == [("", 1, 1), ("Acme", 5, 11)]


def test_one_job_counts_postings_and_rows_of_each_employer(spark):
    src, ck = scratch_path(spark, "src"), scratch_path(spark, "ck")
    result = jobs.UpdatedCounts(spark, scratch_path(spark, "companies"), ["employer_name"])
    for d in sorted(DAYS):
        write_day(spark, src, d)
        jobs.run(jobs.running_counts(jobs.company_counts(spark.readStream.schema(schemas.POSTINGS).parquet(src)), result, ck))
    got = {tuple(r) for r in result.read("employer_name string, postings bigint, rows bigint").collect()}
    assert got == {(None, 1, 1), ("Acme", 5, 11)}


def test_update_mode_counts_survive_a_restart_and_late_postings(spark):
    src = scratch_path(spark, "src")
    store = PostingStore(spark, scratch_path(spark, "store"))
    stream = spark.readStream.schema(schemas.POSTINGS).option("maxFilesPerTrigger", 1).parquet
    result = jobs.UpdatedCounts(spark, scratch_path(spark, "daily"), ["d"])
    ck_load, ck_count = scratch_path(spark, "ck"), scratch_path(spark, "ck-d")

    def run_both():
        jobs.run(jobs.load_postings_stream(stream(src), store, ck_load))
        jobs.run(jobs.running_counts(jobs.daily_counts(jobs.inserted_stream(store)), result, ck_count))
        return {r.d: r.jobs for r in result.read("d date, jobs bigint").collect()}

    write_day(spark, src, 1)
    write_day(spark, src, 2)
    first = run_both()
    assert first == {dt.date(2025, 3, 1): 2, None: 1}
    # A later landing day brings a posting dated on an old day.
    write_day(spark, src, 3)
    final = run_both()
    assert final == {dt.date(2025, 3, 1): 3, None: 1, dt.date(2024, 12, 30): 1}


def test_an_epoch_counts_once_whatever_earlier_attempts_left(spark):
    table = jobs.EpochTable(spark, scratch_path(spark, "epochs"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    # An attempt that wrote its files and then failed before it committed.
    df.write.parquet(f"{table.root}/epoch=000000000003/attempt=a0")
    assert table.rows(df.schema).count() == 0
    table.write(df, 3)
    table.write(spark.createDataFrame([(9,)], "x int"), 3)
    table.write(df.limit(0), 4)
    table.write(spark.createDataFrame([(5,)], "x int"), 5)
    assert sorted(tuple(r) for r in table.rows(df.schema).collect()) == [(1, 3), (2, 3), (5, 5)]
