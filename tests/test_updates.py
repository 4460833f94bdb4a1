"""Bringing stored postings up to date, and skills found in descriptions. The
postings are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hirelake import schemas
from hirelake.operators.cleaning import clean_landed_postings
from hirelake.operators.skills import found_skills
from hirelake.plans.load import update_postings
from hirelake.session import scratch_path
from hirelake.sources.store import PostingStore


def landed(spark, *rows):
    """Postings of ``id, landing day, title, pay, skills, posting day``."""
    return clean_landed_postings(spark.createDataFrame([[{
        "job_id": job, "ingest_date": dt.date(2025, 1, day), "page": 1, "job_title": title, "job_min_salary": pay,
        "job_highlights": json.dumps({"Qualifications": skills}), "job_posted_at_datetime_utc": posted}.get(n)
        for n in schemas.POSTINGS.names] for job, day, title, pay, skills, posted in rows], schemas.POSTINGS))


def changes(result):
    return {r["job_id"]: (r["change"], r["title"], r["skills"]) for r in result.collect()}


@pytest.fixture
def store(spark):
    store = PostingStore(spark, scratch_path(spark, "store"))
    first = landed(spark, ("same", 1, "cook", "10", ["a"], "2025-01-01"), ("moved", 1, "cook", "10", ["a"], "2025-01-01"),
                   ("twice", 1, "cook", "10", [], "2025-03-01"), ("kept", 1, "nurse", "20", ["b"], None))
    jobs = first.select(*schemas.JOB_COLUMNS)
    skills = spark.createDataFrame([("same", "a"), ("moved", "a"), ("moved", "a"), ("kept", "b"), ("twice", "z"), ("gone", "q")],
                                   "job_id string, skill string")
    store.import_tables(jobs.unionByName(jobs.where("job_id = 'twice'")), skills)
    return store


def test_import_keeps_rows_and_skills(store):
    assert sorted(r["job_id"] for r in store.jobs().collect()) == ["kept", "moved", "same", "twice", "twice"]
    assert sorted(map(tuple, store.job_skills().collect())) == [("kept", "b"), ("moved", "a"), ("moved", "a"), ("same", "a"), ("twice", "z")]


def test_latest_delivery_replaces_the_stored_one(spark, store):
    rows = landed(spark, ("same", 2, "cook", "10", ["c"], "2025-01-01"), ("moved", 3, "chef", "10", ["a"], "2025-02-01"),
                  ("moved", 2, "old", "10", ["a"], "2025-01-01"), ("twice", 2, "cook", "10", [], "2025-03-01"),
                  ("new", 2, "pilot", "5", ["d"], None), (None, 2, "x", "1", [], None), ("unpaid", 2, "x", None, [], None))
    expected = {"same": ("unchanged", "cook", ["c"]), "moved": ("updated", "chef", ["a"]),
                "twice": ("updated", "cook", []), "new": ("inserted", "pilot", ["d"])}
    assert changes(update_postings(store, rows.unionByName(rows))) == expected
    assert sorted(r["job_id"] for r in store.jobs().collect()) == ["kept", "moved", "new", "same", "twice"]
    assert sorted(map(tuple, store.job_skills().collect())) == [("kept", "b"), ("moved", "a"), ("new", "d"), ("same", "c")]
    version = store.table.version()
    assert changes(update_postings(store, rows)) == {k: ("unchanged", *v[1:]) for k, v in expected.items()}
    assert store.table.version() == version


def test_months_without_changes_are_not_rewritten(spark, store):
    update_postings(store, landed(spark, ("same", 2, "baker", "10", ["a"], "2025-01-01")))
    assert [f.split("month=")[1] for f in store.table.folders()[1:]] == ["2025-03-01", "__HIVE_DEFAULT_PARTITION__"]
    assert store.jobs().count() == 5


def test_an_update_that_stops_midway_changes_nothing(spark, store, monkeypatch):
    before = sorted(map(str, store.loaded().collect()))
    monkeypatch.setattr("hirelake.sources.store.write_marker", lambda *a: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        update_postings(store, landed(spark, ("same", 2, "baker", "10", ["a"], "2025-01-01")))
    assert sorted(map(str, store.loaded().collect())) == before


def test_a_store_over_other_tables_is_not_updated(spark, store):
    over = PostingStore(spark, scratch_path(spark, "over"), store.jobs(), store.job_skills())
    with pytest.raises(ValueError):
        over.upsert(store.loaded())


def test_skills_are_found_as_whole_words(spark):
    stored = [(f"k{i}", s) for i in range(2) for s in ("c++", "machine  learning", ".net", "sql", "node.js", "--", "nan")]
    skills = spark.createDataFrame(stored + [("n", "nan"), ("has", "sql"), ("x", "rare")], "job_id string, skill string")
    texts = {"n": "We use C++,\n Machine\t Learning and MySQL", "m": "sql2 asp.net c++11 (.NET) rare", "has": "c++", "unknown": "sql",
             "e": "nan -- Node.JS.", "null": None}
    jobs = spark.createDataFrame([(j,) for j in ("n", "m", "has", "e", "null", "n")], "job_id string")
    postings = spark.createDataFrame([*texts.items(), ("n", "sql!"), (None, "sql")], "job_id string, job_description string")
    assert sorted(map(tuple, found_skills(jobs, skills, postings, 2).collect())) == [
        ("e", "--"), ("e", "node.js"), ("m", ".net"), ("n", "c++"), ("n", "machine learning"), ("n", "sql")]
