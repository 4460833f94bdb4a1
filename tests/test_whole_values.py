"""Inputs at the edge of what is accepted, with answers worked out by hand. The
postings and responses are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from hirelake.operators.approx import sample_postings
from hirelake.operators.cleaning import quarantine_reason
from hirelake.operators.graph import pagerank
from hirelake.operators.similarity import _marks, _written, near_duplicate_links, near_duplicate_postings
from hirelake.plans import landing
from hirelake.session import scratch_path
from hirelake.sources import responses as rs
from hirelake.sources import tables


def objects(spark, *contents):
    rows = [(f"raw/2025-01-01/page_{i}.json", c) for i, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "path string, content string")


def test_response_bodies_must_be_one_whole_json_object(spark):
    at = dt.datetime(2025, 1, 1)
    body = '{"data":[{"job_id":"a"}]}'
    rows = [("q", 1, 200, at, body), ("r", 1, 200, at, body + " x"), ("s", 1, 200, at, body + body), ("u", 1, 200, at, body + ",1] junk"), ("t", 1, 500, at, body)]
    table = spark.createDataFrame(rows, "query string, page int, status int, fetched_at timestamp, body string")
    assert [(r.query, r.job_id) for r in rs.ingest_responses(table).collect()] == [("q", "a")]
    # Nothing is kept: the landing stays readable and empty.
    path = scratch_path(spark, "landing")
    landing.land_responses(table.where("status = 500"), path)
    assert landing.read_landed(spark, path).count() == 0


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    seen = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = sample_postings(tables.postings(spark, sf001), 0.1, seed=3)
        seen.append(sorted(str(tuple(r)) for r in rows.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0] == seen[1] and seen[0]


@pytest.mark.parametrize("job_id, low, reason", [("\t", "1", "null_id"), ("a", "\t\n", "no_salary"), ("a", "\t85000\n", None),
                                                 ("a", "85k", "bad_salary")])
def test_blank_means_any_white_space(spark, job_id, low, reason):
    row = spark.createDataFrame([(job_id, low)], "j string, a string")
    got = row.select(quarantine_reason(F.col("j"), F.col("a"), F.lit(None).cast("string"), F.lit(None).cast("string"))).first()
    assert got[0] == reason


def test_rank_without_edges_is_uniform(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([], "src string, dst string, w double")
    assert {r.id: r["rank"] for r in pagerank(nodes, edges).collect()} == {"a": 0.5, "b": 0.5}


def test_copies_of_one_posting_cost_one_link_each(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(f"j{i:03d}", "t", "c", "l", words) for i in range(200)]
    rows += [("k1", "t", "c", "l", words + " more"), ("k2", "t", "c", "l", "another text"), ("k3", "u", "c", "l", words),
             (None, "t", "c", "l", words), ("k4", None, "c", "l", words)]
    table = spark.createDataFrame(rows, "job_id string, job_title string, employer_name string, job_location string, job_description string")
    assert near_duplicate_links(table).count() == 200
    groups = near_duplicate_postings(table).collect()
    assert {(r.group_id, r["size"]) for r in groups} == {("j000", 201)}
    assert {r.job_id for r in groups} == {f"j{i:03d}" for i in range(200)} | {"k1"}


def test_near_equal_descriptions_link_in_proportion(spark):
    """Made-up re-issued jobs whose descriptions differ in a reference number,
    next to another family under the same title."""
    rng = random.Random(3)
    common = [f"w{i}" for i in range(60)]
    texts = [common + [f"ref{i}"] for i in range(200)] + [common[:20] + [f"v{i % 45}" for i in range(45)] + [f"no{i}"] for i in range(60)]
    texts += [rng.sample(common, 57) for _ in range(40)]
    rows = [(f"j{i:03}", "t", "c", "l", " ".join(words)) for i, words in enumerate(texts)]
    table = spark.createDataFrame(rows, "job_id string, job_title string, employer_name string, job_location string, job_description string")
    assert near_duplicate_links(table.limit(200)).count() < 3 * 200
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if 10 * len(set(a) & set(b)) >= 9 * len(set(a) | set(b)):
                old, new = sorted((group[rows[i][0]], group[rows[j][0]]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["job_id"]: r["group_id"] for r in near_duplicate_postings(table).collect()}
    assert {**{k: k for k in group}, **got} == group


def test_a_large_table_stays_in_place_when_it_meets_a_few_written_rows(spark):
    few = spark.range(10_000_000).where("id % 1000000 = 0")
    plan = lambda rows: spark.range(10_000_000).join(rows, "id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan(few.checkpoint())
    assert "BroadcastHashJoin" in plan(_written(few, "few"))


def test_unlike_descriptions_of_common_words_hardly_meet(spark):
    # Made-up descriptions from one small vocabulary; the last ten are near copies of the first ten.
    draw = random.Random(3)
    texts = [draw.sample([f"word{i}" for i in range(150)], 70) for _ in range(300)]
    texts += [[*t[1:], "changed"] for t in texts[:10]]
    sets = spark.createDataFrame([(i, 1, sorted(t), len(t)) for i, t in enumerate(texts)], "sid int, block long, words array<string>, n int")
    marks = _marks(sets).select("sid", "mark")
    met = marks.join(marks.withColumnRenamed("sid", "other"), "mark").where("sid < other").select("sid", "other").distinct().collect()
    assert {(i, 300 + i) for i in range(10)} <= {tuple(r) for r in met}
    assert len(met) < 300
    rows = [(f"p{i:03}", "Data Engineer", "Acme", "Remote", " ".join(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "job_id string, job_title string, employer_name string, job_location string, job_description string")
    assert {tuple(r) for r in near_duplicate_links(table).collect()} == {(f"p{i:03}", f"p{300 + i}") for i in range(10)}
