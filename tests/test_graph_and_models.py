"""Graph algorithms against brute force, and the learned views against
held-out accuracy and exact invariants."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hirelake.operators import models
from hirelake.operators.graph import connected_components, pagerank
from hirelake.operators.similarity import skill_rank
from hirelake.sources import tables


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    for trial in range(3):
        nodes = [f"n{i:03d}" for i in range(60)]
        # A long chain plus random extra edges: needs several rounds.
        edges = [(nodes[i], nodes[i + 1]) for i in range(0, 25)]
        edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(15 + trial * 10)]
        ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
        edf = spark.createDataFrame(edges, "src string, dst string")
        got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
        assert got == union_find(nodes, edges)


def numpy_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ r
        r = (1 - d) / n + d * (flow + dangling / n)
    return {nd: r[idx[nd]] for nd in nodes}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    nodes = [f"s{i:02d}" for i in range(30)]
    pairs = {tuple(sorted(rng.sample(nodes[:25], 2))) for _ in range(60)}
    edges = [(a, b, rng.randint(1, 5)) for a, b in pairs]
    both = edges + [(b, a, w) for a, b, w in edges]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(both, "src string, dst string, w long")
    got = {r.id: r.rank for r in pagerank(ndf, edf).collect()}
    exp = numpy_pagerank(nodes, both)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - exp[k]) for k in nodes) < 1e-8


def test_skill_rank_on_stored_skills(spark, sf001):
    skills = tables.job_skills(spark, sf001)
    ranks = {r.skill: (r.rank, r.degree) for r in skill_rank(skills).collect()}
    assert "nan" not in ranks
    assert abs(sum(v[0] for v in ranks.values()) - 1.0) < 1e-9
    distinct = skills.where("job_id IS NOT NULL AND skill <> 'nan'").select("skill").distinct().count()
    assert len(ranks) == distinct


def held_out_errors(train, test):
    model = models.salary_model(train)
    scored = model.transform(models._features(test)).select(
        F.col("avg_salary").cast("double").alias("y"), F.col("prediction").alias("p"))
    mean = train.agg(F.avg(F.col("avg_salary").cast("double"))).first()[0]
    return scored.agg(F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("model"),
                      F.sqrt(F.avg((F.col("y") - F.lit(mean)) ** 2)).alias("mean")).first()


def test_salary_regression_learns_a_salary_that_depends_on_title_and_skills(spark):
    # Made-up postings whose salary follows title and skills, plus noise.
    rng = random.Random(17)
    rows = []
    for i in range(600):
        senior = rng.random() < 0.5
        spark_skill = rng.random() < 0.5
        salary = 80000 + 40000 * senior + 15000 * spark_skill + rng.randint(-3000, 3000)
        title = ("Senior " if senior else "") + rng.choice(["Data Engineer", "Data Analyst"])
        skills = ["sql"] + (["spark"] if spark_skill else [])
        rows.append((f"id{i}", title, f"Co{i % 40}", f"Town{i % 30}", float(salary), skills))
    df = spark.createDataFrame(rows, "job_id string, title string, company string, location string, "
                                     "avg_salary double, skills array<string>")
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    err = held_out_errors(train, test)
    assert err["model"] < 0.25 * err["mean"]


def test_salary_regression_is_never_far_worse_than_the_mean(spark, sf001):
    rows = models.salary_training_rows(tables.jobs(spark, sf001), tables.job_skills(spark, sf001))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    err = held_out_errors(train, test)
    assert err["model"] <= 1.05 * err["mean"]


def test_salary_regression_scores_only_unsalaried_ids(spark, sf001):
    out = models.salary_regression(tables.jobs(spark, sf001), tables.job_skills(spark, sf001),
                                   tables.postings(spark, sf001))
    ids = {r.job_id for r in out.collect()}
    clean = models.clean_landed_postings(tables.postings(spark, sf001))
    salaried = {r.job_id for r in clean.select("job_id").distinct().collect()}
    assert ids and not (ids & salaried)
    assert out.where(F.col("estimated_salary").isNull()).count() == 0


def test_posting_skill_clusters_cover_each_posting_once(spark, sf001):
    jobs, skills = tables.jobs(spark, sf001), tables.job_skills(spark, sf001)
    out = models.posting_skill_clusters(jobs, skills, k=5)
    rows = out.collect()
    ids = [r.job_id for r in rows]
    assert len(ids) == len(set(ids))
    sets = {r.job_id: r.skills for r in models.posting_skill_sets(jobs, skills).collect()}
    assert set(ids) == set(sets)
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(sizes[r.cluster] == r.cluster_size for r in rows)
    assert all(r.profile for r in rows if sets[r.job_id])


def test_components_resolve_a_long_chain(spark):
    n = 10_000
    edges = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    got = connected_components(spark.range(n), edges).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, n)]
