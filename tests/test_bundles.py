"""Skill bundles against a count of every possible set."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from hirelake.operators.bundles import skill_bundles


def every_bundle(jobs, skills, least, share):
    by_title, asked = defaultdict(set), defaultdict(set)
    for job, title in jobs:
        if job is not None and title is not None:
            by_title[" ".join(title.lower().split())].add(job)
    for job, skill in skills:
        if skill not in (None, "nan"):
            asked[job].add(skill)
    out = []
    for title, ids in by_title.items():
        counts = defaultdict(int)
        for job in ids:
            for size in range(3, len(asked[job]) + 1):
                for bundle in combinations(sorted(asked[job]), size):
                    counts[bundle] += 1
        kept = [(-n, b) for b, n in counts.items() if n >= least and n >= share * len(ids)
                and not any(m == n and set(b) < set(c) for c, m in counts.items())]
        out += [(title, rank, list(b), -n, len(ids)) for rank, (n, b) in enumerate(sorted(kept), 1)]
    return sorted(out)


def test_equals_counting_every_set(spark):
    rng = random.Random(5)
    names = [f"s{i}" for i in range(9)]
    jobs, skills = [(None, "x"), ("lone", None), ("bare", "Data  Analyst")], [("bare", "nan"), ("lone", None)]
    for i in range(120):
        jobs += [(f"j{i}", rng.choice(["data analyst", " Data Analyst", "nurse"]))] * rng.choice([1, 1, 2])
        chosen = rng.sample(names, rng.randint(0, 6)) + (["always", "with", "this"] if i % 3 == 0 else [])
        skills += [(f"j{i}", s) for s in chosen + chosen[:1]]
    jobs.append(("j0", "nurse"))
    got = skill_bundles(spark.createDataFrame(jobs, "job_id string, title string"),
                        spark.createDataFrame(skills, "job_id string, skill string"), 3, 0.05).collect()
    assert sorted(tuple(r) for r in got) == every_bundle(jobs, skills, 3, 0.05)
    assert len(got) > 50


def test_many_skills_of_one_title(spark):
    """Sets whose items lie in different groups of numbers."""
    jobs = [(f"j{i}", "cook") for i in range(30)]
    skills = [(f"j{i}", f"k{n:03}") for i in range(30) for n in range(i % 3, 150, 3)]
    rows = skill_bundles(spark.createDataFrame(jobs, "job_id string, title string"),
                         spark.createDataFrame(skills, "job_id string, skill string")).collect()
    assert [(r["rank"], r["postings"], len(r["skills"]), r["skills"][0]) for r in rows] == \
        [(1, 10, 50, "k000"), (2, 10, 50, "k001"), (3, 10, 50, "k002")]


def test_no_postings(spark):
    empty = spark.createDataFrame([], "job_id string, title string, skill string")
    assert skill_bundles(empty, empty).count() == 0
