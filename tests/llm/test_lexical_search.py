"""Ranked term search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from hirelake.llm import lexical_search


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]


def plain_search(docs, queries, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if i is not None]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for query in {q for q, _ in queries if q is not None}:
        terms = {t for q, text in queries if q == query for t in plain_terms(text)}
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score > 0:
                scored.append((-score, i))
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def found(spark, docs, queries, k=10):
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, rank string")
    return sorted(map(tuple, lexical_search.top_documents(table, asked, k).collect()))


def test_results_equal_scoring_all(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "A1-b_c", "日本", "x\x7fy", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 3, 20, 200])))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(25)]  # ties
    docs += [(7, docs[7][1]), (400, None), (401, ""), (402, "- _ \n"), (None, "w1"), (403, "w5 " * 30000 + "w59")]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 40])))) for i in range(30)]
    queries += [(50, None), (51, ""), (52, "unknown"), (None, "w1"), (3, "w9 w9"), (54, docs[7][1])]
    expected = plain_search(docs, queries, 10)
    assert found(spark, docs, queries) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        assert found(spark, docs, queries) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables_find_nothing(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []


def test_reading_stops_once_the_best_are_settled():
    """One list's tail cannot change the best: it stays unread."""
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, slice) and at.stop is not None:
                Counted.read = max(Counted.read, at.stop)
            return super().__getitem__(at)

    size = 100_000
    impacts = np.arange(size, 0, -1, dtype=np.int64)
    docs = np.random.default_rng(0).permutation(size).view(Counted)
    best, score = lexical_search.read_until_settled([(docs, impacts)], size, 3)
    assert best.tolist() == np.asarray(docs)[:3].tolist() and score.tolist() == [size, size - 1, size - 2]
    assert Counted.read < 1000
