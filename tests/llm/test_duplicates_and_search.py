"""Near duplicates and vector search against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from hirelake.llm import simhash, vector_search


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["ÄB", "Ab c"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 30, 200]))) for _ in range(40)]
    for t in texts[:12]:  # near copies: one word changed in a long text, or other spacing and case
        w = t.split(" ")
        w[rng.randrange(len(w))] = "changed"
        texts += [" ".join(w), t.upper(), t.replace(" ", "\t ")]
    texts += [None, "", " \n"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == least_reachable(prints, 2)


def test_links_follow_chains_of_close_fingerprints(spark):
    rng = random.Random(1)
    prints = [0, 1 << 63, (1 << 63) | 3]
    for _ in range(80):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3))
    signed = [p - 2**64 if p >> 63 else p for p in set(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    near = {i: p % 2**64 for i, p in enumerate(signed)}
    links = [(r.src, r.dst) for r in simhash.fingerprint_links(table, 2).collect()]
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(signed)))
    for _ in signed:
        for a, b in links:
            group[place[a]] = group[place[b]] = min(group[place[a]], group[place[b]])
    assert dict(enumerate(group)) == least_reachable(near, 2)


def test_dropping_keeps_one_of_each_group(spark):
    rows = [(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (7, None), (8, ""), (9, "quite another text")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == [(-1, "a b c d"), (2, "a b c d"), (7, None), (9, "quite another text")]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (300, 8)).astype("f4")
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [1.0] * 7 + [None], 0), (1002, [float("nan")] * 8, 0), (1003, [float("inf")] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = vector_search.top_k(table, table.where("vec_id % 20 = 0"), k=12).collect()
    whole = np.floor(vectors.astype("f8") * 1024).astype(int)
    want = []
    for q in range(0, 300, 20):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:12]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want


def test_top_k_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    got = vector_search.top_k(table, table.where("vec_id = 0"), k=5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1024 * 2048), (0, 2, 1, 1024 * 2048)]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0
