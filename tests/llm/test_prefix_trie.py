"""The prefix tree against plain Python on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from hirelake.llm import prefix_trie


def plain_trie(turns, extra=()):
    by_conv = {c: [] for c in extra}
    for c, turn, role, text in turns:
        if c is not None:
            by_conv.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in by_conv.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        inner = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(1 for m in members if m and m[:-1] == node), sum(m not in inner for m in below),
                     sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, turns, extra=()):
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    found = prefix_trie.prefix_trie(prefix_trie.turns_in_order(table), spark.createDataFrame([(c,) for c in extra], "conv_id long"))
    return sorted(map(tuple, found.collect()), key=str)


def test_tree_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 7)
    rng = random.Random(4)
    turns = []
    for c in range(60):
        path = [("user", "hi"), ("assistant", rng.choice(["é", "ok"]))] if c % 3 else []
        path += [(rng.choice(["user", None]), rng.choice(["a", "bb", "", None])) for _ in range(rng.randrange(4))]
        turns += [(c * 700 - 900, i, *t) for i, t in enumerate(path)]
    turns += [(c, i, "user", f"t{i}" * 3) for c in (5, 6, 7) for i in range(40)]  # long and equal
    turns += [(8, 1, "b", "x"), (8, 1, "a", "y"), (8, None, "c", "z"), (8, 1, "a", "y"), (None, 1, "a", "y"), (9, 0, "user", "w" * 10**6)]
    extra = [1000, 1001, 5]
    assert trie(spark, turns, extra) == plain_trie(turns, extra)


def test_wide_and_empty_trees(spark):
    turns = [(c, 0, "user", f"{c % 50}") for c in range(3000)]
    assert trie(spark, turns) == plain_trie(turns)
    assert trie(spark, []) == []
    assert trie(spark, [], [3, 4]) == plain_trie([], [3, 4])


@pytest.mark.parametrize("sparse, few", [(3, 5), (16, 100), (1000, 100)])
def test_any_tour_is_ranked(spark, monkeypatch, sparse, few):
    monkeypatch.setattr(prefix_trie, "FEW", few)
    order = random.Random(sparse).sample(range(500), 500)
    arcs = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    got = {r.arc: r.position for r in prefix_trie.tour_positions(arcs, 500, last=order[-1], sparse=sparse).collect()}
    assert got == {arc: i for i, arc in enumerate(order)}
