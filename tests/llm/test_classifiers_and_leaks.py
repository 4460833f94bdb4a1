"""Held-out accuracy of the classifiers, benchmark leaks with edits, and the
whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from hirelake.llm import decontamination, quality, queries, toxicity


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def labels(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet").toPandas()


def test_quality_on_held_out_documents(spark, folder, labels):
    found = queries.document_quality(spark, folder).toPandas()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert found["score"].between(0, 1).all()
    new = found[found["held_out"]].merge(labels, on="doc_id")
    assert len(new) > 500 and (new["predicted"] == new["quality"]).mean() > 0.99


def test_toxicity_on_held_out_documents(spark, folder, labels):
    found = queries.document_toxicity(spark, folder).toPandas()
    new = found[found["held_out"]].merge(labels, on="doc_id")
    toxic = new[new["toxic"] == 1]
    assert toxic["predicted"].mean() > 0.9
    assert toxic.loc[toxic["quality"] == 0, "predicted"].mean() > 0.5
    readable = new[new["quality"] == 1]
    assert readable.loc[readable["toxic"] == 1, "predicted"].mean() > 0.95
    assert new.loc[new["toxic"] == 0, "predicted"].mean() < 0.01
    assert found["severity"].between(0, 2).all()


def test_classifiers_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good = docs.select(quality.quality_score(docs["text"], quality.fit(docs, labels)).alias("s")).collect()
    assert all(r.s == pytest.approx(0.5) for r in good)
    mild = docs.select(toxicity.severity(docs["text"], toxicity.fit(docs, labels))["expected"].alias("s")).collect()
    assert [r.s for r in mild] == pytest.approx([0, 0, 0], abs=1e-9)


def test_ordinal_grades_share_one_direction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    place = x @ [2.0, -1.0, 0.0] + rng.logistic(size=3000)
    grade = np.digitize(place, [0.5, 2.5])
    weights, thresholds = toxicity.fit_ordinal(x, grade, penalty=1e-5)
    assert np.allclose(weights, [2, -1, 0], atol=0.2) and np.allclose(thresholds, [0.5, 2.5], atol=0.25)


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(3)
    for _ in range(500):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(low, 12))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.closest(np.array(item), np.array(text, int)) == (min(row), row.index(min(row)))


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    items = [(i, " ".join(word() for _ in range(rng.randrange(10, 60)))) for i in range(40)]
    docs, want = [], set()
    for n, (i, text) in enumerate(items):
        w = text.split()
        for _ in range(len(w) // 5):  # as many edits as are allowed
            w[rng.randrange(len(w))] = "changed"
        around = [" ".join(word() for _ in range(50)) for _ in range(2)]
        docs += [(2 * n, f"{around[0]} {', '.join(w).upper()}. {around[1]}", 0), (2 * n + 1, " ".join(around), 0)]
        want.add((2 * n, i))
    docs += [(100, None, 0), (101, "", 0), (102, "Just a few, words here", 0), (103, "just a few other words", 0)]
    want.add((102, 99))  # short, but an exact copy
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (97, "a few"), (98, None), (99, "a few words")], "item_id long, text string")
    found = decontamination.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    texts = {d: t for d, t, _ in docs}
    for r in found:
        assert (r.edits > 0) == (r.item_id != 99) and texts[r.doc_id][r.start:r.end].strip()
    kept = decontamination.drop_leaking(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {d for d, _, _ in docs} - {d for d, _ in want}
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("item, edited", [
    ("水在标准大气压下的沸点是多少摄氏度", "水在标准气压下的沸点是几摄氏度"), ("日本で一番高い山はどこですか", "日本で一番高い山はどれですか"),
    ("ประเทศไทยมีกี่จังหวัด", "ประเทศไทยมีจังหวัด")])
def test_scripts_without_spaces_are_searched_by_character(item, edited):
    index = decontamination.BenchmarkIndex([(1, item)])
    for copy in (item, edited):
        text = f"前文，{copy}。後文 and more"
        (item_id, edits, start, end), = index.leaks(text)
        assert item_id == 1 and (edits > 0) == (copy != item) and text[start:end] == copy
    assert index.leaks("这是一段完全不同的文字，没有题目。") == []


def test_items_too_long_for_hashing_are_compared_exactly(monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_REPEATS", 8)
    rng = random.Random(5)
    items = [(i, [f"w{rng.randrange(5000)}" for _ in range(200)]) for i in range(2)]
    index = decontamination.BenchmarkIndex([(i, " ".join(words)) for i, words in items])
    for i, words in items * 20:
        copy = list(words)
        for at in rng.sample(range(200), 40):
            copy[at] = "changed"
        assert [leak[0] for leak in index.leaks(" ".join(["before", *copy, "after"]))] == [i]


def test_pipeline_keeps_columns_and_ends_in_sequences(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert 0 < pieces["doc_id"].nunique() <= docs.count()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
