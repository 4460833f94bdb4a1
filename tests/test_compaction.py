"""Merging a table's small files: the rows stay, readers never see half a merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from hirelake import schemas
from hirelake.session import scratch_path
from hirelake.sources.store import MonthlyTable, PostingStore


def loaded(spark, load, months, rows=3):
    """Made-up postings of one load, dated in the given months (None: without a date)."""
    day = lambda m, i: dt.date(2025, m, 1 + i) if m else None
    data = [(f"{load}-{m}-{i}", "t", "c", None, None, None, None, day(m, i), ["sql", load]) for m in months for i in range(rows)]
    return spark.createDataFrame(data, schemas.LOADED)


def table(store):
    return sorted(map(str, store.loaded().collect()))


def test_months_with_several_files_are_merged(spark):
    store = PostingStore(spark, scratch_path(spark, "store"))
    assert store.compact() == {"files_before": 0, "files_after": 0}
    for load, months in (("a", [1, 2, None]), ("b", [1, None]), ("c", [1, 3]), ("a", [1])):
        store.append(loaded(spark, load, months), load)
    before, skills, first = table(store), store.job_skills().count(), store.table.version()
    assert store.compact() == {"files_before": 8, "files_after": 4}
    assert table(store) == before and store.job_skills().count() == skills
    assert {r.month and r.month.month: r.files for r in store.month_layout().collect()} == {1: 1, 2: 1, 3: 1, None: 1}
    # Months that had one file are not written again, and a second run finds nothing to do.
    assert {f.split("/month=")[1] for f in store.table.folders()[1:]} == {"2025-02-01", "2025-03-01"}
    version = store.table.version()
    assert store.compact() == {"files_before": 4, "files_after": 4} and store.table.version() == version != first
    # Later loads and merges build on what was kept.
    store.append(loaded(spark, "d", [2, 3]), "d")
    expected = sorted([*before, *map(str, store.loaded().where("load_id = 'd'").collect())])
    assert len(expected) == len(before) + 6 and table(store) == expected
    assert store.compact() == {"files_before": 6, "files_after": 4} and table(store) == expected
    assert [r.skill for r in store.batch("d").selectExpr("explode(skills) skill").distinct().orderBy("skill").collect()] == ["d", "sql"]


def test_large_files_stay(spark):
    store = PostingStore(spark, scratch_path(spark, "store"))
    for load in "ab":
        store.append(loaded(spark, load, [1]), load)
    assert store.table.compact(small_file=100) == {"files_before": 2, "files_after": 2}


def test_a_stopped_compaction_changes_nothing(spark, monkeypatch):
    small = MonthlyTable(spark, scratch_path(spark, "table"), T.StructType.fromDDL("id long, month date"), ["id"])
    rows = lambda *ids: spark.createDataFrame([(i, dt.date(2025, 1, 1)) for i in ids], small.schema)
    small.append(rows(1, 1))
    small.append(rows(2))
    write = MonthlyTable._write

    def stops(self, *args):
        write(self, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(MonthlyTable, "_write", stops)
    with pytest.raises(KeyboardInterrupt):
        small.compact()
    assert sorted(r.id for r in small.read().collect()) == [1, 1, 2] and small.files().count() == 2

    def appends_meanwhile(self, *args):
        monkeypatch.setattr(MonthlyTable, "_write", write)
        write(self, *args)
        small.append(rows(3))

    monkeypatch.setattr(MonthlyTable, "_write", appends_meanwhile)
    with pytest.raises(RuntimeError, match="appended during"):
        small.compact()
    assert sorted(r.id for r in small.read().collect()) == [1, 1, 2, 3]
