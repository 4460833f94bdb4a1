"""Forecasts, distinct counts, vacancies and pay periods, against brute force or
held-out data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from hirelake import schemas
from hirelake.operators import distinct_counts, forecast
from hirelake.session import scratch_path
from hirelake.sources import tables

DAY = dt.date(2025, 1, 1)


def test_forecast_follows_trend_and_weekdays():
    weekly = lambda x: x.reshape(-1, 7).sum(axis=1)
    days = np.arange(300)
    true = (20 + days * 0.1) * np.where(days % 7 < 5, 1.3, 0.25)
    misses, naive = [], []
    for seed in range(6):
        counts = np.random.default_rng(seed).poisson(true).astype(float)
        for end in range(200, 273, 7):
            misses.append(np.abs(weekly(forecast.expected_days(counts[:end], 28)) - weekly(counts[end:end + 28])).mean())
            naive.append(np.abs(counts[end - 7:end].sum() - weekly(counts[end:end + 28])).mean())
    # Chance alone keeps even the true mean at about 0.7 here.
    assert np.mean(misses) < 0.8 * np.mean(naive)
    assert (forecast.expected_days(np.zeros(3), 7) == 0).all() and len(forecast.expected_days(np.ones(1), 7)) == 7


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    days = forecast.category_days(tables.jobs(spark, folder), tables.job_skills(spark, folder)).cache()
    counts = {(r.category, r.day): r.postings for r in days.collect()}
    last = max(d for _, d in counts)
    week = lambda c, start: sum(counts.get((c, start + dt.timedelta(days=i)), 0) for i in range(7))
    model = naive = 0.0
    for held_out in range(4, 20, 4):
        until = last - dt.timedelta(days=7 * held_out)
        for r in forecast.forecast(days, 4, until).collect():
            true = week(r.category, r.week_start)
            model += abs(r.expected - true)
            naive += abs(week(r.category, until - dt.timedelta(days=6)) - true)
    days.unpersist()
    assert model < 0.9 * naive, (model, naive)


def test_any_range_is_counted_from_summaries(spark):
    rng = random.Random(1)
    jobs = lambda days, n: [(f"j{rng.randrange(300)}", "t", rng.choice(["a", "A", None, f"c{rng.randrange(40)}"]), rng.choice(["x", " x", None]),
                             None, None, None, rng.choice([None, *(DAY + dt.timedelta(days=d) for d in days)])) for _ in range(n)]
    loads = [jobs([0, 3, 4, 50, 51, 80], 150), jobs([4, 60, 81], 80), []]
    summaries = distinct_counts.DailySummaries(spark, scratch_path(spark, "summaries"))
    assert summaries.rolling().count() == 0
    for epoch, rows in enumerate([*loads, loads[2]]):
        summaries.add(spark.createDataFrame(rows, schemas.JOBS), min(epoch, 2))
    rows = [r for load in loads for r in load if r[7]]

    def plain(start, end):
        inside = [r for r in rows if start <= r[7] <= end]
        return tuple(len({r[i] for r in inside} - {None}) for i in (0, 2, 3))

    got = {r.d: tuple(r)[1:] for r in summaries.rolling().collect()}
    days = [DAY + dt.timedelta(days=i) for i in range(82)]
    assert got == {d: plain(d - dt.timedelta(days=30), d) for d in days}
    assert tuple(summaries.between(days[3], days[60]).first()) == plain(days[3], days[60])
