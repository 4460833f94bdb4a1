"""Expected new postings per skill category in the coming weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.skills import overview_pairs

DAYS = 7
# What the model may weigh: how fast level, trend and weekdays follow new days.
RATES = np.array([(a, b, g) for a in (0.01, 0.03, 0.1, 0.3) for b in (0.0, 0.003, 0.01, 0.03) for g in (0.01, 0.05, 0.15)]).T
# A trend fades by this factor a day, so it is not drawn out for ever.
FADING = 0.995
# Days that set the start values and don't count in the choice of rates.
WARM_UP = 28


def expected_days(counts: np.ndarray, ahead: int) -> np.ndarray:
    """Expected counts of the next ``ahead`` days, by exponential smoothing with a
    fading trend and a weekday pattern. All rates of ``RATES`` are tried at once;
    those that would have foretold each next day best are used."""
    level_rate, trend_rate, week_rate = RATES
    start = counts[:WARM_UP]
    level = np.full(len(level_rate), start.mean())
    trend = np.zeros_like(level)
    week = np.stack([np.full_like(level, start[d::DAYS].mean() if len(start) > d else start.mean()) for d in range(DAYS)]) - level
    error = np.zeros_like(level)
    for day, count in enumerate(counts):
        pattern = week[day % DAYS]
        base = level + FADING * trend
        miss = count - base - pattern
        if day >= WARM_UP:
            error += miss ** 2
        level, trend = base + level_rate * miss, FADING * trend + level_rate * trend_rate * miss
        week[day % DAYS] = pattern + week_rate * miss
    best = error.argmin()
    drift = trend[best] * np.cumsum(FADING ** np.arange(1, ahead + 1))
    return np.maximum(0, level[best] + drift + week[(len(counts) + np.arange(ahead)) % DAYS, best])


def category_days(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """``category, day, postings``: each posting counts once per category that its
    skills fall into, on its earliest posting date."""
    dated = jobs.where(F.col("job_id").isNotNull() & F.col("date_posted").isNotNull()) \
        .groupBy("job_id").agg(F.min("date_posted").alias("day"))
    return overview_pairs(skills).join(dated, "job_id").groupBy(F.col("cat").alias("category"), "day").agg(F.count("*").alias("postings"))


def forecast(days: DataFrame, weeks: int = 4, until: dt.date | None = None) -> DataFrame:
    """``category, week_start, expected`` for the ``weeks`` weeks after the last
    day of ``days`` (or after ``until``, leaving later days out). Days without
    postings count as zero. One task holds a category's daily counts, which grow
    with the calendar only."""
    if until is not None:
        days = days.where(F.col("day") <= until)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    last = until or last

    def ahead(own: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((last - first).days + 1)
        counts[[(d - first).days for d in own["day"]]] = own["postings"]
        weekly = expected_days(counts, weeks * DAYS).reshape(weeks, DAYS).sum(axis=1)
        starts = [last + dt.timedelta(days=1 + DAYS * w) for w in range(weeks)]
        return pd.DataFrame({"category": own["category"].iloc[0], "week_start": starts, "expected": weekly})

    return days.groupBy("category").applyInPandas(ahead, "category string, week_start date, expected double")
