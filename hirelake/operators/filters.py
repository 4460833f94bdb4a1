"""The dashboard filter: a date range, a salary range and an optional keyword."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import matches_keyword


def exact(x: float | int | Decimal) -> Column:
    """A decimal literal, so salary comparisons stay exact."""
    return F.lit(Decimal(str(x)))


@dataclass(frozen=True)
class JobFilter:
    """Filter on stored postings.

    A row passes when ``date_posted`` lies in ``[start_d, end_d]`` (null dates
    fail), ``avg_salary`` lies in ``[smin, smax]``, and, unless ``keyword`` is
    empty, title, company or location contains the keyword ignoring case,
    with ``%`` and ``_`` acting as wildcards. The keyword is not trimmed.
    ``start_d``/``end_d`` of None leave that side of the date range open
    (null dates still fail); ``smin``/``smax`` of None leave the salary side
    open."""

    keyword: str = "data"
    start_d: dt.date | None = None
    end_d: dt.date | None = None
    smin: float | None = 0
    smax: float | None = 250000

    @staticmethod
    def dashboard_default(today: dt.date) -> "JobFilter":
        """The dashboard's initial filter: the last 30 days up to ``today``."""
        return JobFilter("data", today - dt.timedelta(days=30), today, 0, 250000)

    def date_condition(self) -> Column:
        d = F.col("date_posted")
        cond = d.isNotNull()
        if self.start_d is not None:
            cond = cond & (d >= F.lit(self.start_d))
        if self.end_d is not None:
            cond = cond & (d <= F.lit(self.end_d))
        return cond

    def salary_condition(self) -> Column:
        s = F.col("avg_salary")
        cond = F.lit(True)
        if self.smin is not None:
            cond = cond & (s >= exact(self.smin))
        if self.smax is not None:
            cond = cond & (s <= exact(self.smax))
        return cond

    def keyword_condition(self) -> Column:
        return matches_keyword(self.keyword, "title", "company", "location")

    def condition(self) -> Column:
        """One boolean ``Column``; range terms reach the Parquet scan."""
        cond = self.date_condition() & self.salary_condition()
        if self.keyword != "":
            cond = cond & self.keyword_condition()
        return cond

    def apply(self, jobs: DataFrame) -> DataFrame:
        return jobs.where(self.condition())


def filter_date_range(jobs: DataFrame, start_d: dt.date | None, end_d: dt.date | None) -> DataFrame:
    """Postings dated in ``[start_d, end_d]``; null dates never match."""
    return jobs.where(JobFilter("", start_d, end_d, None, None).date_condition())


def filter_salary_range(jobs: DataFrame, smin, smax) -> DataFrame:
    """Postings whose ``avg_salary`` lies in ``[smin, smax]``."""
    return jobs.where(JobFilter("", None, None, smin, smax).salary_condition())


def filter_keyword(jobs: DataFrame, keyword: str) -> DataFrame:
    """Postings whose title, company or location contains ``keyword``
    ignoring case (``%``/``_`` wildcards); an empty keyword keeps all."""
    return jobs.where(JobFilter(keyword).keyword_condition())


def filter_jobs(jobs: DataFrame, flt: "JobFilter") -> DataFrame:
    """The three conditions together, as one predicate."""
    return flt.apply(jobs)


STANDARD = JobFilter("data", dt.date(2025, 1, 1), dt.date(2025, 12, 31), 0, 250000)
NO_FILTER = JobFilter("", None, None, None, None)
