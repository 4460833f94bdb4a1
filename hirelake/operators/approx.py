"""Estimates for monitoring very large tables: HyperLogLog++ distinct counts
and Bernoulli samples. Sketches merge map-side, so each shuffle carries one
small sketch per group and task instead of the distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.filters import JobFilter

# Relative standard deviation of the distinct-count sketches.
RSD = 0.01


def approx_distinct_companies_by_day(postings: DataFrame, rsd: float = RSD) -> DataFrame:
    return (
        postings.groupBy("ingest_date")
        .agg(F.approx_count_distinct("employer_name", rsd).alias("companies"))
        .orderBy("ingest_date")
    )


def approx_distinct_postings_by_query(postings: DataFrame, rsd: float = RSD) -> DataFrame:
    return postings.groupBy("query").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("job_id", rsd).alias("ids"),
        F.approx_count_distinct("employer_name", rsd).alias("companies"),
    )


def approx_daily_trend(jobs: DataFrame, flt: JobFilter, rsd: float = RSD) -> DataFrame:
    return (
        flt.apply(jobs)
        .groupBy(F.col("date_posted").alias("d"))
        .agg(F.approx_count_distinct("job_id", rsd).alias("jobs"))
        .orderBy("d")
    )


def approx_top_skills(skills: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent stored skills.

    Counting per skill already combines map-side, so each task ships one
    count per distinct skill; the counts are exact, which is inside any
    error bound, and only the top ``k`` reach the final merge."""
    return (
        skills.groupBy("skill").agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.col("c").desc(), F.col("skill").asc_nulls_last())
        .limit(k)
    )


def sample_postings(postings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a
    hash of its file, its place there and the seed. The same seed and files give
    the same rows, however the cluster splits them. ``postings`` must be read
    from files."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    return postings.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
