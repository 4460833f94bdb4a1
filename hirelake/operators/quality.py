"""Data-quality checks over the stored tables.

The stored tables have no enforced keys, so the primary and foreign keys are
re-expressed as checks that return the violating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.dashboard import ranked


def dq_job_counts(jobs: DataFrame) -> DataFrame:
    """Stored rows against distinct non-null ids."""
    return jobs.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("job_id").alias("distinct_jobs"),
    )


def dq_skill_rows(skills: DataFrame) -> DataFrame:
    """Rows of the skills table, repeats and null ids included."""
    return skills.agg(F.count(F.lit(1)).alias("skill_rows"))


def dq_top_skills(skills: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stored skills, exactly as stored."""
    counts = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("c"))
    order = [F.col("c").desc(), F.col("skill").asc_nulls_last()]
    return ranked(counts, order, k).select("skill", "c", "rank")


def key_violations(jobs: DataFrame) -> DataFrame:
    """Ids that are null or stored more than once, with their row count."""
    return (
        jobs.groupBy("job_id").agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("job_id").isNull() | (F.col("c") > 1))
    )


def orphan_skills(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill rows whose non-null id matches no stored posting (anti-join)."""
    ids = jobs.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return skills.where(F.col("job_id").isNotNull()).join(ids, "job_id", "left_anti")


def salary_range_anomalies(jobs: DataFrame) -> DataFrame:
    """Stored rows whose minimum salary exceeds the maximum, with the gap."""
    return (
        jobs.where(F.col("salary_min") > F.col("salary_max"))
        .select(*schemas.JOB_COLUMNS,
                (F.col("salary_min") - F.col("salary_max")).alias("gap"))
    )


def skills_per_posting(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """How many postings have each number of distinct stored skills."""
    ids = jobs.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    per_id = (
        skills.where(F.col("job_id").isNotNull())
        .groupBy("job_id").agg(F.count_distinct("skill").alias("n_skills"))
    )
    return (
        ids.join(per_id, "job_id", "left")
        .select(F.coalesce("n_skills", F.lit(0)).cast("long").alias("n_skills"))
        .groupBy("n_skills").agg(F.count(F.lit(1)).alias("postings"))
        .orderBy("n_skills")
    )


PLACEHOLDER_SKILL = "nan"


def stored_skill_coverage(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Per posting month: postings, those without skill rows, and those whose
    only stored skill is the placeholder ``nan``."""
    ids = (
        jobs.where(F.col("job_id").isNotNull())
        .groupBy("job_id").agg(F.min("date_posted").alias("d"))
    )
    per_id = (
        skills.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.bool_and(F.col("skill") == PLACEHOLDER_SKILL).alias("nan_only"))
    )
    joined = ids.join(per_id, "job_id", "left")
    return (
        joined.groupBy(F.trunc("d", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("nan_only").isNull()).alias("no_skills"),
            F.count_if(F.coalesce("nan_only", F.lit(False))).alias("nan_only"),
        )
        .orderBy("month")
    )
