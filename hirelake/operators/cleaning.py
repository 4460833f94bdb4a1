"""Cleaning landed postings and validating landed rows.

Cleaning is a narrow, shuffle-free projection, so it runs the same on a batch
and on a stream micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.parse import (
    extract_skills,
    is_decimal_text,
    parse_salary,
    posting_date,
    posting_day_text_valid,
    qualifications_from_json_text,
    reads_json,
    salary_midpoint,
)
from hirelake.functions.text import strip_unicode

CLEAN_COLUMNS = [
    "job_id", "title", "company", "location",
    "salary_min", "salary_max", "avg_salary", "date_posted", "skills",
]
# Columns of the landed ``postings`` table that cleaning reads.
LANDED_COLUMNS = [
    "ingest_date", "page", "job_id", "job_title", "employer_name", "job_location",
    "job_min_salary", "job_max_salary", "job_posted_at_datetime_utc", "job_highlights",
]


@reads_json
def with_qualifications(postings: DataFrame) -> DataFrame:
    """Landed posting rows with ``qualifications`` (VARIANT) taken from the
    ``job_highlights`` JSON text."""
    return postings.withColumn("qualifications", qualifications_from_json_text(F.col("job_highlights")))


def project_jobs(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename the delivered fields to the stored names and parse them:
    ``job_title`` to ``title``, ``employer_name`` to ``company``,
    ``job_location`` to ``location``, salary texts to decimals, the timestamp
    to its written day and ``qualifications`` to the skill list."""
    return raw.select(
        *(keep or []),
        "job_id",
        F.col("job_title").alias("title"),
        F.col("employer_name").alias("company"),
        F.col("job_location").alias("location"),
        parse_salary(F.col("job_min_salary")).alias("salary_min"),
        parse_salary(F.col("job_max_salary")).alias("salary_max"),
        posting_date(F.col("job_posted_at_datetime_utc")).alias("date_posted"),
        extract_skills(F.col("qualifications")).alias("skills"),
    )


def drop_unsalaried(rows: DataFrame) -> DataFrame:
    """Drop a posting only when both salary bounds are missing."""
    return rows.dropna(how="all", subset=["salary_min", "salary_max"])


def fill_salary_bounds(rows: DataFrame) -> DataFrame:
    """A missing bound takes the other bound."""
    return rows.withColumns({
        "salary_min": F.coalesce("salary_min", "salary_max"),
        "salary_max": F.coalesce("salary_max", "salary_min"),
    })


def with_salary_midpoint(rows: DataFrame) -> DataFrame:
    """``avg_salary`` is the unrounded mean of the (filled) bounds."""
    return rows.withColumn("avg_salary", salary_midpoint(F.col("salary_min"), F.col("salary_max")))


def clean_postings(raw: DataFrame, keep: list[str] | None = None,
                   require_salary: bool = True) -> DataFrame:
    """Clean delivered postings.

    ``raw`` carries the delivered fields (``job_id``, ``job_title``,
    ``employer_name``, ``job_location``, salary texts,
    ``job_posted_at_datetime_utc``) and ``qualifications`` as VARIANT.
    Rows whose two salary bounds are both unusable are dropped; a missing
    bound takes the other; ``avg_salary`` is their unrounded mean; the date is
    the written calendar day; ``skills`` is the normalized skill list.
    ``keep`` names input columns carried through in front;
    ``require_salary=False`` keeps the unsalaried rows too. A narrow chain of
    projections: no shuffle, the same on a batch and a stream."""
    rows = project_jobs(raw, keep)
    if require_salary:
        rows = drop_unsalaried(rows)
    return with_salary_midpoint(fill_salary_bounds(rows)).select(*(keep or []), *CLEAN_COLUMNS)


def explode_skills(rows: DataFrame) -> DataFrame:
    """One ``(job_id, skill)`` row per item of each ``skills`` list."""
    return rows.select("job_id", F.explode("skills").alias("skill"))


def dedupe_skills(pairs: DataFrame) -> DataFrame:
    """Skill rows stripped and lower-cased, null skills dropped, and each
    ``(job_id, skill)`` pair kept once."""
    return (
        pairs.select("job_id", F.lower(strip_unicode(F.col("skill"))).alias("skill"))
        .dropna(subset=["skill"])
        .dropDuplicates(["job_id", "skill"])
    )


def clean_landed_postings(postings: DataFrame, require_salary: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows of the landed ``postings`` table, keeping day and page (and
    the columns of ``keep``)."""
    return clean_postings(with_qualifications(postings), keep=["ingest_date", "page", *keep],
                          require_salary=require_salary)


def _present(c: Column) -> Column:
    return c.isNotNull() & (strip_unicode(c) != "")


def quarantine_reason(
    job_id: Column, min_text: Column, max_text: Column, posted: Column
) -> Column:
    """The first failing check of a landed row, or null when it passes:
    ``null_id``, ``bad_salary``, ``no_salary``, ``bad_date``."""
    bad_salary = (_present(min_text) & ~is_decimal_text(min_text)) | (
        _present(max_text) & ~is_decimal_text(max_text)
    )
    no_salary = parse_salary(min_text).isNull() & parse_salary(max_text).isNull()
    bad_date = posted.isNotNull() & ~F.coalesce(posting_day_text_valid(posted), F.lit(False))
    return (
        F.when(job_id.isNull() | (strip_unicode(job_id) == ""), F.lit("null_id"))
        .when(bad_salary, F.lit("bad_salary"))
        .when(no_salary, F.lit("no_salary"))
        .when(bad_date, F.lit("bad_date"))
    )


QUARANTINE_COLUMNS = [
    "ingest_date", "page", "job_id", "job_min_salary", "job_max_salary",
    "job_posted_at_datetime_utc", "reason",
]


def with_quarantine_reason(postings: DataFrame) -> DataFrame:
    return postings.withColumn("reason", quarantine_reason(
        F.col("job_id"), F.col("job_min_salary"), F.col("job_max_salary"),
        F.col("job_posted_at_datetime_utc"),
    ))


def quarantine_postings(postings: DataFrame) -> DataFrame:
    """Landed rows failing a check, repeats kept, with the first failing
    check as ``reason``."""
    return with_quarantine_reason(postings).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def unsalaried_share_by_day(postings: DataFrame) -> DataFrame:
    """Per landing day: rows, rows with no usable salary bound, rows with
    exactly one, and the unsalaried share."""
    lo_null = parse_salary(F.col("job_min_salary")).isNull()
    hi_null = parse_salary(F.col("job_max_salary")).isNull()
    return (
        postings.groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lo_null & hi_null).alias("unsalaried"),
            F.count_if(lo_null != hi_null).alias("one_bound"),
        )
        .withColumn("share", (F.col("unsalaried") / F.col("rows")).cast("double"))
        .orderBy("ingest_date")
    )


def salary_period_mix(postings: DataFrame) -> DataFrame:
    """Per landing month and stated pay period (``job_salary_period`` as
    delivered, null its own group): rows, rows with a usable salary, and the
    least, greatest and mean salary midpoint. Hourly and yearly amounts sit
    side by side in the data; this shows how much of each there is."""
    lo = parse_salary(F.col("job_min_salary"))
    hi = parse_salary(F.col("job_max_salary"))
    mid = salary_midpoint(F.coalesce(lo, hi), F.coalesce(hi, lo))
    return (
        postings.select(F.trunc("ingest_date", "month").alias("month"),
                        F.col("job_salary_period").alias("period"), mid.alias("mid"))
        .groupBy("month", "period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("mid").alias("salaried"),
            F.min("mid").alias("min_salary"),
            F.max("mid").alias("max_salary"),
            F.avg("mid").cast("double").alias("mean_salary"),
        )
    )
