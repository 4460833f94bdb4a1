"""Versions of a posting: which delivery wins, and how later deliveries differ.

A posting id can be delivered many times. The load keeps the first salaried
version and ignores the rest. The winner is found with ``min(struct(...))``
per id, an aggregate Spark computes partially on the map side, so even an id
holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.parse import posting_date
from hirelake.operators.cleaning import CLEAN_COLUMNS

# Order of versions of one id in the landed table: earliest landing first,
# then the cleaned values (nulls first), then the skill list item by item.
LANDED_ORDER = [
    "ingest_date", "page", "title", "company", "location",
    "salary_min", "salary_max", "date_posted", "skills",
]


def first_seen_posting(clean: DataFrame, order: Sequence[str] = LANDED_ORDER,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``job_id``: its least version under ``order``.

    Struct comparison is lexicographic with nulls first, which is the
    ordering the winner rule asks for. ``carry`` names extra columns kept
    from the winning row."""
    payload = [c for c in (*order, *CLEAN_COLUMNS, *carry) if c != "job_id"]
    fields = list(dict.fromkeys(payload))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_w")
    return (
        clean.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(best)
        .select("job_id", *[F.col("_w")[c].alias(c) for c in fields])
    )


def latest_posting(clean: DataFrame) -> DataFrame:
    """One row per non-null ``job_id``: of its versions landed on its last day, the
    first (see :func:`first_seen_posting`)."""
    age = F.coalesce(-F.unix_date("ingest_date"), F.lit(1 << 30))
    return first_seen_posting(clean.withColumn("_age", age), ["_age", *LANDED_ORDER]).drop("_age")


def with_change(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """``latest`` with what it does to the stored postings as ``change``: ``inserted``
    where no row has the id, ``unchanged`` where exactly one has and it is equal in all
    columns but the skills, else ``updated``. ``same_skills`` tells whether the stored skills
    are equal too."""
    columns = [c for c in CLEAN_COLUMNS if c not in ("job_id", "skills")]
    before = stored.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count("*").alias("_rows"), F.min(F.struct(*columns)).alias("_old"),
        F.array_sort(F.flatten(F.collect_list("skills"))).alias("_skills"))
    change = F.when(F.col("_rows").isNull(), "inserted") \
        .when((F.col("_rows") == 1) & F.col("_old").eqNullSafe(F.struct(*columns)), "unchanged").otherwise("updated")
    return latest.join(before, "job_id", "left").withColumns({
        "change": change, "same_skills": F.col("_skills").eqNullSafe(F.col("skills"))}).drop("_rows", "_old", "_skills")


def new_jobs_only(rows: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """Rows whose ``job_id`` is in no stored row.

    The stored ids are first reduced to those of the batch. When ``rows`` is
    persisted and counted, Spark knows its size and broadcasts a small batch, so
    the stored ids are only scanned; a large batch is joined by shuffle."""
    ids = stored_jobs.select("job_id").where(F.col("job_id").isNotNull())
    present = ids.join(rows.select("job_id"), "job_id", "left_semi").distinct()
    return rows.join(present, "job_id", "left_anti")


def postings_to_load(clean: DataFrame, stored_jobs: DataFrame,
                     order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """Winners of ids not yet stored: the cleaned columns, plus the winning
    row's ``ingest_date`` when the input has one."""
    carry = ["ingest_date"] if "ingest_date" in clean.columns else []
    return new_jobs_only(first_seen_posting(clean, order, carry), stored_jobs).select(*CLEAN_COLUMNS, *carry)


def repost_salary_changes(clean: DataFrame) -> DataFrame:
    """Later deliveries of an id whose salary differs from its first version."""
    first = first_seen_posting(clean).select(
        "job_id",
        F.col("ingest_date").alias("first_ingest"),
        F.col("page").alias("_first_page"),
        F.col("salary_min").alias("first_min"),
        F.col("salary_max").alias("first_max"),
    )
    later = clean.where(F.col("job_id").isNotNull()).select(
        "job_id", "ingest_date", "page", "salary_min", "salary_max").distinct()
    is_later = (F.col("ingest_date") > F.col("first_ingest")) | (
        (F.col("ingest_date") == F.col("first_ingest")) & (F.col("page") > F.col("_first_page"))
    )
    differs = ~F.col("salary_min").eqNullSafe(F.col("first_min")) | \
        ~F.col("salary_max").eqNullSafe(F.col("first_max"))
    return (
        later.join(first, "job_id")
        .where(is_later & differs)
        .select("job_id", "first_ingest", "first_min", "first_max",
                "ingest_date", "page", "salary_min", "salary_max")
    )


def stored_version_drift(clean: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct landed versions of stored ids matching no stored row of the
    id in title (null equal to null) and both salaries."""
    stored_rows = jobs.where(F.col("job_id").isNotNull()).select(
        "job_id", F.col("title").alias("_t"),
        F.col("salary_min").alias("_lo"), F.col("salary_max").alias("_hi")).distinct()
    stored = jobs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("salary_min").alias("stored_min"), F.min("salary_max").alias("stored_max"))
    landed = clean.where(F.col("job_id").isNotNull()).select(
        "job_id", "ingest_date", "title", "salary_min", "salary_max").distinct()
    same = (
        (landed["job_id"] == stored_rows["job_id"])
        & landed["title"].eqNullSafe(stored_rows["_t"])
        & landed["salary_min"].eqNullSafe(stored_rows["_lo"])
        & landed["salary_max"].eqNullSafe(stored_rows["_hi"])
    )
    return (
        landed.join(stored_rows, same, "left_anti")
        .join(stored, "job_id")
        .select("job_id", "ingest_date", "title", "salary_min", "salary_max",
                "stored_min", "stored_max")
    )


def posting_versions(postings: DataFrame) -> DataFrame:
    """Delivery history per landed id."""
    return (
        postings.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("ingest_date").alias("days"),
            F.min("ingest_date").alias("first_ingest"),
            F.max("ingest_date").alias("last_ingest"),
            F.count_distinct(F.struct("job_min_salary", "job_max_salary")).alias("salary_versions"),
            F.count_distinct("query").alias("queries"),
        )
    )


LAG_BUCKETS = [("<0", None, -1), ("0", 0, 0), ("1", 1, 1), ("2", 2, 2),
               ("3-6", 3, 6), ("7-29", 7, 29), ("30-89", 30, 89), ("90+", 90, None)]


def _lag_bucket(lag):
    expr = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def posting_lag_distribution(postings: DataFrame) -> DataFrame:
    """Days from posting to landing per search text, in buckets, over
    distinct (job_id, ingest_date) deliveries."""
    ts = F.col("job_posted_at_datetime_utc")
    pick = F.min(F.struct(F.col("page"), F.col("query"), ts.isNull().alias("_n"), ts.alias("ts"))).alias("_r")
    per_day = (
        postings.where(F.col("job_id").isNotNull())
        .groupBy("job_id", "ingest_date").agg(pick)
        .select("ingest_date", F.col("_r.query").alias("query"),
                posting_date(F.col("_r.ts")).alias("d"))
        .where(F.col("d").isNotNull())
    )
    return (
        per_day.select("query", _lag_bucket(F.datediff("ingest_date", "d")).alias("bucket"))
        .groupBy("query", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    )


def ingest_day_summary(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct ids, ids never seen before (in the
    store or on an earlier day), re-deliveries and exact copies."""
    id_days = postings.where(F.col("job_id").isNotNull()).select("ingest_date", "job_id").distinct()
    first_day = id_days.groupBy("job_id").agg(F.min("ingest_date").alias("_first"))
    stored = jobs.select("job_id").where(F.col("job_id").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    flagged = (
        id_days.join(first_day, "job_id")
        .join(stored, "job_id", "left")
        .select("ingest_date",
                ((F.col("ingest_date") == F.col("_first")) & F.col("_stored").isNull()).alias("_new"))
    )
    ids = flagged.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if("_new").alias("new_ids"))
    # Exact copies are counted on a SHA-256 digest of each whole row (nulls
    # and empty strings stay distinct in its JSON form), so the shuffle
    # carries 64 characters per row instead of the row's text.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in postings.columns])), 256)
    rows = postings.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(digest).alias("_uniq"))
    return (
        rows
        .join(ids, "ingest_date", "left")
        .select(
            "ingest_date", "rows",
            F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
            F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
            (F.coalesce("distinct_ids", F.lit(0)) - F.coalesce("new_ids", F.lit(0))).alias("seen_ids"),
            (F.col("rows") - F.col("_uniq")).alias("copies"),
        )
        .orderBy("ingest_date")
    )

