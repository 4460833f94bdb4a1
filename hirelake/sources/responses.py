"""Captured search responses: from HTTP pages to landed posting rows.

A search run is (query, UTC day of fetch). A run keeps its pages from 1 up to
the first page without a good response, at most ``max_pages``. All work is
keyed by run; a run holds at most ``max_pages`` pages, so no group grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.parse import is_array, is_object, member, reads_json, whole_json

MAX_PAGES = 10


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _data(body: Column) -> tuple[Column, Column]:
    v = whole_json(body)
    return v, member(v, "$.data")


def _ok(status: Column) -> Column:
    return status.between(200, 299)


@reads_json
def good_captures(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """``ingest_date, query, page, fetched_at, body`` of every good response
    within ``max_pages``: status 2xx, a JSON-object body and a non-empty ``data``
    array. A projection and a filter, the same on a batch and a stream."""
    v, data = _data(F.col("body"))
    return (
        responses.where(F.col("page").between(1, max_pages))
        .where(_ok(F.col("status")) & is_object(v) & is_array(data)
               & (F.size(F.try_variant_get(data, "$", "array<variant>")) > 0))
        .select(utc_day(F.col("fetched_at")).alias("ingest_date"), "query", "page", "fetched_at", "body")
    )


def good_pages(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The winning good response of each (run, page): the latest fetch, then the
    greater body text. Identical captures need no de-duplication (they cannot
    change which page is good or which capture wins), so bodies are never shuffled
    whole: the winner is a partial ``max`` per (run, page), taken map-side first."""
    best = F.max(F.struct("fetched_at", "body")).alias("_b")
    return good_captures(responses, max_pages).groupBy("ingest_date", "query", "page").agg(best) \
        .select("ingest_date", "query", "page", F.col("_b.body").alias("body"))


def pages_until_empty(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Good pages forming an unbroken run 1..k: a page is kept when its
    number equals its rank among the run's good pages."""
    run = Window.partitionBy("ingest_date", "query").orderBy("page")
    return (
        good_pages(responses, max_pages)
        .withColumn("_rank", F.row_number().over(run))
        .where(F.col("page") == F.col("_rank"))
        .drop("_rank")
    )


@reads_json
def unwrap_responses(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``data`` array, with its 0-based
    ``position`` and the element as VARIANT ``p``; other columns are kept. A
    page without a ``data`` array gives no rows."""
    data = F.try_variant_get(whole_json(F.col("body")), "$.data", "array<variant>")
    keep = [c for c in pages.columns if c != "body"]
    return pages.select(*keep, F.posexplode(data).alias("position", "p"))


def landed_postings(pages: DataFrame) -> DataFrame:
    """Landed posting rows of kept pages: ``ingest_date, query, page, position,
    job_id, posting`` (the posting as JSON text, all members kept)."""
    rows = unwrap_responses(pages)
    jid = member(F.col("p"), "$.job_id")
    return rows.select(
        "ingest_date", "query", "page", F.col("position").cast("int").alias("position"),
        F.when(F.schema_of_variant(jid) != "VOID", F.try_variant_get(jid, "$", "string")).alias("job_id"),
        F.to_json(F.col("p")).alias("posting"),
    )


def ingest_responses(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed posting rows of every run's kept pages."""
    return landed_postings(pages_until_empty(responses, max_pages))


def _is_empty_answer(status: Column, v: Column, data: Column) -> Column:
    """A successful JSON object whose ``data`` is absent, null or an empty array."""
    items = F.try_variant_get(data, "$", "array<variant>")
    return F.coalesce(_ok(status) & is_object(v) & (
        data.isNull() | (F.schema_of_variant(data) == "VOID") | (is_array(data) & (F.size(items) == 0))), F.lit(False))


@reads_json
def refetch_plan(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Searches that broke off at a failed page, and where to resume them.

    A run resumes at its first page that is not good. It broke off there if that
    page or a later one was requested, and no answer to it was an empty one, which
    would be the regular end. Per such run: ``query, day, resume_page``, the
    page's different captures (``attempts``) with the latest one's status, and
    ``lost_pages``, the good pages behind it that landing leaves out.

    Captures are reduced to a few figures per page before a run's pages, at most
    ``max_pages``, come together."""
    v, data = _data(F.col("body"))
    good = F.coalesce(_ok(F.col("status")) & is_object(v) & is_array(data)
                      & (F.size(F.try_variant_get(data, "$", "array<variant>")) > 0), F.lit(False))
    captures = responses.where(F.col("page").between(1, max_pages)).select(
        "query", utc_day(F.col("fetched_at")).alias("day"), "page", "status", "fetched_at", F.sha2("body", 256).alias("body"),
        good.alias("good"), _is_empty_answer(F.col("status"), v, data).alias("empty")).distinct()
    pages = captures.groupBy("query", "day", "page").agg(
        F.count("*").alias("attempts"), F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"),
        F.max("good").alias("good"), F.max("empty").alias("empty"))
    runs = pages.groupBy("query", "day").agg(F.collect_list(F.struct("page", "attempts", "last_status", "good", "empty")).alias("pages"))
    is_good = F.transform(F.filter("pages", lambda p: p["good"]), lambda p: p["page"])
    resume = F.array_min(F.array_except(F.sequence(F.lit(1), F.lit(max_pages + 1)), is_good))
    there = F.try_element_at(F.filter("pages", lambda p: p["page"] == F.col("resume_page")), F.lit(1))
    return runs.withColumn("resume_page", resume).withColumn("there", there).where(
        (F.col("resume_page") <= max_pages) & F.exists("pages", lambda p: p["page"] >= F.col("resume_page"))
        & ~F.coalesce("there.empty", F.lit(False))
    ).select(
        "query", "day", "resume_page", F.coalesce("there.attempts", F.lit(0)).alias("attempts"), "there.last_status",
        F.size(F.filter("pages", lambda p: p["good"] & (p["page"] > F.col("resume_page")))).cast("long").alias("lost_pages"))


@reads_json
def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per (query, UTC day): requests, 2xx, 429, other failures, empty and
    unparseable 2xx pages, and postings delivered in 2xx pages."""
    v, data = _data(F.col("body"))
    ok = _ok(F.col("status"))
    arr = F.try_variant_get(data, "$", "array<variant>")
    empty = _is_empty_answer(F.col("status"), v, data)
    return (
        responses.select(
            "query", utc_day(F.col("fetched_at")).alias("day"), ok.alias("_ok"),
            (F.col("status") == 429).alias("_rl"), empty.alias("_empty"),
            (ok & ~is_object(v)).alias("_bad"),
            F.when(ok & is_array(data), F.size(arr)).otherwise(0).alias("_n"),
        )
        .groupBy("query", "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("_ok").alias("ok"),
            F.count_if("_rl").alias("rate_limited"),
            F.count_if(~F.col("_ok") & ~F.col("_rl")).alias("failed"),
            F.count_if("_empty").alias("empty"),
            F.count_if("_bad").alias("unparseable"),
            F.sum("_n").cast("long").alias("postings"),
        )
    )
