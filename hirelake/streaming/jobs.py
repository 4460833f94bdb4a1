"""Structured Streaming jobs: loading, landing, validation and running counts.

Every job keeps its progress in a checkpoint folder and runs with
``trigger(availableNow=True)`` by default: it processes all input present at
start, in micro-batches, then stops; run it again (or on a schedule) and it
resumes where it left off. Writes are idempotent per micro-batch, so a batch
replayed after a failure leaves the same tables:

* the load appends only ids not yet stored (an anti-join against the store),
  so a replayed batch inserts nothing new;
* file sinks (quarantine, alerts) are exactly-once through their own log;
* running counts append each epoch's changed totals, once (see
  :class:`EpochTable`); the latest epoch per key wins;
* response landing (:mod:`hirelake.streaming.search_runs`) adds the pages a
  batch completes, once; readers take each page's latest version.

Nothing is ever deleted or overwritten.

There is no watermark anywhere: stored ids never expire, and a late posting
is always accepted and counted under its (old) day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.operators.cleaning import clean_landed_postings, clean_postings, quarantine_postings
from hirelake.operators.filters import JobFilter
from hirelake.operators.versions import LANDED_ORDER
from hirelake.plans.load import incremental_load
from hirelake.sources import raw_pages as rp
from hirelake.sources.epochs import EpochTable
from hirelake.sources.store import PostingStore


def _start(stream: DataFrame, checkpoint: str, sink: Callable | None = None,
           mode: str = "append", available_now: bool = True, **file_sink) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if available_now:
        w = w.trigger(availableNow=True)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(file_sink.get("format", "parquet")).option("path", file_sink["path"])
    return w.start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- loading ----------------------------------------------------------------


def load_postings_stream(postings: DataFrame, store: PostingStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Load landed posting rows as they arrive (first version wins).

    Each micro-batch is cleaned and loaded like the batch load, against the
    store as it stands, so across batches the earlier batch wins; delivered
    in landing-day order this gives the batch load's result."""

    def each(batch: DataFrame, epoch: int) -> None:
        incremental_load(store, clean_landed_postings(batch), LANDED_ORDER, load_id=f"epoch-{epoch:012d}")

    return _start(postings, checkpoint, each, available_now=available_now)


def inserted_stream(store: PostingStore) -> DataFrame | None:
    """The store's inserted postings as a stream (None before any insert). It
    follows appends until the store is rebuilt or compacted."""
    path = store.table.version()
    if path is None:
        return None
    return store.spark.readStream.schema(schemas.STORED).parquet(path)


class UpdatedCounts(EpochTable):
    """Running totals kept as an append-only log of changes.

    Each micro-batch of an update-mode aggregate holds only the keys whose
    totals changed, with their new totals. Reading takes each key's total from
    its latest epoch, so writes grow with the changes, not with the number of
    keys."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        super().__init__(spark, root)
        self.keys = keys

    def read(self, schema: str) -> DataFrame:
        columns = T.StructType.fromDDL(schema)
        values = [c for c in columns.names if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col("epoch")).alias("_v")
        return self.rows(columns).groupBy(*self.keys).agg(latest) \
            .select(*self.keys, *[F.col(f"_v.{c}") for c in values])


def running_counts(counts: DataFrame, result: UpdatedCounts, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep a streaming aggregate's totals in ``result``; only changed keys are
    written per micro-batch. State lives in the checkpoint and never expires."""
    return _start(counts, checkpoint, lambda df, epoch: result.write(df, epoch),
                  mode="update", available_now=available_now)


def daily_counts(inserted: DataFrame) -> DataFrame:
    """Inserted postings per posting day (null a day of its own). Each id is
    inserted once, so a row count is a distinct-id count."""
    return inserted.groupBy(F.col("date_posted").alias("d")).agg(F.count(F.lit(1)).alias("jobs"))


def skill_counts(inserted: DataFrame) -> DataFrame:
    """Inserted postings per cleaned skill."""
    return (
        inserted.select(F.explode("skills").alias("skill"))
        .groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    )


ALERT_COLUMNS = ["job_id", "ingest_date", "title", "company", "location", "avg_salary", "date_posted"]


def keyword_alerts_stream(inserted: DataFrame, search: JobFilter, path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append each newly inserted posting matching a saved search to an
    alerts table; the file sink's log makes each alert exactly-once."""
    hits = inserted.where(search.salary_condition() & search.keyword_condition()).select(*ALERT_COLUMNS)
    return _start(hits, checkpoint, path=path, available_now=available_now)


# --- validation ---------------------------------------------------------------


def quarantine_stream(postings: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append failing landed rows, with their reason, to a quarantine table."""
    return _start(quarantine_postings(postings), checkpoint, path=path, available_now=available_now)


# --- employer counts ------------------------------------------------------------


def company_postings(postings: DataFrame) -> DataFrame:
    """Distinct non-null ids per employer: a streaming dedupe of
    (employer, id) pairs, then a count. State never expires."""
    return (
        postings.where(F.col("job_id").isNotNull())
        .dropDuplicates(["employer_name", "job_id"])
        .groupBy("employer_name").agg(F.count(F.lit(1)).alias("postings"))
    )


def company_rows(postings: DataFrame) -> DataFrame:
    return postings.groupBy("employer_name").agg(F.count(F.lit(1)).alias("rows"))


def company_counts(postings: DataFrame) -> DataFrame:
    """:func:`company_postings` and :func:`company_rows` as one running count, so that
    arriving rows are read by one job and each employer has one total to keep."""
    ids = postings.where(F.col("job_id").isNotNull()).select("employer_name", "job_id").dropDuplicates()
    count = lambda df, p, r: df.select("employer_name", F.lit(p).alias("p"), F.lit(r).alias("r"))
    return count(ids, 1, 0).unionByName(count(postings, 0, 1)).groupBy("employer_name").agg(
        F.sum("p").alias("postings"), F.sum("r").alias("rows"))


def join_company_counts(posts: DataFrame, rows: DataFrame) -> DataFrame:
    """Final table of the two running counts; every employer has rows."""
    p = posts.withColumnRenamed("employer_name", "_e")
    return (
        rows.join(p, rows["employer_name"].eqNullSafe(p["_e"]), "left")
        .select("employer_name", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                F.col("rows").cast("long").alias("rows"))
    )


# --- page files -------------------------------------------------------------------

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILE_ORDER = ["modified_at", "path", "position"]


def page_file_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Files under ``base`` as a stream, oldest first, with paths relative to
    ``base`` (``raw/<day>/page_<n>.json``)."""
    r = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    files = r.load(base)
    return files.select(rp.relative_to(F.col("path"), base).alias("path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.col("content").cast("string").alias("content"))


def raw_pages_stream(files: DataFrame, store: PostingStore, report: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Clean and load each arriving page file; within a batch, files are
    taken by modification time then path, rows in array order. Stray and
    broken files are skipped. The number of page files processed per batch
    is appended to ``report``."""

    def each(batch: DataFrame, epoch: int) -> None:
        clean = clean_postings(rp.postings_for_cleaning(batch), keep=FILE_ORDER)
        incremental_load(store, clean, FILE_ORDER, load_id=f"epoch-{epoch:012d}")
        pages = batch.where(rp.is_page_path(F.col("path")))
        stats = pages.agg(F.count(F.lit(1)).alias("files"))
        EpochTable(batch.sparkSession, report).write(stats, epoch)

    return _start(files, checkpoint, each, available_now=available_now)
