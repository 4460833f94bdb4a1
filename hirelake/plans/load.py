"""Loading postings into the store: incremental load, full rebuild, backfill
of the latest folder, migration of old page files, landing of responses,
and export to a relational database.

The load is first-write-wins: for each id not yet stored, the first salaried
version is written with its skills; later versions are ignored. The
anti-join against stored ids runs once per load, distributed on ``job_id``;
rows are never pulled to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.parse import is_array, reads_json, whole_json
from hirelake.operators.cleaning import clean_landed_postings, clean_postings
from hirelake.operators.dashboard import daily_trend
from hirelake.operators.filters import STANDARD, JobFilter
from hirelake.operators.skills import found_skills
from hirelake.operators.versions import LANDED_ORDER, first_seen_posting, latest_posting, new_jobs_only, with_change
from hirelake.plans.landed import (
    _WS_SQL,
    CLEAN_ROWS_SQL,
    PAGE_OBJECTS_SQL,
    _date_sql,
    _raw_salary_text_sql,
    _salary_sql,
)
from hirelake.plans.landing import land_responses, read_landed
from hirelake.session import scratch_path
from hirelake.sources import raw_pages as rp
from hirelake.sources import tables
from hirelake.sources.store import PostingStore

OUTPUT = [*schemas.JOB_COLUMNS, "skills"]


class LoadReport:
    """What one load inserted: its ``load_id`` and, read back from what was
    written (on first use only), the inserted ``postings`` and ``skills``."""

    def __init__(self, store: PostingStore, load_id: str):
        self.store = store
        self.load_id = load_id

    @cached_property
    def _counts(self):
        return self.store.batch(self.load_id).agg(
            F.count(F.lit(1)).alias("p"), F.coalesce(F.sum(F.size("skills")), F.lit(0)).alias("s")).first()

    @property
    def postings(self) -> int:
        return int(self._counts["p"])

    @property
    def skills(self) -> int:
        return int(self._counts["s"])


def incremental_load(store: PostingStore, clean: DataFrame, order=LANDED_ORDER,
                     load_id: str | None = None) -> LoadReport:
    """Append the first salaried version of every unseen id, with its skills.

    The batch's winners are computed once, kept (memory, then disk) for the
    load and counted, so that Spark picks the join with the store by their real
    size. The inserted counts are read back from what was
    written when first asked for, so they never re-evaluate the anti-join
    against the grown store and cost nothing when nobody asks.
    Replaying the same input inserts nothing."""
    carry = ["ingest_date"] if "ingest_date" in clean.columns else []
    winners = first_seen_posting(clean, order, carry).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        winners.count()
        rows = new_jobs_only(winners, store.jobs()).select(*OUTPUT, *carry)
        load_id = store.append(rows, load_id)
    finally:
        winners.unpersist()
    return LoadReport(store, load_id)


def _store_over(spark: SparkSession, root: str, name: str) -> PostingStore:
    """A fresh store in the work folder on top of a folder's stored tables."""
    return PostingStore(spark, scratch_path(spark, name),
                        base_jobs=tables.jobs(spark, root), base_skills=tables.job_skills(spark, root))


def load_postings(spark: SparkSession, root: str, store: PostingStore | None = None) -> DataFrame:
    """Load the folder's landed postings against its stored tables; returns
    the inserted postings with their skills, read back from the store. Without
    a ``store`` the load goes to a new one in the work folder, which leaves the
    data folder as it is; ``tables.posting_store`` gives the lasting one."""
    store = store or _store_over(spark, root, "load_postings")
    report = incremental_load(store, clean_landed_postings(tables.postings(spark, root)))
    return store.batch(report.load_id).select(*OUTPUT)


@reads_json
def clean_landed_objects(landed: DataFrame) -> DataFrame:
    """Clean landed rows that hold their posting as JSON text."""
    rows = landed.withColumn("e", whole_json(F.col("posting")))
    return clean_postings(rows.select("ingest_date", "page", "job_id", *rp.fields_for_cleaning(F.col("e"))), keep=["ingest_date", "page"])


def daily_refresh(spark: SparkSession, root: str, flt: JobFilter = STANDARD, store: PostingStore | None = None,
                  landing: str | None = None) -> DataFrame:
    """Bring the dashboard up to date from captured responses, in one run: land
    them, load postings not stored yet, and answer the daily trend from the store.

    Returns ``d, jobs, new_jobs``: postings that pass the filter per posting day,
    and how many of them this run inserted. Landed rows are appended to
    ``landing``, partitioned by landing day. A second run over the same responses
    inserts nothing. See :func:`load_postings` for ``store``."""
    store = store or _store_over(spark, root, "daily_refresh")
    landing = landing or scratch_path(spark, "refresh-landing")
    land_responses(tables.responses(spark, root), landing)
    report = incremental_load(store, clean_landed_objects(read_landed(spark, landing)))
    # An inserted id is in no other row, so the run's own trend counts the new ones.
    new = daily_trend(store.batch(report.load_id), flt).withColumnRenamed("jobs", "new_jobs")
    return daily_trend(store.jobs(), flt).join(new, "d", "left").na.fill(0, ["new_jobs"])


def update_postings(store: PostingStore, clean: DataFrame) -> DataFrame:
    """Bring stored postings and their skills up to their latest delivery and add
    unseen ones. Returns ``OUTPUT`` and ``change`` (see :func:`with_change`) for every
    delivered id, as the store then holds it; counting by ``change`` gives the
    inserted and updated postings. A second run finds all of them unchanged and
    writes nothing."""
    spark = store.spark
    path = scratch_path(spark, "latest-postings")
    with_change(latest_posting(clean), store.loaded()).write.parquet(path)
    latest = spark.read.parquet(path)
    store.upsert(latest.where((F.col("change") != "unchanged") | ~F.col("same_skills")))
    return store.loaded().select(*OUTPUT).join(latest.select("job_id", "change"), "job_id")


def _imported(spark: SparkSession, root: str, name: str) -> PostingStore:
    """A new store in the work folder that holds a folder's stored tables."""
    store = PostingStore(spark, scratch_path(spark, name))
    store.import_tables(tables.jobs(spark, root), tables.job_skills(spark, root))
    return store


def update_store(spark: SparkSession, root: str, store: PostingStore | None = None) -> DataFrame:
    """Update the folder's stored postings from all landed ones. Without a
    ``store`` this happens in a copy in the work folder."""
    store = store or _imported(spark, root, "update-store")
    return update_postings(store, clean_landed_postings(tables.postings(spark, root)))


def fill_missing_skills(spark: SparkSession, root: str, min_postings: int = 5, store: PostingStore | None = None) -> DataFrame:
    """Give stored postings without skills the known ones that their descriptions
    name; returns the added ``job_id, skill`` rows. A second run adds nothing. See
    :func:`update_store` for ``store``."""
    skills = store.job_skills() if store else tables.job_skills(spark, root)
    store = store or _imported(spark, root, "fill-skills")
    path = scratch_path(spark, "found-skills")
    found_skills(store.jobs(), skills, tables.postings(spark, root), min_postings).write.parquet(path)
    found = spark.read.parquet(path)
    lists = found.groupBy("job_id").agg(F.array_sort(F.collect_list("skill")).alias("found"))
    rows = store.loaded().join(lists, "job_id")
    # Of several rows of an id, the first gets the skills.
    columns = F.struct(*schemas.JOB_COLUMNS)
    place = F.row_number().over(Window.partitionBy("job_id").orderBy(columns))
    filled = rows.withColumn("skills", F.when(place == 1, F.concat("skills", "found")).otherwise(F.col("skills")))
    path = scratch_path(spark, "filled-postings")
    filled.select(*OUTPUT, "ingest_date").write.parquet(path)
    store.upsert(spark.read.parquet(path))
    return found


def rebuild(store: PostingStore, clean: DataFrame) -> str:
    """Replace the store's table with the winners of all landed rows."""
    winners = first_seen_posting(clean).select(*OUTPUT)
    return store.replace(winners)


def rebuild_jobs_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored postings from all landed rows, from scratch."""
    store = PostingStore(spark, scratch_path(spark, "rebuild"))
    load_id = rebuild(store, clean_landed_postings(tables.postings(spark, root)))
    return store.batch(load_id).select(*OUTPUT)


# Files of one folder are taken by page number (then path, for pages written
# with different zero padding), rows in array order.
FILE_ORDER = ["page", "path", "position"]


def backfill(store: PostingStore, objects: DataFrame) -> LoadReport | None:
    """Load every page file of the latest date folder; None when there is
    no folder. Broken files are skipped (see :func:`rejected_files`)."""
    latest = rp.latest_partition(objects)
    if latest.isEmpty():
        return None
    in_folder = objects.withColumn("folder", rp.folder_of(F.col("path"))).join(latest, "folder", "left_semi")
    clean = clean_postings(rp.postings_for_cleaning(in_folder), keep=FILE_ORDER)
    return incremental_load(store, clean, order=FILE_ORDER)


def load_report(spark: SparkSession, root: str, store: PostingStore | None = None) -> DataFrame:
    """Load all landed page files, oldest date folder first, and report per
    folder ``load_date, files, rejected_files, postings, skills``: its good and
    its broken page files, and the postings and skills that were written.

    The first version wins across folders as within one, so a single load in
    folder order inserts what a load per folder would, and each inserted posting
    keeps the folder it came from."""
    objects = tables.raw_pages(spark, root)
    store = store or _store_over(spark, root, "load_report")
    clean = clean_postings(rp.postings_for_cleaning(objects), keep=["ingest_date", *FILE_ORDER])
    report = incremental_load(store, clean, order=["ingest_date", *FILE_ORDER])
    good = is_array(F.col("v"))
    files = rp.parsed_pages(objects).groupBy(F.col("ingest_date").alias("load_date")).agg(
        F.count_if(good).alias("files"), F.count_if(~good).alias("rejected_files"))
    written = store.loaded().where(F.col("load_id") == report.load_id).groupBy(F.col("ingest_date").alias("load_date")).agg(
        F.count("*").alias("postings"), F.sum(F.size("skills")).cast("long").alias("skills"))
    return files.join(written, "load_date", "left").na.fill(0, ["postings", "skills"])


def stored_month_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the folder's stored postings by month and report the layout."""
    store = PostingStore(spark, scratch_path(spark, "month-layout"))
    store.append(tables.jobs(spark, root).withColumn("skills", F.array().cast("array<string>")))
    return store.month_layout()


def backfill_latest_folder(spark: SparkSession, root: str, store: PostingStore | None = None) -> DataFrame:
    """Load the latest date folder of page files; returns the inserted rows
    (see :func:`load_postings` for ``store``)."""
    store = store or _store_over(spark, root, "backfill")
    report = backfill(store, tables.raw_pages(spark, root))
    if report is None:
        return spark.createDataFrame([], schemas.LOADED)
    return store.batch(report.load_id).select(*OUTPUT)


# --- Reference SQL (DuckDB), used by the tests ------------------------------

_WINNERS_SQL = CLEAN_ROWS_SQL + """
, winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingest_date, page, title NULLS FIRST,
        company NULLS FIRST, location NULLS FIRST, salary_min, salary_max, date_posted NULLS FIRST, skills) AS rn
    FROM clean WHERE job_id IS NOT NULL) WHERE rn = 1)
"""

REBUILD_JOBS_FROM_LANDING_SQL = _WINNERS_SQL + """
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted, skills FROM winners
"""

LOAD_POSTINGS_SQL = _WINNERS_SQL + """
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted, skills FROM winners
WHERE job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)
"""

INSERTED_DAILY_COUNTS_SQL = f"SELECT date_posted AS d, count(*)::BIGINT AS jobs FROM ({LOAD_POSTINGS_SQL}) GROUP BY 1"

INSERTED_SKILL_COUNTS_SQL = (
    f"SELECT skill, count(*)::BIGINT AS postings FROM (SELECT unnest(skills) AS skill FROM ({LOAD_POSTINGS_SQL})) "
    "GROUP BY 1"
)

KEYWORD_ALERTS_SQL = _WINNERS_SQL + """
SELECT job_id, ingest_date, title, company, location, avg_salary, date_posted FROM winners
WHERE job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)
  AND avg_salary BETWEEN 0 AND 250000
  AND (title ILIKE '%data%' OR company ILIKE '%data%' OR location ILIKE '%data%')
"""

COMPANY_COUNTS_SQL = """
SELECT employer_name, count(DISTINCT job_id)::BIGINT AS postings, count(*)::BIGINT AS rows
FROM postings GROUP BY employer_name
"""

_RAW_CLEAN_SQL = f"""
WITH {PAGE_OBJECTS_SQL},
s AS (
  SELECT *, json_extract(e, '$.job_highlights.Qualifications') AS q,
         {_salary_sql(_raw_salary_text_sql('job_min_salary'))} AS lo,
         {_salary_sql(_raw_salary_text_sql('job_max_salary'))} AS hi
  FROM objs),
clean AS (
  SELECT modified_at, path, page, position,
         CASE WHEN json_type(e, '$.job_id') = 'VARCHAR' THEN json_extract_string(e, '$.job_id') END AS job_id,
         CASE WHEN json_type(e, '$.job_title') = 'VARCHAR' THEN json_extract_string(e, '$.job_title') END AS title,
         CASE WHEN json_type(e, '$.employer_name') = 'VARCHAR' THEN json_extract_string(e, '$.employer_name') END
           AS company,
         CASE WHEN json_type(e, '$.job_location') = 'VARCHAR' THEN json_extract_string(e, '$.job_location') END
           AS location,
         coalesce(lo, hi) AS salary_min, coalesce(hi, lo) AS salary_max,
         ((coalesce(lo, hi) + coalesce(hi, lo)) * 0.5)::DECIMAL(21,6) AS avg_salary,
         {_date_sql("CASE WHEN json_type(e, '$.job_posted_at_datetime_utc') = 'VARCHAR' THEN json_extract_string(e, '$.job_posted_at_datetime_utc') END")} AS date_posted,
         list_sort(list_distinct(list_filter(list_transform(CASE
             WHEN json_type(q) = 'ARRAY' THEN list_transform(
                 list_filter(json_extract(q, '$[*]'), lambda x: json_type(x) = 'VARCHAR'),
                 lambda x: json_extract_string(x, '$'))
             WHEN json_type(q) = 'VARCHAR' THEN string_split(json_extract_string(q, '$'), '-')
             ELSE []::VARCHAR[] END, lambda x: lower(trim(x, {_WS_SQL}))),
           lambda x: x IS NOT NULL AND x <> ''))) AS skills
  FROM s WHERE lo IS NOT NULL OR hi IS NOT NULL)
"""

STREAM_RAW_PAGES_SQL = _RAW_CLEAN_SQL + """
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted, skills FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modified_at, path, position) AS rn
  FROM clean WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL))
WHERE rn = 1
"""

BACKFILL_LATEST_FOLDER_SQL = _RAW_CLEAN_SQL + """
, latest AS (SELECT max(string_split(path, '/')[2]) AS folder FROM raw_pages WHERE len(string_split(path, '/')) >= 3)
SELECT job_id, title, company, location, salary_min, salary_max, avg_salary, date_posted, skills FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY page, path, position) AS rn
  FROM clean WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL)
    AND string_split(path, '/')[2] = (SELECT folder FROM latest))
WHERE rn = 1
"""
