"""The posting store: stored postings and their skills in one Parquet table.

Each loaded posting is one row of the ``jobs`` columns plus its ``skills``
array, so a posting and its skills are written by the same commit and can
never diverge. ``jobs`` and ``job_skills`` are views of it. A store may sit on
top of existing ``jobs``/``job_skills`` tables (``base_*``), which it reads
but never writes.

The table is a :class:`MonthlyTable`: files hold one posting month each, sorted
by ``date_posted``, so Parquet statistics let the dashboard's date filter skip
whole files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake import schemas
from hirelake.session import list_names, path_exists, write_marker

# Months whose files are smaller than this on average are merged.
SMALL_FILE = 8 << 20


class MonthlyTable:
    """A Parquet table in folders ``v=<version>/month=<month>/``.

    Appends go to the current version's folder. A rebuild or a compaction writes
    a new version: its own folder, and for every month that it takes over
    unchanged an empty file under ``_keeps`` that names the older folder. The
    file ``_complete`` comes last. Readers use the newest complete version, so
    they see the old files or the new ones, never both, and a job that stops
    midway changes nothing. Older folders stay in place; those that
    :meth:`folders` doesn't list are no longer needed.

    Only one job may write at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, order: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.order = order

    def version(self) -> str | None:
        """Folder of the newest complete version."""
        names = (n for n in reversed(list_names(self.spark, self.root)) if n.startswith("v="))
        return next((f"{self.root}/{n}" for n in names if path_exists(self.spark, f"{self.root}/{n}/_complete")), None)

    def folders(self) -> list[str]:
        """All folders that make up the current version."""
        own = self.version()
        if own is None:
            return []
        return [own, *(f"{self.root}/{n.replace('@', '/')}" for n in list_names(self.spark, f"{own}/_keeps"))]

    def read(self) -> DataFrame:
        """All rows. The schema is stated, since a load that inserted nothing
        leaves no files."""
        folders = self.folders()
        if not folders:
            # Known to be empty when planned; rows made from a Python list would start Python workers.
            return self.spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        return self._read(folders)

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders).select(*self.schema.names)

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        # Brings a month's rows together; Spark splits large months.
        (rows.select(*self.schema.names).hint("rebalance", "month").sortWithinPartitions("month", *self.order)
         .write.mode(mode).partitionBy("month").parquet(path))

    def _new_version(self) -> str:
        return f"{self.root}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def append(self, rows: DataFrame) -> None:
        path = self.version() or self._new_version()
        self._write(rows, path, "append")
        write_marker(self.spark, f"{path}/_complete")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        path = self._new_version()
        self._write(rows, path, "error")
        write_marker(self.spark, f"{path}/_complete")

    def files(self) -> DataFrame:
        """``month, folder, size`` of every data file, by listing them only."""
        listed = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        folders = self.folders()
        if not folders:
            return self.spark.createDataFrame([], "month string, folder string, size long")
        return listed.load(folders).select(
            F.regexp_extract("path", "/(month=[^/]*)/[^/]*$", 1).alias("month"),
            F.regexp_extract("path", "/(v=[^/]*/month=[^/]*)/[^/]*$", 1).alias("folder"), F.col("length").alias("size"))

    def compact(self, small_file: int = SMALL_FILE) -> dict[str, int]:
        """Merge the files of every month that has several small ones and return
        the number of ``files_before`` and ``files_after``.

        Months with one file or with files of ``small_file`` bytes and more on
        average are taken over as they are, so each row is rewritten only as
        often as its month grows by a multiple."""
        months = self.files().groupBy("month").agg(
            F.count("*").alias("files"), F.avg("size").alias("mean"), F.collect_set("folder").alias("folders")).collect()
        before = sum(m["files"] for m in months)
        merge = [m for m in months if m["files"] > 1 and m["mean"] < small_file]
        if not merge:
            return {"files_before": before, "files_after": before}
        old = [f"{self.root}/{f}" for m in merge for f in m["folders"]]

        def check(path: str) -> None:
            if self._read([path]).count() != self._read(old).count():
                raise RuntimeError("rows were appended during the compaction; the table stays as it was")

        self._switch(self._read(old), [f for m in months if m not in merge for f in m["folders"]], check)
        return {"files_before": before, "files_after": self.files().count()}

    def _switch(self, rows: DataFrame, kept: list[str], check: Callable[[str], None] = lambda path: None) -> None:
        """Write ``rows`` as a new version that takes over the ``kept`` month folders."""
        path = self._new_version()
        self._write(rows, path, "error")
        check(path)
        for folder in kept:
            write_marker(self.spark, f"{path}/_keeps/{folder.replace('/', '@')}")
        write_marker(self.spark, f"{path}/_complete")

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Put ``rows`` in the place of all rows with the same ``key``, and add those
        with a new one. Readers see all of it at once or, if the job stops midway,
        nothing. Only months that lose or gain rows are rewritten.

        ``rows`` is read several times; pass a written or persisted table that does
        not depend on this one."""
        stored, keys = self.read(), rows.select(key).distinct()
        folder = F.concat(F.lit("month="), F.coalesce(F.col("month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        lost = stored.join(keys, key, "left_semi").select(folder.alias("m"))
        touched = {r["m"] for r in lost.unionByName(rows.select(folder.alias("m"))).distinct().collect()}
        if not touched:
            return
        folders = self.files().select("month", "folder").distinct().collect()
        others = stored.where(folder.isin(*touched)).join(keys, key, "left_anti")
        self._switch(others.unionByName(rows.select(*self.schema.names)), [f["folder"] for f in folders if f["month"] not in touched])


class PostingStore:
    def __init__(self, spark: SparkSession, root: str,
                 base_jobs: DataFrame | None = None, base_skills: DataFrame | None = None):
        self.spark = spark
        self.table = MonthlyTable(spark, root, schemas.STORED, ["date_posted"])
        self.base_jobs = base_jobs
        self.base_skills = base_skills

    # --- reads -------------------------------------------------------------

    def loaded(self) -> DataFrame:
        """Rows loaded into this store: ``jobs`` columns, ``skills``, the
        winning row's ``ingest_date`` (when known), ``load_id`` and posting
        ``month``."""
        return self.table.read()

    def jobs(self) -> DataFrame:
        own = self.loaded().select(*schemas.JOB_COLUMNS)
        if self.base_jobs is None:
            return own
        return self.base_jobs.select(*schemas.JOB_COLUMNS).unionByName(own)

    def job_skills(self, missing_skill: str | None = None) -> DataFrame:
        """One row per stored (posting, skill). With ``missing_skill`` (such
        as ``"nan"``), a posting without skills gets one row with that text,
        as older loads wrote; by default it gets no row."""
        skills = F.col("skills")
        if missing_skill is not None:
            skills = F.when(F.size("skills") == 0, F.array(F.lit(missing_skill))).otherwise(skills)
        own = self.loaded().select("job_id", F.explode(skills).alias("skill"))
        if self.base_skills is None:
            return own
        return self.base_skills.select("job_id", "skill").unionByName(own)

    def month_layout(self) -> DataFrame:
        """``month, postings, files, bytes`` of the current version, read from
        the files as written; a null month holds postings without a date."""
        files = self.table.files().groupBy(F.regexp_extract("month", "=(.*)", 1).try_cast("date").alias("month")).agg(
            F.count("*").alias("files"), F.sum("size").alias("bytes"))
        ids = self.loaded().groupBy("month").agg(F.count_distinct("job_id").alias("postings"))
        return ids.join(files, ids["month"].eqNullSafe(files["month"])).select(ids["month"], "postings", "files", "bytes")

    # --- writes ------------------------------------------------------------

    def _stored(self, rows: DataFrame, load_id: str) -> DataFrame:
        day = F.col("ingest_date") if "ingest_date" in rows.columns else F.lit(None).cast("date")
        return rows.select(*schemas.JOB_COLUMNS, "skills", day.alias("ingest_date"), F.lit(load_id).alias("load_id"),
                           F.trunc("date_posted", "month").alias("month"))

    def append(self, rows: DataFrame, load_id: str | None = None) -> str:
        """Append postings with skills in one commit; returns the load id."""
        load_id = load_id or uuid.uuid4().hex
        self.table.append(self._stored(rows, load_id))
        return load_id

    def replace(self, rows: DataFrame) -> str:
        """Write ``rows`` as a new complete version; the switch happens when
        its write commits. Earlier versions are left in place."""
        load_id = uuid.uuid4().hex
        self.table.replace(self._stored(rows, load_id))
        return load_id

    def upsert(self, rows: DataFrame) -> str:
        """Replace the stored postings of the ids in ``rows``, skills included, and
        add unseen ones, in one step (see :meth:`MonthlyTable.upsert`)."""
        if self.base_jobs is not None:
            raise ValueError("a store over other tables cannot change their rows; take them in with import_tables first")
        load_id = uuid.uuid4().hex
        self.table.upsert(self._stored(rows, load_id), "job_id")
        return load_id

    def import_tables(self, jobs: DataFrame, skills: DataFrame) -> str:
        """Take in tables kept apart, every posting row as it is. The skills of an id lie
        with one of its rows, so that they are stored once; skills whose id has no
        posting stay out."""
        lists = skills.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.array_sort(F.collect_list("skill")).alias("skills"))
        columns = F.struct(*schemas.JOB_COLUMNS)
        rows = jobs.groupBy(*schemas.JOB_COLUMNS).agg(F.count("*").alias("copies"))
        first = rows.groupBy("job_id").agg(F.min(columns).alias("first")).join(lists, "job_id").select("first", "skills")
        one = rows.withColumn("first", columns).join(first, "first", "left") \
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        none = F.array().cast("array<string>")
        held = F.when(F.col("copy") == 1, F.coalesce("skills", none)).otherwise(none)
        return self.append(one.select(*schemas.JOB_COLUMNS, held.alias("skills")))

    def compact(self) -> dict[str, int]:
        """Merge small files, postings and skills alike (see :meth:`MonthlyTable.compact`)."""
        return self.table.compact()

    def batch(self, load_id: str) -> DataFrame:
        """The rows one load wrote, read back from storage."""
        return self.loaded().where(F.col("load_id") == load_id).select(*schemas.JOB_COLUMNS, "skills")
