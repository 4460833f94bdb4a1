"""Landing: captured responses and old page files into the append-only
landing layout, one posting per row, partitioned by ``ingest_date``.

Landed rows are ``ingest_date, query, page, position, job_id, posting``
(``posting`` is the posting object as JSON text, every member kept), plus
``source`` naming the file or capture they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake import schemas
from hirelake.operators.cleaning import QUARANTINE_COLUMNS, with_quarantine_reason
from hirelake.plans.landed import PAGE_OBJECTS_SQL
from hirelake.session import path_exists, scratch_path
from hirelake.sources import raw_pages as rp
from hirelake.sources import responses as rs
from hirelake.sources import tables

LANDED_COLUMNS = [f.name for f in schemas.LANDED.fields]


def land_raw(rows: DataFrame, landing: str) -> None:
    """Append landed rows, partitioned by ingest day. A run or file without
    postings contributes no rows, so nothing is written for it."""
    rows.write.mode("append").partitionBy("ingest_date").parquet(landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The landed rows. The schema is stated, since a run that kept nothing
    leaves a folder without data files."""
    schema = T.StructType(schemas.LANDED.fields + [T.StructField("source", T.StringType())])
    if not path_exists(spark, landing):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(landing)


def land_responses(responses: DataFrame, landing: str, max_pages: int = rs.MAX_PAGES) -> None:
    rows = rs.ingest_responses(responses, max_pages).withColumn("source", F.lit("responses"))
    land_raw(rows, landing)


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Land the folder's captured responses; returns the landed rows."""
    landing = scratch_path(spark, "landing")
    land_responses(tables.responses(spark, root), landing)
    return read_landed(spark, landing).select(*LANDED_COLUMNS)


def migrated_rows(objects: DataFrame) -> DataFrame:
    """Old-layout page files as landed rows (the search text is unknown)."""
    e = F.col("e")
    jid = F.try_variant_get(e, "$.job_id", "variant")
    return rp.posting_objects(objects).select(
        "ingest_date",
        F.lit(None).cast("string").alias("query"),
        "page",
        F.col("position").cast("int").alias("position"),
        F.when(F.schema_of_variant(jid) == "STRING", F.try_variant_get(jid, "$", "string")).alias("job_id"),
        F.to_json(e).alias("posting"),
        F.col("path").alias("source"),
    )


def migrate(spark: SparkSession, objects: DataFrame, landing: str) -> DataFrame:
    """Migrate page files not migrated before; returns the rows written.

    The source file is stored with each row, so a file counts as migrated
    exactly when its rows committed; a second run skips it."""
    done = read_landed(spark, landing).select(F.col("source").alias("path")).distinct()
    todo = objects.join(done, "path", "left_anti")
    rows = migrated_rows(todo)
    land_raw(rows, landing)
    return rows


def migrate_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "migrated")
    migrate(spark, tables.raw_pages(spark, root), landing)
    return read_landed(spark, landing).select(*LANDED_COLUMNS)


def divert_quarantine(postings: DataFrame, quarantine: str) -> DataFrame:
    """Append landed rows that fail a check, with the first failing check as
    ``reason``, to the ``quarantine`` table, and return the passing rows
    unchanged for the load."""
    flagged = with_quarantine_reason(postings)
    flagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
        .write.mode("append").parquet(quarantine)
    return flagged.where(F.col("reason").isNull()).drop("reason")


def quarantine_postings(spark: SparkSession, root: str) -> DataFrame:
    """Divert the folder's failing landed rows to a quarantine table and
    return the table's rows."""
    path = scratch_path(spark, "quarantine")
    divert_quarantine(tables.postings(spark, root), path)
    return spark.read.parquet(path)


def rejected_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page files rejected as broken, with the reason."""
    return rp.rejected_files(tables.raw_pages(spark, root))


# --- Reference SQL (DuckDB), used by the tests ------------------------------

INGEST_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS ingest_date, query, page, status, fetched_at, body
           FROM responses WHERE page BETWEEN 1 AND 10),
g AS (SELECT * FROM r WHERE status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body)
        THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data'), '') = 'ARRAY'
             AND json_array_length(body, '$.data') > 0 ELSE false END),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, query, page
                                                     ORDER BY fetched_at DESC, body DESC) AS rn FROM g) WHERE rn = 1),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingest_date, query ORDER BY page) AS k FROM best)
         WHERE page = k),
e AS (SELECT ingest_date, query, page, unnest(json_extract(body, '$.data[*]')) AS p,
             unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position FROM kept)
SELECT ingest_date, query, page, position::INT AS position,
       CASE WHEN coalesce(json_type(p, '$.job_id'), 'NULL') <> 'NULL' THEN json_extract_string(p, '$.job_id') END
         AS job_id,
       p::VARCHAR AS posting
FROM e
"""

MIGRATE_RAW_PAGES_SQL = f"""
WITH {PAGE_OBJECTS_SQL}
SELECT ingest_date, NULL::VARCHAR AS query, page, position::INT AS position,
       CASE WHEN json_type(e, '$.job_id') = 'VARCHAR' THEN json_extract_string(e, '$.job_id') END AS job_id,
       e::VARCHAR AS posting
FROM objs
"""
