"""Reading the stored and landed tables of a data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.store import PostingStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def posting_store(spark: SparkSession, root: str) -> PostingStore:
    """The folder's own store (``<root>/store``) over its stored tables. Loads
    that write there are seen by every question about the folder."""
    return PostingStore(spark, f"{root.rstrip('/')}/store", base_jobs=read_table(spark, root, "jobs"),
                        base_skills=read_table(spark, root, "job_skills"))


def jobs(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings: the ``jobs`` table and what loads have added since."""
    store = posting_store(spark, root)
    return store.jobs() if store.table.version() else store.base_jobs


def job_skills(spark: SparkSession, root: str) -> DataFrame:
    store = posting_store(spark, root)
    return store.job_skills() if store.table.version() else store.base_skills


def postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postings")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def raw_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_pages")
