"""Dump of the stored tables that PostgreSQL loads in bulk, without a connection
from the job.

The dump's folder holds one set of text files per table and ``schema``, the
statements that create both tables. Load it with psql, ``jobs`` first, since
skills refer to their posting::

    cat schema/part-* | psql
    cat jobs/part-* | psql -c "COPY jobs FROM STDIN"
    cat job_skills/part-* | psql -c "COPY job_skills FROM STDIN"
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake import schemas
from hirelake.plans.export import one_row_per_id
from hirelake.session import scratch_path
from hirelake.sources import tables

TABLES = {"jobs": schemas.JOBS, "job_skills": schemas.JOB_SKILLS}
KEYS = {("jobs", "job_id"): " PRIMARY KEY", ("job_skills", "job_id"): " REFERENCES jobs (job_id)"}
NULL = r"\N"
# Characters that would end a field or a line, and how they are written.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def field_text(value: Column) -> Column:
    """A value as one field: null as ``\\N``, text with its backslashes, tabs and
    line ends escaped, numbers and dates in plain form."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, written in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(written))
    return F.coalesce(text, F.lit(NULL))


def field_value(field: Column) -> Column:
    """The text that :func:`field_text` wrote."""
    def plain(part: Column) -> Column:
        for char, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(char))
        return part

    # Escaped backslashes first: what lies between them holds only other escapes.
    parts = F.transform(F.split(field, r"\\\\"), plain)
    return F.when(field != NULL, F.array_join(parts, "\\"))


def lines(rows: DataFrame) -> DataFrame:
    """Each row as one line: its fields in column order, parted by tabs."""
    return rows.select(F.concat_ws("\t", *(field_text(F.col(c)) for c in rows.columns)).alias("line"))


def create_statements() -> list[str]:
    """SQL that creates both tables if absent, ``jobs`` first."""
    def kind(t: T.DataType) -> str:
        return f"NUMERIC({t.precision}, {t.scale})" if isinstance(t, T.DecimalType) else {"string": "TEXT", "date": "DATE"}[t.typeName()]

    column = lambda table, f: f"{f.name} {kind(f.dataType)}{KEYS.get((table, f.name), '')}"
    return [f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(column(table, f) for f in schema)});" for table, schema in TABLES.items()]


def write_dump(jobs: DataFrame, skills: DataFrame, path: str) -> None:
    """Write the dump to a new folder: one row per posting id, and the different
    skills of these postings."""
    spark = jobs.sparkSession
    comment = "-- Load jobs before job_skills: skills refer to their posting."
    spark.createDataFrame([(s,) for s in [comment, *create_statements()]], "line string").coalesce(1).write.text(f"{path}/schema")
    kept = one_row_per_id(jobs)
    lines(kept).write.text(f"{path}/jobs")
    pairs = skills.select("job_id", "skill").distinct().join(jobs.select("job_id").distinct(), "job_id", "left_semi")
    lines(pairs).write.text(f"{path}/job_skills")


def read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(f"{path}/{table}").select(F.col("value").alias("line"))


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The dumped rows of one table with their types, as a load gives them."""
    fields = F.split("line", "\t")
    return read_lines(spark, path, table).select(
        *(field_value(fields[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(TABLES[table])))


def database_dump(spark: SparkSession, root: str) -> DataFrame:
    """Dump the folder's stored tables; returns ``table_name, line`` as written."""
    path = scratch_path(spark, "dump")
    write_dump(tables.jobs(spark, root), tables.job_skills(spark, root), path)
    both = [read_lines(spark, path, t).select(F.lit(t).alias("table_name"), "line") for t in TABLES]
    return both[0].unionByName(both[1])
