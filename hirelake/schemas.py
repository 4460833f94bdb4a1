"""Column lists and types of the stored tables and the landed rows."""

from __future__ import annotations

from pyspark.sql import types as T

SALARY = T.DecimalType(18, 4)
AVG_SALARY = T.DecimalType(21, 6)

JOB_COLUMNS = [
    "job_id", "title", "company", "location",
    "salary_min", "salary_max", "avg_salary", "date_posted",
]

JOBS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_min", SALARY),
    T.StructField("salary_max", SALARY),
    T.StructField("avg_salary", AVG_SALARY),
    T.StructField("date_posted", T.DateType()),
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("skill", T.StringType()),
])

# A stored posting together with its skills: the unit the load writes, so a
# posting and its skills always land in the same commit.
LOADED = T.StructType(JOBS.fields + [
    T.StructField("skills", T.ArrayType(T.StringType())),
])

# A loaded row as the store keeps it: the winning row's landing day (when
# known) and the load that wrote it are kept next to the posting. The posting
# month parts the files.
STORED = T.StructType(LOADED.fields + [
    T.StructField("ingest_date", T.DateType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("month", T.DateType()),
])

# Landed rows in the append-only layout: one posting per row, as JSON text.
LANDED = T.StructType([
    T.StructField("ingest_date", T.DateType()),
    T.StructField("query", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("posting", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("ingest_date", T.DateType()),
    T.StructField("query", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("employer_name", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("job_is_remote", T.BooleanType()),
    T.StructField("job_employment_type", T.StringType()),
    T.StructField("job_min_salary", T.StringType()),
    T.StructField("job_max_salary", T.StringType()),
    T.StructField("job_salary_period", T.StringType()),
    T.StructField("job_posted_at_datetime_utc", T.StringType()),
    T.StructField("job_highlights", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("job_apply_link", T.StringType()),
])
