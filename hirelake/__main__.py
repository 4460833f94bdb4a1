"""Command line: run one named question or job over a data folder.

    python -m hirelake <name> <data_folder> <output_folder>
    spark-submit --py-files hirelake.zip hirelake/__main__.py <name> <data_folder> <output_folder>
    python -m hirelake daily_trend <data_folder> <output_folder> --keyword nurse --from 2025-03-01 --to 2025-06-30
    python -m hirelake --list

Dashboard questions take the filter's keyword, dates and salary range. Loads
write to the data folder's own store, so later questions see what they added.
The result is written as Parquet to ``output_folder`` (which must not exist).
Other jobs that write tables (landing, rebuild, export) put them under the
session's ``spark.checkpoint.dir`` and write the rows they report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hirelake.operators.filters import STANDARD, JobFilter
from hirelake.plans import dashboard, dump, export, landed, landing, load, sql
from hirelake.sources import tables

JOBS = {
    # dashboard and quality
    "job_listing": dashboard.job_listing,
    "daily_trend": dashboard.daily_trend,
    "daily_trend_all": dashboard.daily_trend_all,
    "top_companies": dashboard.top_companies,
    "salary_histogram": dashboard.salary_histogram,
    "listing_kpis": dashboard.listing_kpis,
    "skill_categories": dashboard.skill_categories,
    "category_breakdown": dashboard.category_breakdown,
    "category_skill_counts": dashboard.category_skill_counts,
    "category_report": dashboard.category_report,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "sql_filtered_jobs": sql.sql_filtered_jobs,
    "dq_job_counts": dashboard.dq_job_counts,
    "dq_skill_rows": dashboard.dq_skill_rows,
    "dq_top_skills": dashboard.dq_top_skills,
    "key_violations": dashboard.key_violations,
    "orphan_skills": dashboard.orphan_skills,
    "salary_range_anomalies": dashboard.salary_range_anomalies,
    # landing, cleaning, loading
    "ingest_responses": landing.ingest_responses,
    "migrate_raw_pages": landing.migrate_raw_pages,
    "rejected_raw_pages": landing.rejected_raw_pages,
    "quarantine_postings": landing.quarantine_postings,
    "read_raw_pages": landed.read_raw_pages,
    "clean_postings": landed.clean_postings,
    "load_postings": load.load_postings,
    "rebuild_jobs_from_landing": load.rebuild_jobs_from_landing,
    "backfill_latest_folder": load.backfill_latest_folder,
    "load_report": load.load_report,
    "posting_history": landed.posting_history,
    "vacancies_by_day": landed.vacancies_by_day,
    "yearly_pay_by_title": landed.yearly_pay_by_title,
    "skill_bundles": landed.skill_bundles,
    "skill_pay_gap": landed.skill_pay_gap,
    "open_vacancies_by_day": landed.open_vacancies_by_day,
    "normalize_pay": landed.normalize_pay,
    "export_to_database": export.export_to_database,
    "database_dump": dump.database_dump,
    "daily_refresh": load.daily_refresh,
    "rolling_distinct_counts": dashboard.rolling_distinct_counts,
    "posting_forecast": dashboard.posting_forecast,
    # file and response health
    "list_raw_files": landed.list_raw_files,
    "landing_file_health": landed.landing_file_health,
    "profile_raw_fields": landed.profile_raw_fields,
    "response_status_summary": landed.response_status_summary,
    "refetch_plan": landed.refetch_plan,
    "ingest_day_summary": landed.ingest_day_summary,
    "unsalaried_share_by_day": landed.unsalaried_share_by_day,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", nargs="?", help="question or job to run")
    parser.add_argument("folder", nargs="?", help="data folder holding the tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="list the available names")
    parser.add_argument("--keyword", default=STANDARD.keyword, help="text in title, company or location; empty for all")
    parser.add_argument("--from", dest="start", type=dt.date.fromisoformat, default=STANDARD.start_d, help="first posting day")
    parser.add_argument("--to", dest="end", type=dt.date.fromisoformat, default=STANDARD.end_d, help="last posting day")
    parser.add_argument("--min-salary", type=float, default=STANDARD.smin)
    parser.add_argument("--max-salary", type=float, default=STANDARD.smax)
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.name not in JOBS or not args.folder or not args.output:
        parser.error("give a known name, a data folder and an output folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirelake-{args.name}").getOrCreate()
    job, options = JOBS[args.name], {}
    takes = inspect.signature(job).parameters
    if "flt" in takes:
        options["flt"] = JobFilter(args.keyword, args.start, args.end, args.min_salary, args.max_salary)
    if "store" in takes:
        options["store"] = tables.posting_store(spark, args.folder)
    job(spark, args.folder, **options).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
