"""Dashboard results over stored postings: listing, trend, top companies,
salary histogram and headline figures.

Each function takes the ``jobs`` DataFrame and a :class:`JobFilter` and
returns a lazy DataFrame; the filter's range terms reach the Parquet scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.filters import JobFilter

def listing_order() -> list:
    return [F.col("date_posted").desc(), F.col("job_id").desc()]


def job_listing(jobs: DataFrame, flt: JobFilter, n: int | None = 1000) -> DataFrame:
    """The newest ``n`` passing postings, by date then id, both descending.

    With a limit Spark plans a ``TakeOrderedAndProject``: each task keeps its
    own top ``n`` and only those reach the final merge, so no global sort."""
    rows = flt.apply(jobs).select(*schemas.JOB_COLUMNS).orderBy(*listing_order())
    return rows.limit(n) if n is not None else rows


def daily_trend(jobs: DataFrame, flt: JobFilter) -> DataFrame:
    """Distinct passing postings per posting day, ascending; empty days absent."""
    return (
        flt.apply(jobs)
        .groupBy(F.col("date_posted").alias("d"))
        .agg(F.count_distinct("job_id").alias("jobs"))
        .orderBy("d")
    )


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows of ``order`` and number them 1..k.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_companies(jobs: DataFrame, flt: JobFilter, topn: int = 15) -> DataFrame:
    """Companies with the most distinct passing postings; null is a group.

    Ties go to the company name, ascending in binary order, nulls last."""
    counts = (
        flt.apply(jobs)
        .groupBy("company")
        .agg(F.count_distinct("job_id").alias("c"))
    )
    order = [F.col("c").desc(), F.col("company").asc_nulls_last()]
    return ranked(counts, order, topn).select("company", "c", "rank")


HISTOGRAM_BINS = 20


def salary_range_label(lo, hi):
    """``lo–hi`` with both truncated toward zero, joined by an en dash."""
    return F.concat_ws("–", lo.cast("long").cast("string"), hi.cast("long").cast("string"))


def salary_histogram(jobs: DataFrame, flt: JobFilter, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Average salaries of passing rows in ``bins`` equal-width bins over
    ``[smin, smax]``. ``avg_salary == smax`` lands in bin ``bins + 1``; empty
    bins are absent; ``smax <= smin`` gives no rows. The bin number is exact
    decimal arithmetic, so values on a bin edge never drift."""
    rows = flt.apply(jobs)
    if flt.smin is None or flt.smax is None or flt.smax <= flt.smin:
        rows = rows.where(F.lit(False))
        lo, hi = Decimal(0), Decimal(1)
    else:
        lo, hi = Decimal(str(flt.smin)), Decimal(str(flt.smax))
    # Integral division of exact decimals: no rounding before the floor.
    bin_no = F.expr(f"(avg_salary - {lo}BD) * {bins} div ({hi - lo}BD)") + 1
    return (
        rows.groupBy(bin_no.alias("bin"))
        .agg(
            F.min("avg_salary").alias("bin_min"),
            F.max("avg_salary").alias("bin_max"),
            F.count(F.lit(1)).alias("c"),
        )
        .withColumn("range", salary_range_label(F.col("bin_min"), F.col("bin_max")))
        .orderBy("bin")
    )


def listing_kpis(listing: DataFrame) -> DataFrame:
    """Rows shown, distinct non-null companies and locations of a listing."""
    return listing.agg(
        F.count(F.lit(1)).alias("jobs_shown"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("location").alias("unique_locations"),
    )
