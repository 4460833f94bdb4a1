"""Distinct postings, companies and locations of any date range, from daily
summaries.

Distinct counts of single days can't be added up, but sets can be united. Every
value gets a number, and a day's summary holds one bit per value that occurs on
it, as bitmaps of 32,768 numbers each. Any range of days is answered by uniting its
bitmaps and counting bits. Numbers follow the first day of their values, so a day
touches few bitmaps.

New postings get a summary of their own under their days; earlier ones stay as they
are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.sources.epochs import EpochTable

KINDS = {"postings": "job_id", "companies": "company", "locations": "location"}
NUMBERS = T.StructType().add("kind", "string").add("value", "string").add("number", "long")
SUMMARIES = T.StructType().add("day", "date").add("kind", "string").add("loaded", "long").add("bucket", "long").add("bits", "binary")


class DailySummaries:
    """Summaries under ``root``, one part per load (``epoch``), each written once."""

    def __init__(self, spark: SparkSession, root: str):
        self.numbers = EpochTable(spark, f"{root}/numbers")
        self.summaries = EpochTable(spark, f"{root}/summaries")

    def add(self, jobs: DataFrame, epoch: int) -> None:
        """Take in newly loaded postings. Rows without a date are left out, null
        values too. Repeating a load changes nothing."""
        pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in KINDS.items())))
        seen = jobs.where(F.col("date_posted").isNotNull()).select(F.col("date_posted").alias("day"), pairs.alias("p")) \
            .select("day", "p.*").where(F.col("value").isNotNull()).distinct()
        new = seen.groupBy("kind", "value").agg(F.min("day").alias("first")).join(self.numbers.rows(NUMBERS), ["kind", "value"], "left_anti")
        # Numbers need not follow without gaps; each load has its own.
        self.numbers.write(new.repartitionByRange("kind", "first", "value").sortWithinPartitions("kind", "first")
                           .select("kind", "value", F.monotonically_increasing_id().alias("number")), epoch)
        numbered = seen.join(self.numbers.rows(NUMBERS).withColumnRenamed("epoch", "loaded"), ["kind", "value"])
        self.summaries.write(numbered.groupBy("day", "kind", "loaded", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")), epoch)

    def _counted(self, rows: DataFrame, *keys: str) -> DataFrame:
        united = rows.groupBy(*keys, "kind", "loaded", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        n = F.bitmap_count("bits")
        return united.groupBy(*keys).agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, n)), F.lit(0)).alias(k) for k in KINDS))

    def between(self, start: dt.date, end: dt.date) -> DataFrame:
        """One row with the distinct counts of a date range."""
        return self._counted(self.summaries.rows(SUMMARIES).where(F.col("day").between(start, end)))

    def rolling(self, days_before: int = 30) -> DataFrame:
        """The distinct counts of each day together with the days before it:
        ``d`` and the counts, for every day from the first to the last."""
        days = self.summaries.rows(SUMMARIES)
        span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull())
        calendar = span.select(F.explode(F.sequence("a", "b")).alias("d"))
        window = F.explode(F.sequence("day", F.date_add("day", days_before))).alias("d")
        return calendar.join(self._counted(days.select(window, *SUMMARIES.names), "d"), "d", "left").na.fill(0)
