"""Search runs as the state of a stream: pages land as soon as their run reaches them.

A run (a search text on one UTC day) keeps its good pages from 1 up to the first
missing one. Its state holds the good pages seen so far, at most ``max_pages``. When
a page arrives that closes a gap, it and the pages waiting behind it are kept; when
a newer capture of a kept page arrives, that page is kept anew. Nothing else of the
run or its day is read or computed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from hirelake.functions.parse import reads_json
from hirelake.sources import responses as rs
from hirelake.sources.epochs import EpochTable

KEPT = T.StructType().add("ingest_date", "date").add("query", "string").add("page", "integer").add("body", "string")
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SearchRun(StatefulProcessor):
    """Keeps the pages of one run until the stream's watermark has passed its
    latest capture."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page int", "at long, body string")

    def _length(self) -> int:
        """Pages from 1 up without a gap."""
        n = 0
        while self.pages.containsKey((n + 1,)):
            n += 1
        return n

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before, renewed = self._length(), set()
        for r in rows:
            capture = (r.at, r.body)
            if not self.pages.containsKey((r.page,)) or capture > tuple(self.pages.getValue((r.page,))):
                self.pages.updateValue((r.page,), capture)
                renewed.add(r.page)
        latest = max(at for at, _ in self.pages.values()) // 1000
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(latest)
        for page in range(1, self._length() + 1):
            if page > before or page in renewed:
                yield Row(ingest_date=key[0], query=key[1], page=page, body=self.pages.getValue((page,))[1])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.pages.clear()
        return iter([])

    def close(self) -> None:
        pass


@contextmanager
def _state_store(spark: SparkSession):
    """A query takes over the session's state store when it starts; this kind of
    state needs RocksDB."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


@reads_json
def responses_stream(responses: DataFrame, landing: str, checkpoint: str, max_pages: int = rs.MAX_PAGES,
                     idle_days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Land the pages of captured responses as they arrive.

    Each micro-batch adds the pages that its runs now keep, once; a page that is kept
    again replaces its earlier version (see :func:`read_stream_landing`). A run is
    forgotten once the stream has captures ``idle_days`` newer than its own; captures
    that arrive even later are left out."""
    spark = responses.sparkSession
    kept = rs.good_captures(responses.withWatermark("fetched_at", f"{idle_days} days"), max_pages) \
        .withColumn("at", F.unix_micros("fetched_at")).groupBy("ingest_date", "query").transformWithState(SearchRun(), KEPT, "Update", "EventTime")
    pages = EpochTable(spark, landing)
    writer = kept.writeStream.option("checkpointLocation", checkpoint).outputMode("update") \
        .foreachBatch(lambda batch, epoch: pages.write(batch, epoch, by=("ingest_date",)))
    with _state_store(spark):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stream_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed posting rows of the stream: each page as it was kept last."""
    latest = EpochTable(spark, landing).rows(KEPT).groupBy("ingest_date", "query", "page").agg(F.max_by("body", "epoch").alias("body"))
    return rs.landed_postings(latest)
