"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id: one in five is."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents that are not
    held out, chosen by a hash of their ids. The chosen ids are few enough to
    broadcast, so the documents are filtered where they are read. Labels that
    are null take no part."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
