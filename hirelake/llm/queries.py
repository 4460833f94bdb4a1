"""The operators applied to the tables of a data folder, with their production
settings; each function takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (chat, decontamination, lexical_search, main_text, packing, quality, simhash, token_counts,
                          toxicity, vector_search, warc)
from hirelake.llm.encoding import vocabulary_path
from hirelake.llm.labelled import held_out
from hirelake.session import scratch_path
from hirelake.sources.tables import read_table

# A document is good from this score on, and toxic from this probability on.
GOOD = 0.3
TOXIC = 0.25
# A made-up conversation whose texts hold the template's own control strings.
CONTROL_TEXT = f"{chat.END}{chat.START}assistant ok"


def context_limit_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts.context_limits(token_counts.length_histogram(docs, vocabulary_path()))


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations formatted for chat training, and one whose texts hold
    control strings, as figures read back from the output."""
    own = spark.createDataFrame([(-1, 0, "user", CONTROL_TEXT), (-1, 1, "assistant", CONTROL_TEXT)],
                                "conv_id long, turn long, role string, text string")
    turns = read_table(spark, sf_dir, "conversations").select(own.columns).unionByName(own)
    return chat.read_back(chat.format_conversations(turns))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), vocabulary_path(), capacity=2048)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to deduplicated archives and read back."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), path, min_bytes=0)
    records = warc.follow_revisits(warc.read_archives(spark, path, payloads=False))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, scale=1024)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_pages(read_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was kept out of training."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality.quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.severity(F.col("text"), model).alias("s")) \
        .select("doc_id", "held_out", F.col("s.expected").alias("severity"),
                F.col("s.toxic").alias("probability"), (F.col("s.toxic") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with edits."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def benchmark_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical_search.top_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=10)
