"""Exact token statistics from one histogram of encoded document lengths.

Documents are encoded once and aggregated by length; suffix sums over the
histogram then answer, for every context limit, how many documents are longer,
how many tokens a cut at the limit keeps, and every length quantile.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.encoding import as_texts, encoder, read_vocabulary
from hirelake.session import ensure_checkpoint_dir

# Lengths per block of the two-level suffix sums.
BLOCK = 256


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``length, documents``: how many documents encode to each length. A null
    or empty text has length 0; repeated rows count each time."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("long")
    def encoded_length(texts: pa.Array) -> pa.Array:
        encode = encoder(ranks.value)
        return pa.array([len(encode(t)) for t in as_texts(texts)], pa.int64())

    return docs.select(encoded_length(F.col(text_col)).alias("length")) \
        .groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit:

    - ``limit``: the length; ``documents``: documents of exactly this length
    - ``longer_documents``, ``longer_tokens``: documents beyond the limit and their tokens
    - ``kept_tokens``: tokens left when every document is cut at the limit
    - ``total_tokens``: all tokens
    - ``quantile``: share of documents no longer than the limit

    Between two occurring lengths nothing changes but ``kept_tokens``, which
    grows by ``longer_documents`` per token (see ``at_limits``). Sums run in two
    levels, blocks of lengths and lengths within a block, so no task sorts the
    whole histogram. An empty histogram gives no rows."""
    ensure_checkpoint_dir(histogram.sparkSession)
    # Used for both levels; kept, so that the documents are encoded once.
    h = histogram.checkpoint().select("length", "documents", F.floor(F.col("length") / BLOCK).alias("block"),
                         (F.col("length") * F.col("documents")).alias("tokens"))
    after = Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = h.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"))
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("d_after")
    longer_tokens = F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("t_after")
    return h.join(blocks, "block").select(
        F.col("length").alias("limit"), "documents",
        longer.alias("longer_documents"), longer_tokens.alias("longer_tokens"),
        F.col("t_all").alias("total_tokens"), F.col("d_all").alias("d_all")
    ).select(
        "limit", "documents", "longer_documents", "longer_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("limit") * F.col("longer_documents")).alias("kept_tokens"),
        "total_tokens",
        ((F.col("d_all") - F.col("longer_documents")) / F.col("d_all")).alias("quantile"))


def at_limits(limits: DataFrame, wanted: list[int]) -> DataFrame:
    """``limit, longer_documents, kept_tokens`` for any context limits, also
    ones that no document has as its length. Below the shortest document every
    document is cut."""
    asked = limits.sparkSession.createDataFrame([(int(w),) for w in wanted], "wanted long")
    # Every limit between two occurring lengths shares the figures of the lower
    # one; the greatest such row wins per wanted limit.
    below = limits.join(F.broadcast(asked), F.col("limit") <= F.col("wanted")) \
        .groupBy("wanted").agg(F.max(F.struct("limit", "longer_documents", "kept_tokens")).alias("r"))
    total = limits.agg(F.sum("documents").alias("n"))
    return asked.join(below, "wanted", "left").join(F.broadcast(total)).select(
        F.col("wanted").alias("limit"),
        F.coalesce("r.longer_documents", "n", F.lit(0)).alias("longer_documents"),
        F.coalesce(F.col("r.kept_tokens") + (F.col("wanted") - F.col("r.limit")) * F.col("r.longer_documents"),
                   F.col("wanted") * F.col("n"), F.lit(0)).alias("kept_tokens"))
