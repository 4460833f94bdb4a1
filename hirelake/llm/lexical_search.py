"""The best documents for each query text, by exact term scores.

Documents are searched in blocks. Within a block each term has a list of its
documents sorted by impact, the score the term adds. A query reads its terms'
lists in step, from the top. What it has read gives every document a lower
bound; the next unread impacts of the terms not yet met there give the upper
bound. Reading goes on until every document that could still be among the best
has equal bounds, so members, ties and scores are final and exact. The best of
all blocks are then merged.

Scores are integers. A term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))``
with ``N`` documents that have a term and ``df`` that have this one. A document
in which it occurs ``tf`` times gets ``weight * (10^9 tf div (1000 tf + 8 m))``,
where ``m`` is 10 plus 90 times the document's length over the mean length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import scratch_path

# Terms of all queries that are searched for at once, and go to every task.
BLOCK_TERMS = 200_000
FIRST_READ = 64
# Texts whose counted terms one task holds as Python objects.
COUNTED_ROWS = 200

# Terms are runs of ASCII letters, digits and anything beyond ASCII. In UTF-8
# all bytes of other characters are above 127, so bytes can be mapped one by
# one: capitals to small letters, everything that parts terms to a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (batch.slice(i, COUNTED_ROWS) for batch in batches for i in range(0, len(batch), COUNTED_ROWS)):
        counts = [Counter(terms_of(t)) for t in part.column("text").cast("binary").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            part.column("id"),
            pa.array([c.total() for c in counts], pa.int64()),
            pa.array([list(c) for c in counts], pa.list_(pa.binary())),
            pa.array([list(c.values()) for c in counts], pa.list_(pa.int64())),
        ], ["id", "length", "terms", "counts"])


def term_counts(texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``id, length, terms, counts``: each row's number of terms, and its
    different terms with how often they occur. A null text has none."""
    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _counted, f"id {kind}, length long, terms array<binary>, counts array<long>")


def read_until_settled(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int,
                       least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` of ``size`` documents and their scores, from one list per
    term of (document, impact), highest impact first. Documents are numbered in
    the order in which ties are broken; scores under ``least`` don't count.

    All documents whose upper bound reaches the k-th best lower bound have equal
    bounds in the end, so their scores are exact."""
    score = np.zeros(size, np.int64)
    start, step = 0, FIRST_READ
    while True:
        for docs, impacts in lists:
            score[docs[start:start + step]] += impacts[start:start + step]
        start, step = start + step, 2 * step
        ahead = [int(impacts[start]) if start < len(impacts) else 0 for _, impacts in lists]
        kth = max(least, int(np.partition(score, size - k)[size - k]) if size > k else 0)
        if sum(ahead) >= kth:
            continue  # a document not met so far could still be among the best
        missing = np.full(size, sum(ahead))
        for (docs, _), next_impact in zip(lists, ahead):
            if next_impact:
                missing[docs[:start]] -= next_impact
        best = np.flatnonzero(score + missing >= kth)
        if not missing[best].any():
            best = best[np.lexsort((best, -score[best]))][:k]
            return best, score[best]


def _searching(wanted: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds each query's best documents among its own. ``wanted``
    has ``query, word, weight``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = wanted.column("word").combine_chunks().dictionary_encode()
        place = words.indices.to_numpy()
        weight = np.zeros(len(words.dictionary), np.int64)
        weight[place] = wanted.column("weight").to_numpy()
        asked: dict = {}
        for query, term in zip(wanted.column("query").to_pylist(), place.tolist()):
            asked.setdefault(query, []).append(term)
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in asked}
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            by_id = np.argsort(ids, kind="stable")
            order = np.empty(len(ids), np.int64)
            order[by_id] = np.arange(len(ids))
            term = pc.index_in(pc.list_flatten(batch.column("terms")), value_set=words.dictionary)
            known = pc.is_valid(term).to_numpy(zero_copy_only=False)
            term = term.drop_null().to_numpy()
            doc = pc.list_parent_indices(batch.column("terms")).to_numpy()[known]
            tf = pc.list_flatten(batch.column("counts")).to_numpy()[known]
            impact = weight[term] * (10**9 * tf // (1000 * tf + 8 * batch.column("m").to_numpy()[doc]))
            sort = np.lexsort((-impact, term))
            starts = np.searchsorted(term[sort], np.arange(len(weight) + 1))
            doc, impact = order[doc][sort], impact[sort]
            for query, terms in asked.items():
                lists = [(doc[a:b], impact[a:b]) for a, b in zip(starts[terms], starts[np.add(terms, 1)]) if a < b]
                old_ids, old = best[query]
                found, score = read_until_settled(lists, len(ids), k, old[-1] if len(old) == k else 1)
                new_ids, new = np.append(old_ids, ids[by_id[found]]), np.append(old, score)
                top = np.lexsort((new_ids, -new))[:k]
                best[query] = new_ids[top], new[top]
        rows = [(query, i, s) for query, (ids, scores) in best.items() for i, s in zip(ids.tolist(), scores.tolist())]
        columns = zip(*rows) if rows else ([], [], [])
        kinds = wanted.schema.field("query").type, pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query", "id", "score"])

    return search


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
                  query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``<query>, rank, <id>, score``: for every query the ``k`` documents with
    the highest scores above zero, equal scores by ascending id.

    Null and empty texts have no terms: such documents are never found and such
    queries find nothing. Document ids are integers; rows without an id take no
    part. A repeated document row is a document of its own; rows of one query id
    count as one query with the terms of all. Other columns are ignored.

    Texts are read whole and once: their term counts are written to the session's
    shared folder. Queries are searched for in blocks of about ``BLOCK_TERMS``
    terms, one after another, which is all that the driver holds of them."""
    spark = docs.sparkSession
    counted, asked, found = (scratch_path(spark, f"search-{name}") for name in ("documents", "queries", "found"))
    term_counts(docs.where(F.col(id_col).isNotNull()), id_col, text_col).write.parquet(counted)
    index = spark.read.parquet(counted)
    n, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    query_terms = term_counts(queries.where(F.col(query_col).isNotNull()), query_col, text_col) \
        .select(F.col("id").alias("query"), F.explode("terms").alias("word")).distinct()
    df = index.select(F.explode("terms").alias("word")).join(query_terms.select("word").distinct(), "word", "left_semi") \
        .groupBy("word").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1)))
    query_terms.join(df, "word").select("query", "word", weight.alias("weight")).where("weight > 0").write.parquet(asked)

    terms = spark.read.parquet(asked)
    blocks = -(-terms.count() // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1)))
    sized = index.where("length > 0").select("id", "terms", "counts", F.expr(f"10 + (90 * length * {n}L) div {max(total, 1)}L").alias("m"))
    schema = f"query {terms.schema['query'].dataType.simpleString()}, id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for i in range(blocks):
        sized.mapInArrow(_searching(terms.where(block == i).toArrow(), k), schema).write.mode("append").parquet(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
