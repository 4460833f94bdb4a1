"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's bit is set when it is set in over half of the hashes of the
text's word shingles, so similar texts differ in few bits. Fingerprints within
``max_bits`` bits are linked, and linked documents form groups.

The index never compares fingerprints pair by pair. Every fingerprint
enumerates the small Hamming ball around its whole 64 bits (half the distance)
and files itself under each value reached. Two
fingerprints meet under a common value exactly if they are within ``max_bits``
bits, and all that meet there are within that distance of one another; so a
chain through each value's fingerprints carries every link, and one large
family of near copies costs no more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.graph import connected_components
from hirelake.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
# Shingles hashed at once; a very long text needs no more memory than this.
CHUNK = 1 << 16


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    if len(words) <= size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(words[i:] for i in range(size))))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number. Words are split
    at ASCII white space and only A-Z are lower-cased, which is how ``bytes``
    treats both. A text without words has fingerprint zero."""
    shingles = _shingles(text.lower().split(), shingle_words)
    ones, n = np.zeros(BITS, np.int64), 0
    while len(h := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, CHUNK), repeat(SEED)), "<u8")):
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(h)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint column as a signed 64-bit number; null texts are empty."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t or b"", shingle_words) for t in texts.cast("binary").to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return of(text)


def _ball(radius: int) -> list[int]:
    """Bit masks that reach every value within ``radius`` bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints within
    ``max_bits`` bits (0, 2 or 4) of one another, directly or over others."""
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4: half of it is the radius each fingerprint enumerates")
    ball = F.explode(F.array(*(F.lit(m).cast("long") for m in _ball(max_bits // 2))))
    table = prints.select("fingerprint", ball.alias("mask")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    under = Window.partitionBy("value").orderBy("fingerprint")
    return table.select("fingerprint", F.lag("fingerprint").over(under).alias("dst")) \
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("dst"))) <= max_bits) \
        .select(F.col("fingerprint").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id among all documents reachable over links.

    Null and empty texts share fingerprint zero and link like any other.
    Repeated rows stay repeated. A row without an id takes its group's smallest
    id, or null if no member has one. Other columns are ignored. Only distinct
    fingerprints are searched, so exact copies cost one row each."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col), simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    nodes = distinct.select(F.col("fingerprint").alias("id"))
    groups = connected_components(nodes, fingerprint_links(distinct, max_bits)) \
        .withColumnRenamed("id", "fingerprint").join(distinct, "fingerprint")
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the
    smallest id stays. Repeated rows of one id count as one document. Rows
    without an id cannot be told apart and stay as they are."""
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()), shingle_words, max_bits, id_col, text_col)
    # Ids to leave out, and ids on several rows, of which one row stays.
    ids = found.groupBy(id_col).agg(
        F.bool_and(F.col("component_id") != F.col(id_col)).alias("copy"), F.count("*").alias("n")
    ).where(F.col("copy") | (F.col("n") > 1)).checkpoint()
    kept = docs.join(ids.select(id_col), id_col, "left_anti").select(docs.columns)
    repeated = ids.where(~F.col("copy")).select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns))
