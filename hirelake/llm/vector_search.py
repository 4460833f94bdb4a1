"""Exact top-k vectors by integer inner product over a bit-sliced index.

Vectors are quantised to integers and stored by bit: for each component and
bit, one bitmap over the rows of a block. A query's scores for the whole block
are then a sum of shifted bitmaps, formed by carry-save addition, and the best
rows are found by walking the sum from its most significant slice downward.
Rows that tie at the boundary are resolved by id, and the scores of the chosen
rows are computed exactly.

Candidates and queries meet in blocks of bounded size: each pair of a candidate
block and a query block is one group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096


@dataclass
class BitSlicedIndex:
    """Bitmaps ``slices[component, bit, word]`` over rows of ``values``, which
    are stored less each component's least value."""
    values: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BitSlicedIndex:
        shifted = (values - values.min(axis=0)).T
        bits = max(1, int(shifted.max(initial=0)).bit_length())
        rows = shifted.shape[1]
        padded = np.zeros((shifted.shape[0], -(-rows // 64) * 64), np.int64)
        padded[:, :rows] = shifted
        planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")
                  for b in range(bits)]
        return cls(values, np.stack(planes, axis=1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of ``query . row``, least significant first, up to a constant
        shared by all rows. A negative weight adds the complement."""
        components, bits, words = self.slices.shape
        weight = np.abs(query)
        flipped = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        width = int(weight.max(initial=0)).bit_length()
        addends: list[list[np.ndarray]] = [[] for _ in range(width + bits)]
        for i in range(width):
            chosen = flipped[(weight >> i & 1).astype(bool)]
            for b in range(bits):
                addends[i + b].append(chosen[:, b])
        return add_slices(addends, words)

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Places of the ``k`` best allowed rows; of equal rows the first ones."""
        pad = np.zeros(self.slices.shape[2] * 64, np.uint8)
        pad[:len(allowed)] = allowed
        tied = np.packbits(pad, bitorder="little").view("<u8")
        best = np.zeros_like(tied)
        for s in self.scores(query)[::-1]:
            ahead = best | (tied & s)
            n = int(np.bitwise_count(ahead).sum())
            if n > k:
                tied = tied & s
            else:
                best, tied = ahead, tied & ~s
                if n == k:
                    return _places(best)
        sure = _places(best)
        return np.concatenate([sure, _places(tied)[:k - len(sure)]])


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_slices(addends: list[list[np.ndarray]], words: int) -> np.ndarray:
    """Sum bitmaps by place value: three slices of one place become a sum slice
    and a carry to the next, until one slice is left per place."""
    out, carried = [], []
    place = 0
    while place < len(addends) or carried:
        stack = [*carried, *(addends[place] if place < len(addends) else [])]
        rows = np.concatenate(stack) if stack else np.zeros((0, words), np.uint64)
        carried = []
        while len(rows) > 1:
            if len(rows) == 2:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
                continue
            third = len(rows) // 3
            a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            rows = np.concatenate([half ^ c, rows[3 * third:]])
        out.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        place += 1
    return np.stack(out) if out else np.zeros((0, words), np.uint64)


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null
    or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id>, score``: for every query its ``k`` candidates with
    the highest integer inner product, ties to the smaller id; fewer if there
    are fewer candidates. Rows with the query's own id are no candidates.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part, neither as query nor as candidate. Vectors
    only meet others of their length. A repeated query counts once; repeated
    candidates each. Other columns are ignored."""
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).alias("id"), quantised(F.col(vector_col), scale).alias("v")) \
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).withColumn("size", F.size("v"))

    # Rows are dealt to blocks by their place in the input, so repeated ids
    # cannot fill one block. A block's pairs are (candidate block, query block).
    place = F.monotonically_increasing_id()
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", (place % row_blocks).cast("int")).withColumn("queries", every(query_blocks))
    asked = asked.withColumn("queries", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")) \
        .withColumn("block", every(row_blocks))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            candidates = candidates.sort_values("id", kind="stable")
            ids = candidates["id"].to_numpy()
            index = BitSlicedIndex.build(np.stack(candidates["v"].to_numpy()))
            for query, v in zip(wanted["id"], wanted["v"]):
                rows = index.top(v, k, ids != query)
                found.append(pd.DataFrame({"query_id": query, "id": ids[rows], "score": index.values[rows] @ v}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    kind = vectors.schema[id_col].dataType.simpleString()
    keys = ["size", "block", "queries"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)) \
        .applyInPandas(search, f"query_id {kind}, id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
