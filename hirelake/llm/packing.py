"""Pack documents into training sequences of a fixed token capacity.

Karmarkar-Karp multiway differencing decides which documents share a window:
every document starts as its own partial partition (one full window, the rest
empty), and the two partitions with the largest imbalance are merged again and
again, the fullest windows of one onto the emptiest of the other. The windows
come out nearly equal; what still exceeds the capacity is cut off and fills the
windows that have room.

Each task packs the documents of its own input split in groups of bounded size,
so nothing is shuffled and a lost task repeats only its own part.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.llm.encoding import as_texts, encoder, read_vocabulary

CAPACITY = 2048
END_ID = 1
# A group is packed once it holds so many tokens or documents.
GROUP_TOKENS = 1 << 20
GROUP_DOCS = 4096

Piece = tuple[int, int, int]  # document's place in the group, start, length


@dataclass
class Partial:
    """Windows by falling size. A leaf holds one item in its first window."""
    sums: np.ndarray
    item: int = -1
    left: "Partial | None" = None
    right: "Partial | None" = None
    order: np.ndarray | None = None


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items over ``windows`` windows of nearly equal total size; returns
    the items' places by window."""
    heap: list[tuple[int, int, Partial]] = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, Partial(sums, item=i)))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = a.sums + b.sums[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        heapq.heappush(heap, (int(both[-1] - both[0]), made, Partial(both, left=a, right=b, order=order)))
        made += 1
    out: list[list[int]] = [[] for _ in range(windows)]
    open_nodes = [(heap[0][2], np.arange(windows))] if heap else []
    while open_nodes:
        node, window_of = open_nodes.pop()
        if node.order is None:
            out[window_of[0]].append(node.item)
            continue
        placed = np.empty(windows, np.int64)
        placed[node.order] = window_of
        open_nodes += [(node.left, placed), (node.right, placed[::-1])]
    return out


def level(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut what exceeds the capacity and fill the room of other windows with
    it, then with the emptiest windows' pieces, so that all but one are full."""
    total = lambda w: sum(p[2] for p in w)
    windows = sorted(windows, key=total, reverse=True)
    spare: list[Piece] = []
    for w in windows:
        over = total(w) - capacity
        while over > 0:
            doc, start, length = w.pop()
            cut = min(over, length)
            if length > cut:
                w.append((doc, start, length - cut))
            spare.append((doc, start + length - cut, cut))
            over -= cut
    last = len(windows) - 1
    for i, w in enumerate(windows):
        room = capacity - total(w)
        while room > 0 and (spare or last > i):
            if not spare:
                spare, windows[last] = windows[last], []
                last -= 1
                continue
            doc, start, length = spare.pop()
            take = min(room, length)
            w.append((doc, start, take))
            if length > take:
                spare.append((doc, start + take, length - take))
            room -= take
    return [w for w in windows if w]


def unpadded(window: list[Piece], capacity: int) -> list[list[Piece]]:
    """Split a partly filled window into sequences whose lengths are powers of
    two, which need no padding."""
    left, out = list(window), []
    total = sum(p[2] for p in window)
    if total == capacity:
        return [window]
    for bit in reversed(range(total.bit_length())):
        room, part = total & (1 << bit), []
        while room:
            doc, start, length = left.pop(0)
            take = min(room, length)
            part.append((doc, start, take))
            if length > take:
                left.insert(0, (doc, start + take, length - take))
            room -= take
        if part:
            out.append(part)
    return out


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of every document once.

    A document longer than the capacity first fills windows of its own; its
    rest is packed with the others. The number of windows rises until their
    joint capacity holds all tokens."""
    full = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    rest = [(d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity]
    total = sum(p[2] for p in rest)
    windows = max(1, total // capacity)
    while windows * capacity < total:
        windows += 1
    groups = [[rest[i] for i in w] for w in difference([p[2] for p in rest], windows)]
    return full + [s for w in level(groups, capacity) for s in unpadded(w, capacity)]


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and one end id. Returns one row per
    piece of a document: its id, ``start`` and ``length`` in the document's
    tokens, ``ids_crc32`` (CRC-32 of the piece's ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null text is empty and gives just the end id; repeated rows are
    packed each time; null ids are kept; other columns are ignored. No
    documents, no rows."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)] + [
        T.StructField(n, T.LongType())
        for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def sequences(group: list[tuple[object, np.ndarray]], first: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        packed = pack_lengths([len(ids) for _, ids in group], capacity)
        cols: list[list] = [[] for _ in range(7)]
        for number, sequence in enumerate(packed, first):
            offset = 0
            for doc, start, length in sequence:
                key, ids = group[doc]
                row = (key, start, length, zlib.crc32(ids[start:start + length]), len(ids), number, offset)
                for col, value in zip(cols, row):
                    col.append(value)
                offset += length
        arrays = [pa.array(cols[0], kind)] + [pa.array(c, pa.int64()) for c in cols[1:]]
        return pa.RecordBatch.from_arrays(arrays, names=schema.names), first + len(packed)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        number = TaskContext.get().partitionId() << 40
        group, tokens, kind = [], 0, pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), as_texts(batch.column(1))):
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4", copy=False)
                group.append((key, ids))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS or len(group) >= GROUP_DOCS:
                    out, number = sequences(group, number, kind)
                    yield out
                    group, tokens = [], 0
        if group:
            yield sequences(group, number, kind)[0]

    return docs.select(id_col, text_col).mapInArrow(run, schema)
