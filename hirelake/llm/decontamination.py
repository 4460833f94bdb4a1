"""Benchmark passages in documents, also edited ones.

A document leaks an item if some stretch of it is within a fifth of the item's
words in edits (words inserted, deleted or replaced). Edit distance cannot be
hashed directly, so windows of the item's size are embedded by the CGK random
walk: the walk writes down the word it stands on and steps forward or stays, as
random bits for word and step decide. Walks over similar texts fall back into
step after an edit, so few edits mean few differing places. Locality-sensitive
hashing then compares a few sampled places, repeated until edited copies are
found with the target recall; every hit is confirmed by its exact edit distance.
Items too long for that recall have all their windows compared exactly.

Windows are embedded only where the document holds one of the parts into which
an item is divided, one more part than edits allowed: a copy within the bound
must keep one of them whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.encoding import as_texts

# Scripts written without spaces between words (Chinese, Japanese, Thai, Lao,
# Burmese, Khmer and their relatives); each of their characters counts as a word.
UNSPACED = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3021-\u3029"
    "\u3031-\u303c\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf"
    "\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W_{UNSPACED}]+|(?!\W)[{UNSPACED}]")
# Edits allowed per word of an item, and words an item needs to count as evidence.
EDIT_SHARE = 0.2
MIN_WORDS = 3
RECALL = 0.99
SAMPLED = 2
MOST_REPEATS = 128
# Words of benchmark text that are indexed and shipped at once.
BLOCK_WORDS = 1_000_000
OTHER = -1
LEAKS = "array<struct<item_id: long, edits: int, start: int, end: int>>"


def edits_allowed(words: int) -> int:
    return int(EDIT_SHARE * words + 1e-9)


def closest(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any stretch of ``text``, and
    where the first such stretch ends. Columns of the distance table are kept
    as bit vectors of rises and falls."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern.tolist()):
        where[word] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rise, fall, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text.tolist(), 1):
        equal = where.get(word, 0) if word != OTHER else 0
        diagonal = (((equal & rise) + rise) ^ rise) | equal | fall
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        best = min(best, (distance, end))
    return best


@dataclass
class Walks:
    """The random walks over windows of ``words`` words: step bits, sampled
    places and hash factors for each repeat."""
    words: int
    repeats: int
    rng: np.random.Generator = field(repr=False)

    def __post_init__(self) -> None:
        steps = 2 * self.words
        odd = lambda *shape: self.rng.integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
        self.step_bits = odd(steps, self.repeats, 1)
        self.factors = odd(steps, self.repeats, 1)
        self.salt = odd(self.repeats, 1)
        order = self.rng.permuted(np.tile(np.arange(steps), (self.repeats, 1)), axis=1)
        self.sampled = np.zeros((steps, self.repeats, 1), bool)
        self.sampled[order[:, :SAMPLED].T, np.arange(self.repeats)] = True

    def keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One hash per repeat and start; ``codes`` are the text's word codes,
        and a walk past the window's or the text's end reads zeros."""
        codes = np.append(codes, np.uint64(0))
        place = np.tile(starts, (self.repeats, 1))
        stop = np.minimum(starts + self.words, len(codes) - 1)
        key = np.tile(self.salt, (1, len(starts)))
        for bits, factor, sampled in zip(self.step_bits, self.factors, self.sampled):
            code = np.where(place < stop, codes[np.minimum(place, len(codes) - 1)], np.uint64(0))
            key = np.where(sampled, (key ^ code) * factor, key)
            place = place + (code * bits >> np.uint64(63)).astype(np.int64)
        return key


def edited_copy(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """``words`` with random words replaced, deleted or inserted."""
    out = words.tolist()
    for _ in range(edits):
        at, kind = int(rng.integers(len(out))), rng.integers(3)
        new = [] if kind == 1 else [OTHER]
        out[at:at + (kind != 2)] = new
    return np.array(out, np.int64)


class BenchmarkIndex:
    """Items' hashes by size class. Items of a class are at most a quarter longer
    than its windows. An item that hashing misses too often is a class of its
    own, without hashes."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 7):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in WORD.findall((text or "").lower())]
            if len(words) >= MIN_WORDS:
                self.items.append((item_id, np.array(words, np.int64)))
        rng = np.random.default_rng(seed)
        # The last code stands for every word that no item holds.
        self.codes = rng.integers(1, 1 << 63, len(self.vocabulary) + 1, np.uint64)
        self.parts: dict[int, dict[tuple[int, ...], set[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(set))
        self.classes = []
        by_length = sorted(range(len(self.items)), key=lambda i: len(self.items[i][1]))
        while by_length:
            words = len(self.items[by_length[0]][1])
            members = [i for i in by_length if len(self.items[i][1]) <= words * 1.25]
            by_length = by_length[len(members):]
            self._add_class(words, members, rng)
        self.parts = {size: dict(found) for size, found in self.parts.items()}

    def _add_class(self, words: int, members: list[int], rng: np.random.Generator) -> None:
        walks = self._walks_for(words, members, rng)
        if walks is None:
            for i in members:
                self._add_parts(i)
                self.classes.append((None, i))
            return
        table = defaultdict(list)
        for i in members:
            for key in walks.keys(self.codes[self.items[i][1]], np.array([0]))[:, 0].tolist():
                table[key].append(i)
            self._add_parts(i)
        self.classes.append((walks, dict(table)))

    def _add_parts(self, i: int) -> None:
        """File the item's parts under the class that is being added."""
        item = self.items[i][1]
        edits = edits_allowed(len(item))
        size = len(item) // (edits + 1)
        for n in range(edits + 1):
            part = tuple(item[n * size:(n + 1) * size].tolist())
            self.parts[size][part].add((len(self.classes), n * size, edits))

    def _walks_for(self, words: int, members: list[int], rng: np.random.Generator) -> Walks | None:
        """As many repeats as find edited copies of the class's items, each with
        all edits allowed, with the target recall; none if too many are needed."""
        repeats = 8
        chosen = rng.choice(members, 200)
        while repeats <= MOST_REPEATS:
            walks = Walks(words, repeats, rng)
            originals = [self.items[i][1] for i in chosen]
            copies = [edited_copy(item, edits_allowed(len(item)), rng) for item in originals]
            missed = 0
            for item, copy in zip(originals, copies):
                own, other = (walks.keys(self.codes[x], np.array([0])) for x in (item, copy))
                missed += not (own == other).any()
                if len(chosen) - missed < RECALL * len(chosen):
                    break
            else:
                return walks
            repeats *= 2
        return None

    @cached_property
    def part_hashes(self) -> dict[int, np.ndarray]:
        return {size: np.unique(self._rolled(np.array(list(parts), np.int64).T)) for size, parts in self.parts.items()}

    @staticmethod
    def _rolled(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.int64)
        for c in columns:
            total = total * 1_000_003 + c
        return total

    def _windows(self, ids: np.ndarray) -> dict[int, set[int]]:
        """Starts of the windows to embed, by size class."""
        starts: dict[int, set[int]] = defaultdict(set)
        known = ids != OTHER
        for size, hashes in self.part_hashes.items():
            if len(ids) < size:
                continue
            count = len(ids) - size + 1
            at = np.flatnonzero(np.logical_and.reduce([known[i:count + i] for i in range(size)]))
            if not len(at):
                continue
            rolled = self._rolled([ids[at + i] for i in range(size)])
            hit = hashes[np.searchsorted(hashes, rolled).clip(max=len(hashes) - 1)] == rolled
            for place in at[hit].tolist():
                for cls, offset, edits in self.parts[size].get(tuple(ids[place:place + size].tolist()), ()):
                    first = place - offset
                    starts[cls].update(range(max(0, first - edits), max(0, first + edits) + 1))
        return starts

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """Each leaked item once: its id, the edits and the character span of
        its closest copy."""
        words = WORD.findall(text.lower())
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(OTHER)), np.int64, len(words))
        best: dict[int, tuple[int, int, int]] = {}
        for cls, found in self._windows(ids).items():
            walks, table = self.classes[cls]
            starts = np.array(sorted(found))
            starts = starts[starts < len(ids)]
            if walks is None:
                near = {(table, start) for start in starts.tolist()}
            else:
                keys = walks.keys(self.codes[ids], starts)
                near = {(i, start) for row in keys.tolist() for key, start in zip(row, starts.tolist())
                        for i in table.get(key, ())}
            done: dict[int, int] = {}
            for i, start in sorted(near):
                item = self.items[i][1]
                edits = edits_allowed(len(item))
                if start < done.get(i, 0):
                    continue  # the stretch searched last covers this start
                low, high = max(0, start - edits), start + len(item) + 2 * edits
                distance, end = closest(item, ids[low:high])
                done[i] = start + edits
                if distance <= edits and (i not in best or distance < best[i][0]):
                    _, length = closest(item[::-1], ids[low:low + end][::-1])
                    best[i] = (distance, low + end - length, low + end)
        if not best:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        exact = len(spans) == len(words)  # lower-casing can split a rare letter in two
        return [(self.items[i][0], edits, spans[a][0] if exact else 0, spans[b - 1][1] if exact else len(text))
                for i, (edits, a, b) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes over blocks of the benchmark of bounded size, so a large
    benchmark takes several passes instead of a large broadcast."""
    blocks, block, words = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        block.append((row["item_id"], row["text"]))
        words += len(WORD.findall(row["text"]))
        if words >= BLOCK_WORDS:
            blocks.append(BenchmarkIndex(block))
            block, words = [], 0
    return blocks + ([BenchmarkIndex(block)] if block else [])


def leaked_items(text: Column, index: BenchmarkIndex, docs: DataFrame) -> Column:
    """The items of one index that a whole text leaks (see ``LEAKS``)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ["item_id", "edits", "start", "end"]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in names[1:])]))

    @F.arrow_udf(LEAKS)
    def found(texts: pa.Array) -> pa.Array:
        leaks = shared.value.leaks
        return pa.array([[dict(zip(names, leak)) for leak in leaks(t)] for t in as_texts(texts)], kind)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: every benchmark item that a
    document holds, with the edits and character span of its closest copy.

    Case, punctuation and white space do not count. In scripts without spaces
    each character is a word. Items of three or four words are found as exact
    copies only. One or two words are no evidence: such items, null and empty
    texts are never reported. Repeated rows are reported each time; other columns
    are ignored. An empty benchmark finds nothing."""
    empty = docs.sparkSession.createDataFrame([], "item_id long, edits int, start int, end int")
    result = docs.select("doc_id").limit(0).join(empty)
    for index in benchmark_blocks(benchmark):
        found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), index, docs)).alias("leak"))
        result = result.unionByName(found.select("doc_id", "leak.*"))
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark):
        docs = docs.where(F.size(leaked_items(F.col("text"), index, docs)) == 0)
    return docs
