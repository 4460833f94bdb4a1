"""Toxicity severity by cumulative-link ordinal regression.

The model orders severity grades along one line: shared weights of sparse text
features give a document's place, and rising thresholds divide the line into
grades. The score is the expected grade. Features are a text's words and their
beginnings, so inflected forms of an insult share weight.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.encoding import as_texts
from hirelake.llm.labelled import training_sample

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 8)
# Words kept per worker with the features they have.
REMEMBERED = 300_000


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and its beginnings."""
    return [zlib.crc32(f"{word}$".encode("utf-8", "replace")),
            *(zlib.crc32(word[:n].encode("utf-8", "replace")) for n in BEGINNINGS if n <= len(word))]


def count_features(text: str, features: Callable[[str], list[int]] = word_features) -> tuple[Counter[int], int]:
    """How often each feature occurs in a whole text, and its number of words."""
    counts: Counter[int] = Counter()
    words = Counter(WORD.findall(text.lower()))
    for word, n in words.items():
        for f in features(word):
            counts[f] += n
    return counts, words.total()


def weight_of(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Feature value: the log of its rate, damped for texts of few words."""
    return np.log1p(200 * count / (words + 50))


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature hash, and thresholds in rising order."""
    weights: dict[int, float]
    thresholds: np.ndarray

    def exceeds(self, place: np.ndarray) -> np.ndarray:
        """Probability of exceeding each threshold."""
        return _logistic(np.asarray(place)[:, None] - self.thresholds)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-3, steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely model with a squared penalty
    on weights, by accelerated gradient steps. Grades run from 0."""
    n, size = x.shape
    levels = np.arange(grade.max(initial=0))
    above = np.array([(grade > k).sum() for k in levels])
    theta = ahead_theta = np.log((n - above + 1) / (above + 1))
    w = ahead = np.zeros(size)
    step, momentum = 1 / (np.linalg.norm(x, 2) ** 2 / (2 * n) + penalty), 1.0
    for _ in range(steps):
        place = x @ ahead
        # P(grade <= k) at the upper and lower end of each row's own grade.
        ends = np.concatenate([[-np.inf], ahead_theta, [np.inf]])
        upper, lower = (np.where(np.isinf(e), e > 0, _logistic(e - place)) for e in (ends[grade + 1], ends[grade]))
        likely = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        to_w = x.T @ (slope_up - slope_low) / n + penalty * ahead
        to_theta = np.array([slope_low[grade == k + 1].sum() - slope_up[grade == k].sum() for k in levels]) / n
        new_w, new_theta = ahead - step * to_w, np.sort(ahead_theta - to_theta)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        push = (momentum - 1) / faster
        ahead, ahead_theta = new_w + push * (new_w - w), np.sort(new_theta + push * (new_theta - theta))
        w, theta, momentum = new_w, new_theta, faster
    return w, theta


def _arrays(texts: pa.Array, features: Callable[[str], list[int]]) -> pa.StructArray:
    rows = [count_features(t, features) for t in as_texts(texts)]
    return pa.StructArray.from_arrays([
        pa.array([list(c) for c, _ in rows], pa.list_(pa.int64())),
        pa.array([list(c.values()) for c, _ in rows], pa.list_(pa.int32())),
        pa.array([n for _, n in rows], pa.int32())], ["ids", "counts", "words"])


COUNTED = "struct<ids: array<long>, counts: array<int>, words: int>"


def telling_features(sample: DataFrame, toxic: int, other: int, size: int) -> dict[int, float]:
    """The ``size`` features whose share of documents differs most between
    toxic and other ones, with the difference in standard errors. Features of
    fewer than three documents are left out."""
    @F.arrow_udf(COUNTED)
    def every(texts: pa.Array) -> pa.Array:
        return _arrays(texts, word_features)

    seen, bad = F.count("*"), F.sum((F.col("label") == 1).cast("int"))
    share = F.col("seen") / (toxic + other)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / other) + 1e-12)
    best = sample.select("label", F.explode(every("text")["ids"]).alias("id")) \
        .groupBy("id").agg(seen.alias("seen"), bad.alias("bad")).where(F.col("seen") >= 3) \
        .select("id", ((F.col("bad") / toxic - (F.col("seen") - F.col("bad")) / other) / error).alias("z")) \
        .orderBy(F.desc(F.abs("z")), "id").limit(size)
    return {r["id"]: r["z"] for r in best.collect()}


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, features: int = 1_000) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled documents (``labels`` has ``doc_id,
    toxic``), with weights for the ``features`` most telling features of that sample.
    Every document is then scored by its whole text. Repeated rows of a document
    count each time.

    The labels only say whether a document is toxic. Its grade follows from how
    densely it uses the features that set toxic documents apart: 1 up to the
    median toxic document, 2 above. Spark picks the most telling features; the
    driver receives only the sample's counts of those. Without labels of both
    kinds every document has severity 0."""
    sample = training_sample(docs, labels, "toxic", max_rows)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_docs = sizes.get(1, 0)
    if not 0 < toxic_docs < sum(sizes.values()):
        return OrdinalModel({}, np.array([np.inf]))
    telling = telling_features(sample, toxic_docs, sum(sizes.values()) - toxic_docs, features)

    @F.arrow_udf(COUNTED)
    def chosen_only(texts: pa.Array) -> pa.Array:
        return _arrays(texts, lambda word: [f for f in word_features(word) if f in telling])

    rows = sample.select("label", chosen_only("text").alias("f")).select("label", "f.*").toArrow().combine_chunks()
    toxic = rows["label"].to_numpy() == 1
    chosen = np.array(sorted(telling), np.int64)
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(rows["ids"]).to_numpy())
    ids, n = (pc.list_flatten(rows[c]).to_numpy() for c in ("ids", "counts"))
    counts = np.zeros((len(toxic), len(chosen)))
    counts[row, np.searchsorted(chosen, ids)] = n
    x = weight_of(counts, rows["words"].to_numpy()[:, None])
    density = x[:, [telling[f] > 0 for f in chosen.tolist()]].sum(axis=1)
    grade = np.where(toxic, 1 + (density > np.median(density[toxic])), 0)
    weights, thresholds = fit_ordinal(x, grade)
    return OrdinalModel(dict(zip(chosen.tolist(), weights.tolist())), thresholds)


def severity(text: Column, model: OrdinalModel) -> Column:
    """``expected`` grade and ``toxic`` (the probability of any grade above 0)
    of a whole text. Null and empty texts have no features."""
    weights, known = model.weights, {}

    def weighted(word: str) -> list[int]:
        found = known.get(word)
        if found is None:
            if len(known) >= REMEMBERED:
                known.clear()
            found = known[word] = [f for f in word_features(word) if f in weights]
        return found

    def place(text: str) -> float:
        counts, words = count_features(text, weighted)
        return sum(weights[f] * float(weight_of(n, words)) for f, n in counts.items())

    @F.arrow_udf("struct<expected: double, toxic: double>")
    def graded(texts: pa.Array) -> pa.Array:
        beyond = model.exceeds(np.array([place(t) for t in as_texts(texts)]))
        return pa.StructArray.from_arrays([pa.array(beyond.sum(axis=1)), pa.array(beyond[:, 0])], ["expected", "toxic"])

    return graded(text)
