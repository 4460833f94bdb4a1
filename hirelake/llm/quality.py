"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics. Each class has
its own mean and covariance, shrunk toward the covariance shared by both and
toward its diagonal, which keeps it invertible with few labels. A score is the
difference of the two Gaussian log densities, whose Mahalanobis distances use
Cholesky factors computed once per fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.encoding import as_texts
from hirelake.llm.labelled import training_sample

STATISTICS = ["words", "word_length", "capitals", "digits", "symbols", "stops", "lines",
              "repeated_words", "distinct_words", "distinct_pairs", "bare_symbols"]
# Symbols that stand alone as words in lists, tables and rules.
BARE = ("|", "*", "#", "-", "=")
LETTERS = bytes(range(ord("a"), ord("z") + 1))
_BYTES = np.zeros((5, 256))
for _row, _set in enumerate((LETTERS.upper(), b"0123456789", b"!#$%&*+/<=>@[\\]^_`{|}~", b".,;:?", b"\n")):
    _BYTES[_row, list(_set)] = 1


# Counts added at a share that ordinary prose has, so that a text of a few words
# is judged like ordinary prose and not by chance.
PRIOR_COUNT = 20


def _logit(part: float, whole: float, usual: float) -> float:
    """Log odds of a share of the text, drawn toward its usual value."""
    return float(np.log((part + PRIOR_COUNT * usual) / (whole - part + PRIOR_COUNT * (1 - usual))))


def statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, defined for empty ones too."""
    data = text.encode("utf-8", "replace")
    capitals, digits, symbols, stops, lines = _BYTES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = text.split()
    n, size = len(words), len(data)
    return [
        np.log1p(n), np.log((size + PRIOR_COUNT * 6) / (n + PRIOR_COUNT)),
        _logit(capitals, size, 0.03), _logit(digits, size, 0.01), _logit(symbols, size, 0.005),
        _logit(stops, size, 0.02), _logit(lines, n, 0.02),
        _logit(sum(map(eq, words, words[1:])), n, 0.01),
        _logit(len(set(words)), n, 0.8), _logit(len(set(zip(words, words[1:]))), n, 0.95),
        _logit(sum(map(words.count, BARE)), n, 0.01),
    ]


@dataclass(frozen=True)
class Moments:
    """Row count, sum and sum of outer products of one class."""
    n: int
    total: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Gaussian class models; class 1 is good quality."""
    log_prior: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def fit(cls, classes: list[Moments], to_shared: float = 0.2, to_diagonal: float = 0.05) -> QuadraticDiscriminant:
        """``to_shared`` moves each class covariance toward the one pooled over
        both classes, ``to_diagonal`` then toward its own diagonal. A class
        without rows takes the shared figures and an even prior."""
        seen = [m for m in classes if m.n]
        size = len(STATISTICS)
        total = sum(m.n for m in seen)
        scatter = lambda m: m.squares - np.outer(m.total, m.total) / m.n
        shared = sum(map(scatter, seen)) / total if seen else np.eye(size)
        centre = sum(m.total for m in seen) / total if seen else np.zeros(size)
        means, covariances = [], []
        for m in classes:
            own = scatter(m) / m.n if m.n else shared
            mixed = (1 - to_shared) * own + to_shared * shared
            variances = np.diag(np.diag(mixed) + 1e-3)
            means.append(m.total / m.n if m.n else centre)
            covariances.append((1 - to_diagonal) * mixed + to_diagonal * variances + 1e-6 * np.eye(size))
        counts = np.array([m.n + 1 for m in classes], float)
        return cls(np.log(counts / counts.sum()), np.array(means), np.array(covariances))

    @cached_property
    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverse Cholesky factors and half log determinants of both classes."""
        roots = np.linalg.cholesky(self.covariances)
        return np.linalg.inv(roots), np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        inverse, half_log_det = self.factors
        z = np.einsum("cij,cnj->cni", inverse, x[None] - self.means[:, None])
        log_density = self.log_prior[:, None] - half_log_det[:, None] - 0.5 * (z * z).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QuadraticDiscriminant:
    """Fit on at most ``max_rows`` labelled documents (``labels`` has ``doc_id,
    quality``). Their class moments are summed by Spark; two rows of sums reach
    the driver. Labels other than 0 and 1 are ignored."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in as_texts(texts)], pa.list_(pa.float64()))

    x = [F.col("x")[i] for i in range(len(STATISTICS))]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = training_sample(docs, labels, "quality", max_rows).select("label", measured("text").alias("x")) \
        .groupBy("label").agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("total"),
                              F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("squares"))
    found = {r["label"]: r for r in sums.collect()}
    classes = []
    for label in (0, 1):
        squares, row = np.zeros((len(x), len(x))), found.get(label)
        if row:
            for (i, j), value in zip(pairs, row["squares"]):
                squares[i, j] = squares[j, i] = value
        classes.append(Moments(row["n"] if row else 0, np.array(row["total"] if row else [0.0] * len(x)), squares))
    return QuadraticDiscriminant.fit(classes)


def quality_score(text: Column, model: QuadraticDiscriminant) -> Column:
    """Probability that a text is good, from the whole text. Null texts are
    scored as empty ones."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in as_texts(texts)]).reshape(-1, len(STATISTICS))
        return pa.array(model.score(rows))

    return scored(text)
