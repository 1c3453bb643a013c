"""Quality scores by a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (lengths, character
classes, repetition, evenness of letters and words). Each class of labelled
documents is a normal distribution whose covariance is shrunk towards its
diagonal. A score follows from the difference of the two log densities, taken as
Mahalanobis distances with Cholesky factors that are computed once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise

FEATURES = ("words", "word_length", "word_length_spread", "letters", "capitals", "digits", "symbols", "punctuation",
            "distinct_words", "commonest_word", "distinct_pairs", "repeated_lines", "letter_entropy", "sentence_length")
#: Weight of the diagonal in each class covariance, and of one unit of variance for statistics that hardly vary.
SHRINKAGE, RIDGE = 0.1, 1e-3
_PUNCTUATION = frozenset(".,;:!?'\"()-\n ")


def _logit(part: float, whole: float) -> float:
    """Log odds of a share, kept finite for none and all."""
    return math.log((part + 0.5) / (whole - part + 0.5))


def statistics(text: str | None) -> tuple[float, ...]:
    """The transformed statistics of a text, in the order of FEATURES; an empty text has finite ones."""
    text = text or ""
    words, chars = text.split(), Counter(text)
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), float, n) if n else np.zeros(1)
    count = lambda test: sum(k for c, k in chars.items() if test(c))
    letters, capitals, digits = count(str.isalpha), count(str.isupper), count(str.isdigit)
    symbols = count(lambda c: not c.isalnum() and c not in _PUNCTUATION)
    marks = sum(chars[c] for c in ".,;:!?")
    lines = [x for x in text.split("\n") if x]
    often = Counter(words).most_common(1)[0][1] if n else 0
    shares = np.fromiter(chars.values(), float, len(chars)) / max(1, size)
    stops = sum(chars[c] for c in ".!?\n") + 1
    return (math.log1p(n), math.log1p(lengths.mean()), math.log1p(lengths.std()), _logit(letters, size),
            _logit(capitals, letters), _logit(digits, size), _logit(symbols, size), _logit(marks, size),
            _logit(len(set(words)), n), _logit(often, n), _logit(len(set(zip(words, words[1:]))), max(0, n - 1)),
            _logit(len(lines) - len(set(lines)), len(lines)), float(-(shares * np.log(shares)).sum()) if size else 0.0,
            math.log1p(n / stops))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors and log determinants; ``prior`` is the log odds of class 1."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        z = np.einsum("kij,knj->kni", self.factors, x[None] - self.means[:, None])
        density = -0.5 * ((z ** 2).sum(axis=2) + self.log_dets[:, None])
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -500, 500)))


def discriminant(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QuadraticDiscriminant:
    """The model from each class's row count, sums and sums of products.

    A class without rows takes the moments of all rows, so only the other class
    and the prior speak.
    """
    d = sums.shape[1]
    means, factors, log_dets = np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1)), np.zeros(2)
    for k in (0, 1) if n.sum() else ():
        m, s, p = (n[k], sums[k], products[k]) if n[k] else (n.sum(), sums.sum(axis=0), products.sum(axis=0))
        means[k] = s / m
        covariance = p / m - np.outer(means[k], means[k])
        weight = min(1.0, SHRINKAGE + d / (m + d))
        covariance = (1 - weight) * covariance + weight * np.diag(np.diag(covariance)) + RIDGE * np.eye(d)
        lower = np.linalg.cholesky(covariance)
        factors[k], log_dets[k] = np.linalg.inv(lower), 2 * np.log(np.diag(lower)).sum()
    return QuadraticDiscriminant(means, factors, log_dets, math.log((n[1] + 1) / (n[0] + 1)))


def with_statistics(docs: DataFrame, text_col: str = "text", name: str = "statistics") -> DataFrame:
    """``docs`` with an array of the text's statistics."""
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    return docs.withColumn(name, measure(F.col(text_col)))


def learn(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QuadraticDiscriminant:
    """Fit on every labelled row of ``measured`` (which has ``statistics``).

    Only sums leave the executors: one row per class and pair of statistics.
    """
    d = len(FEATURES)
    known = labels.select(id_col, F.col(label_col).cast("int").alias("y")).dropna().dropDuplicates([id_col])
    rows = measured.join(known, id_col).select("y", F.concat(F.array(F.lit(1.0)), "statistics").alias("x"))
    moments = (rows.select("y", F.posexplode("x").alias("i", "a"), "x").select("y", "i", "a", F.posexplode("x").alias("j", "b"))
               .where("i <= j").groupBy("y", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("s")).collect())
    total = np.zeros((2, d + 1, d + 1))
    for y, i, j, s in moments:
        total[y, i, j] = total[y, j, i] = s
    return discriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """(doc_id, score): how likely each document is of label 1, learned from ``labels``.

    NULL texts are empty texts. Repeated rows each get their score; labels without
    a document and NULL labels are ignored; without labels every score is a half.
    """
    measured = materialise(with_statistics(docs.select(id_col, text_col), text_col).drop(text_col), "statistics")
    model = learn(measured, labels, id_col, label_col)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.array(x.tolist(), float).reshape(len(x), len(FEATURES))))

    return measured.select(F.col(id_col).alias("doc_id"), score("statistics").alias("score"))
