"""Quality scores by a regularised quadratic discriminant.

A text becomes a dozen statistics of its characters, words and lines, transformed
to be roughly normal. Each class is a normal distribution with its own covariance,
shrunk toward the covariance common to both classes and toward its diagonal. The
score of a text follows from the difference of its two log-densities, where
Mahalanobis distances come from Cholesky factors computed once.

Learning needs only counts, sums and sums of products per class, which Spark adds up
over all labelled rows; a model has a fixed size whatever the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import words_of
from rosterflow.session import store

#: Texts scoring below are predicted to be of low quality.
LEAST_SCORE = 0.3
#: Shares of the common covariance and of the diagonal in a class covariance.
TO_COMMON, TO_DIAGONAL = 0.1, 0.05
#: Folds of which one is held out of learning.
FOLDS = 5

STATISTICS = ("upper", "digits", "marks", "symbols", "beyond_ascii", "word_length", "word_spread",
              "distinct_words", "commonest_word", "repeated_lines", "line_length", "length")

_KINDS = np.zeros((5, 256))
_KINDS[0, 65:91] = 1  # A-Z
_KINDS[1, 48:58] = 1  # 0-9
_KINDS[2, [ord(c) for c in "!?.,;:'\"()-"]] = 1
_KINDS[3, [ord(c) for c in "#*$%&|<>@^~=+_{}[]/\\`"]] = 1
_KINDS[4, 128:] = 1


def statistics_of(text: str | None) -> np.ndarray:
    """The transformed statistics; zeros for a text without words."""
    words = words_of(text, lower=False)
    if not words:
        return np.zeros(len(STATISTICS))
    raw = text.encode("utf-8", "surrogatepass")
    kinds = _KINDS @ np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / len(raw)
    lengths = np.fromiter(map(len, words), dtype=float, count=len(words))
    counts = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in text.split("\n") if line.strip()]
    shares = [*kinds, len(counts) / len(words) ** 0.8, max(counts.values()) / len(words), 1 - len(set(lines)) / max(1, len(lines))]
    upper, digits, marks, symbols, beyond, distinct, commonest, repeated = np.sqrt(shares)
    return np.array([upper, digits, marks, symbols, beyond, np.log(lengths.mean()), np.log1p(lengths.std()), distinct,
                     commonest, repeated, np.log1p(len(raw) / max(1, len(lines))), np.log1p(len(words))])


def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics_of)


class Discriminant(NamedTuple):
    means: np.ndarray
    #: Inverses of the Cholesky factors of both covariances.
    factors: np.ndarray
    #: Log prior less half the log determinant, of each class.
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row."""
        away = np.einsum("cij,ncj->nci", self.factors, rows[:, None, :] - self.means)
        density = self.offsets - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit(rows: DataFrame, label: str = "label") -> Discriminant:
    """Learn from ``statistics`` and a label of 0 or 1; other labels and nulls are left out.

    Without labels of both classes nothing can be learned, and every text scores 0.5.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = (rows.filter(F.col(label).isin(0, 1)).groupBy(label)
            .agg(F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect())
    found = {int(r[0]): np.array(r[1:], dtype=float) for r in sums}
    if set(found) != {0, 1}:
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2))
    counts = np.array([found[k][0] for k in (0, 1)])
    means = np.array([found[k][1:size + 1] for k in (0, 1)]) / counts[:, None]
    spreads = np.zeros((2, size, size))
    for k in (0, 1):
        for (i, j), total in zip(pairs, found[k][size + 1:]):
            spreads[k, i, j] = spreads[k, j, i] = total / counts[k] - means[k, i] * means[k, j]
    common = np.tensordot(counts / counts.sum(), spreads, axes=1)
    shrunk = (1 - TO_COMMON) * spreads + TO_COMMON * common
    diagonal = np.einsum("cii->ci", shrunk)[:, :, None] * np.eye(size)
    shrunk = (1 - TO_DIAGONAL) * shrunk + TO_DIAGONAL * diagonal + 1e-4 * np.eye(size)
    lower = np.linalg.cholesky(shrunk)
    offsets = np.log(counts / counts.sum()) - np.log(np.einsum("cii->ci", lower)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), offsets)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learned(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Discriminant]:
    """The statistics of all documents, and the model learned from the labelled ones outside the held-out fold."""
    rows = store(docs.select("doc_id", F.pandas_udf(text_statistics, "array<double>")("text").alias("statistics")), "text-statistics")
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).filter(~held_out(F.col("doc_id")))
    return rows, fit(rows.join(known, "doc_id"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Learns ``labels.quality`` on rows outside the held-out fold, from the text alone.
    The score is the chance of quality 1; predicted is 1 from a score of 0.3 on. A text
    without words scores 0. Rows with a null doc_id are scored, never learned from;
    repeated rows count each in scoring, and a repeated label once. An empty table stays
    empty; without labels of both classes all texts with words score 0.5.
    """
    rows, model = learned(docs, labels)

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        if not len(statistics):
            return pd.Series(dtype=float)
        values = np.stack(statistics.to_numpy())
        return pd.Series(np.where(values.any(axis=1), model.scores(values), 0.0))

    return (rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def of_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of good quality, columns unchanged.

    Every row is judged by its own text, so null and repeated doc_ids do no harm. A text
    without words is rejected. An empty table stays empty, and without labels of both
    classes only texts without words are rejected.
    """
    _, model = learned(docs, labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=bool)
        values = np.stack([statistics_of(t) for t in texts])
        return pd.Series(values.any(axis=1) & (model.scores(values) >= LEAST_SCORE))

    return docs.filter(good("text"))
