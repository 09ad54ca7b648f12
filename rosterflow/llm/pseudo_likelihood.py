"""Fluency scores from a masked language model over words.

A small network predicts a word from the two words on either side: an embedding for
each place of the window, summed, and a tanh layer. Its product with the word's output
row says how much likelier the neighbours make the word than its count alone. Each of
the commonest words has rows of its own; all others share some by their hash, and there
a word has its share of the row by its count.

The network learns by telling words from noise, words drawn by their counts. That drives
the probabilities of all words at a place towards a sum of 1, so neither training nor
scoring ever goes through the whole vocabulary. Documents are scored by the sum of the
log-probabilities of all their words.

The vocabulary holds every word of the corpus with its count and stays a Spark table.
Tasks carry the counts of the commonest words, and a join finds those of all others.

Training is spread over the partitions of the corpus: each one starts from the common
weights and trains on its own texts, and Spark averages each row of weights by how often
a partition has used it. The corpus is split over the rounds, and within a text every
word is predicted, so each word of the corpus is a training target once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import WordCodes, words_of
from rosterflow.session import store

SIDE = 2
#: Width of the layer; its first unit is always 1, which gives each output row a constant part.
HIDDEN = 16
#: Rows of common words and shared ones; row 0 stands beyond the ends of a text.
COMMON, SHARED = 6143, 2048
CLASSES = 1 + COMMON + SHARED
#: Most words whose counts are sent to every task.
CARRIED = 2**16
#: Noise words that each batch of places is told from.
NOISE = 128
ROUNDS = 2
BATCH = 1024
#: Words scored at once.
SCORED = 2048
RATE = 0.2

OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
#: The weights are one table: the rows for each place of the window, then the output rows.
OUTPUTS = len(OFFSETS) * CLASSES
ROWS = OUTPUTS + CLASSES  # below 2**16, see train()


def used_rows(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of the neighbours of each place, one line for each place of the window."""
    return np.stack([k * CLASSES + text[at + o] for k, o in enumerate(OFFSETS)])


def layer_of(weights: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    layer = np.tanh(sum(weights.take(rows, axis=0) for rows in neighbours))
    layer[:, 0] = 1
    return layer


def log_probability(weights: np.ndarray, shares: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the class at each of the given places; ``shares`` are those of the classes in the corpus."""
    gain = np.einsum("ij,ij->i", layer_of(weights, used_rows(text, at)), weights[OUTPUTS + text[at]])
    return np.minimum(gain + np.log(shares[text[at]]), 0)


class Vocabulary(NamedTuple):
    """Codes of the commonest words, rising, with their counts and classes, and the words in each class."""
    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    totals: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Share of each class in all words of the corpus."""
        return self.totals / max(1, self.totals.sum())

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, its count, and whether the count is known here (else it is 1)."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        known = self.words[at] == words
        return np.where(known, self.own[at], shared_class(words)), np.where(known, self.counts[at], 1), known


def shared_class(words: np.ndarray) -> np.ndarray:
    return 1 + COMMON + words % SHARED


def codes_of(texts, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts in a row, and the number of words of each text."""
    parts = [codes.of(words_of(text)) for text in texts]
    return np.concatenate([np.zeros(0, dtype=np.uint64), *parts]).view(np.int64), np.array([len(p) for p in parts], dtype=np.int64)


def spread(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one row of classes with gaps between them, the places of words, and the text of each."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(classes)) + SIDE * (owner + 1)
    row = np.zeros(len(classes) + SIDE * (len(lengths) + 1), dtype=np.int64)
    row[places] = classes
    return row, places, owner


def word_counts(docs: DataFrame) -> DataFrame:
    """The vocabulary: a row (word, n) for every word of the corpus, named by its code."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            words, times = np.unique(codes_of(batch["text"], codes)[0], return_counts=True)
            yield pd.DataFrame({"word": words, "n": times})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame) -> Vocabulary:
    """The part of the vocabulary that tasks carry."""
    # Words are taken in steps of their count, as sorting them all would bring them to one task.
    step = F.floor(8 * F.log2("n"))
    least, taken = None, 0
    for at, words in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1))).collect(), reverse=True):
        taken += words
        if taken > CARRIED:
            break
        least = at
    rows = sorted(counts.filter(step >= F.lit(least)).select("word", "n").collect()) if least is not None else []
    words, n = np.array(rows, dtype=np.int64).reshape(-1, 2).T.copy()
    totals = np.zeros(CLASSES, dtype=np.int64)
    for part, total in counts.groupBy(F.pmod("word", F.lit(SHARED))).agg(F.sum("n")).collect():
        totals[1 + COMMON + part] = total
    own, top = shared_class(words), np.argsort(-n, kind="stable")[:COMMON]
    np.subtract.at(totals, own[top], n[top])
    own[top] = 1 + np.arange(len(top))
    totals[own[top]] = n[top]
    return Vocabulary(words, n, own, totals)


def untrained() -> tuple[np.ndarray, np.ndarray]:
    """Starting weights, and the sums of squared slopes by which Adagrad shortens the steps of each row."""
    weights = np.random.default_rng(7).normal(0, 0.1, (ROWS, HIDDEN)).astype(np.float32)
    weights[OUTPUTS:] = 0
    squares = np.full(ROWS, 1e-3, dtype=np.float32)
    # A noise word answers for many places at once. Its long slopes must count in full against
    # the short ones of real words, or the probabilities of rare words add up to more than 1.
    squares[OUTPUTS:] = (BATCH / NOISE)**2
    return weights, squares


def train(weights: np.ndarray, squares: np.ndarray, used: np.ndarray, shares: np.ndarray,
          row: np.ndarray, places: np.ndarray, chance: np.random.Generator) -> None:
    """Adagrad steps over the places, in place; ``used`` counts how often each row of weights took part."""
    ends, odds = np.cumsum(shares), np.float32(np.log(NOISE))
    for i in range(0, len(places), BATCH):
        at = places[i:i + BATCH]
        neighbours, words = used_rows(row, at), OUTPUTS + row[at]
        noise = OUTPUTS + np.searchsorted(ends, chance.random(NOISE) * ends[-1], side="right")
        layer, own, other = layer_of(weights, neighbours), weights.take(words, axis=0), weights.take(noise, axis=0)
        # How far the network is from taking each word for a real one and the noise for noise.
        wrong = (1 / (1 + np.exp(odds - np.einsum("ij,ij->i", layer, own))) - 1)[:, None]
        taken_in = 1 / (1 + np.exp(odds - layer @ other.T))
        back = (wrong * own + taken_in @ other) * (1 - layer**2)
        rows = np.concatenate([*neighbours, words, noise])
        slopes = np.concatenate([*[back] * len(neighbours), wrong * layer, taken_in.T @ layer])
        order = np.argsort(rows.astype(np.uint16), kind="stable")  # sorts short numbers by radix
        rows, starts, times = np.unique(rows[order], return_index=True, return_counts=True)
        slope = np.add.reduceat(slopes.take(order, axis=0), starts, axis=0)
        squares[rows] += (slope**2).mean(axis=1)
        weights[rows] -= RATE * slope / np.sqrt(squares[rows])[:, None]
        used[rows] += times


def learn(weights: np.ndarray, squares: np.ndarray, used: np.ndarray, vocabulary: Vocabulary, texts, codes: WordCodes,
          chance: np.random.Generator) -> None:
    """Train on every word of the texts once, in random order."""
    words, lengths = codes_of(texts, codes)
    row, places, _ = spread(vocabulary.find(words)[0], lengths)
    train(weights, squares, used, vocabulary.shares, row, chance.permutation(places), chance)


def trained(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The weights after all rounds; they have a fixed size, whatever the corpus."""
    weights, squares = untrained()
    names = ["square", *[f"weight_{i}" for i in range(HIDDEN)]]
    for turn in range(ROUNDS):
        def fit(batches: Iterator[pd.DataFrame], weights=weights, squares=squares) -> Iterator[pd.DataFrame]:
            weights, squares, used = weights.copy(), squares.copy(), np.zeros(ROWS, dtype=np.int64)
            codes, chance = WordCodes(), np.random.default_rng(11)
            for batch in batches:
                learn(weights, squares, used, vocabulary, batch["text"], codes, chance)
            rows = np.flatnonzero(used)
            values = np.column_stack([squares, weights])[rows]
            yield pd.DataFrame({"row": rows, "used": used[rows]} | dict(zip(names, values.T)))

        part = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        means = (part.mapInPandas(fit, ", ".join(["row int, used long", *[f"{n} float" for n in names]])).groupBy("row")
                 .agg(*[(F.sum(F.col(n) * F.col("used")) / F.sum("used")).alias(n) for n in names]).toPandas())
        rows, means = means["row"].to_numpy(dtype=np.int64), means[names].to_numpy(dtype=np.float32)
        weights, squares = weights.copy(), squares.copy()
        squares[rows], weights[rows] = means[:, 0], means[:, 1:]
    return weights


def log_probabilities(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, log_probability (sum over its words) and
    mean_log_probability (null without words).

    The model is trained on the same documents. A null or empty text sums to 0. Repeated
    rows count each, in training as well; other columns are ignored.
    """
    counts = store(word_counts(docs), "word-counts")
    vocabulary = commonest(counts)
    weights, shares = trained(docs, vocabulary), vocabulary.shares

    @F.pandas_udf("n_words long, known double, others array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        words, lengths = codes_of(texts, WordCodes())
        classes, n, known = vocabulary.find(words)
        row, places, owner = spread(classes, lengths)
        logs = np.log(n / vocabulary.totals[classes])
        for i in range(0, len(places), SCORED):
            at = places[i:i + SCORED]
            logs[i:i + SCORED] += log_probability(weights, shares, row, at)
        ends = np.cumsum(np.bincount(owner[~known], minlength=len(texts)))
        return pd.DataFrame({"n_words": lengths, "known": np.bincount(owner, weights=logs, minlength=len(texts)),
                             "others": np.split(words[~known], ends[:-1]) if len(texts) else []})

    # Stored, so that the row numbers stay the same.
    rows = store(docs.select("doc_id", score("text").alias("s")).select("doc_id", "s.*")
                 .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # So far the other words count as if they stood once in the corpus.
    others = (rows.select("row", F.explode("others").alias("word")).join(counts.filter("n > 1"), "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("more")))
    total = F.col("known") + F.coalesce("more", F.lit(0.0))
    return (rows.join(others, "row", "left").select("doc_id", "n_words", total.alias("log_probability"))
            .withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))))
