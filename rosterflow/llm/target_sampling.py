"""Importance resampling: draw the documents that look most like a target set.

Runs of words are counted in hashed buckets, over all documents and over the target
texts. A bucket's gain says how much likelier the target is to hold it. A document's
weight is the mean gain of its features; a random term that follows from its doc_id turns
the highest scores into a draw without replacement in proportion to the weights.

Texts are cut into words, numbered and hashed by Arrow's own kernels and numpy, a block of
texts at a time. Only the counts of the buckets, a table of fixed size, reach the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.ranks import in_order

#: What stands between words: all ASCII characters but digits and small letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
#: Bytes of text that are cut into words at once.
BLOCK_BYTES = 4_000_000


class Features(NamedTuple):
    """Buckets of all features in a block of texts, and where those of each text end."""

    words: np.ndarray
    buckets: np.ndarray
    ends: np.ndarray


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about BLOCK_BYTES, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield texts.slice(start, end - start)
        start = end


def features_of(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> Features:
    """Hashed features of each text: all runs of 1 to ``longest`` consecutive words.

    A run of words is known by the number of the run without its last word and the number
    of that word, so only distinct pairs are hashed: a CRC goes on from that of the shorter run.
    """
    cut = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAP)
    flat, owner = pc.list_flatten(cut), pc.list_parent_indices(cut)
    word = pc.not_equal(flat, "")
    coded = pc.dictionary_encode(pc.filter(flat, word))
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    numbers, owner = coded.indices.to_numpy(), pc.filter(owner, word).to_numpy()
    names = [name.encode("utf-8", "surrogatepass") for name in coded.dictionary.to_pylist()]
    runs, owners, hashed = numbers, owner, np.fromiter(map(zlib.crc32, names), dtype=np.int64, count=len(names))
    all_buckets, all_owners = [hashed[runs] % buckets], [owner]
    for size in range(2, longest + 1):
        # A run of ``size`` words at every place whose text has so many left.
        inside = owner[size - 1:] == owner[:max(0, len(owner) - size + 1)]
        pairs = runs[:len(inside)].astype(np.int64)[inside] * max(1, len(names)) + numbers[size - 1:][inside]
        distinct, place = np.unique(pairs, return_inverse=True)
        hashed = np.array([zlib.crc32(b" " + names[pair % len(names)], int(hashed[pair // len(names)])) for pair in distinct.tolist()], dtype=np.int64)
        owners = owner[:len(inside)][inside]
        all_buckets.append(hashed[place] % buckets)
        all_owners.append(owners)
        # Numbers of the runs by place; places without a run of this size are never extended.
        runs = np.zeros(len(inside), dtype=np.int64)
        runs[inside] = place
    found, owners = np.concatenate(all_buckets), np.concatenate(all_owners)
    if longest > 1:
        found = found[np.argsort(owners, kind="stable")]
    return Features(np.bincount(owner, minlength=len(texts)), found, np.cumsum(np.bincount(owners, minlength=len(texts))))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for texts in blocks(batch.column("text")):
                total += np.bincount(features_of(texts, longest, buckets).buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # at most one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier the target holds a bucket, rounded down; counts start at 1."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weighed(gain: np.ndarray, longest: int = 1):
    """UDF: words and features of a text, and the mean gain of its features, rounded down."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            words, found, ends = features_of(block, longest, len(gain))
            sums, number = np.concatenate([[0], np.cumsum(gain[found])])[np.concatenate([[0], ends])], np.diff(ends, prepend=0)
            parts.append(np.stack([words, number, np.diff(sums) // np.maximum(number, 1)]))
        columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))
    return weigh


def resampled(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT,
              least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank, null if not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, by highest
    score and then smaller doc_id, and numbered from 1 in that order. A null or empty text
    has no features and weight 0. Repeated rows count each; those of a null doc_id have no
    score and are never drawn. An empty target gives all buckets counts of 0.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    half = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    rows = (docs.select("doc_id", weighed(gain, longest)("text").alias("w")).select("doc_id", "w.*")
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(half)))))
    entered = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    rows = in_order(rows.withColumn("__last", ~entered).withColumn("__down", -F.col("score")), ["__last", "__down", "doc_id"])
    drawn = rows.filter(~F.col("__last")).count() * percent // 100
    rank = F.when(~F.col("__last") & (F.col("number") < drawn), F.col("number") + 1)
    return rows.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
