"""Document fingerprints by one-permutation MinHash.

Every distinct five-word shingle is hashed once; the hash picks one of 512 bins and a
value, and each bin keeps its least value. An empty bin copies a filled one, found by a
fixed random walk of its own, which keeps the chance that two texts agree in a bin equal
to their similarity. Four low bits of each bin are stored. The share of equal bins,
corrected for chance agreement of four bits, estimates the similarity of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.words import WordCodes, shingles_of, words_of
from rosterflow.session import store

BINS = 512
BITS = 4
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
#: Where each empty bin looks for a filled one, step by step.
_WALKS = np.random.default_rng(20240611).integers(0, BINS, (BINS, 16 * BINS), dtype=np.uint16)

Fingerprint = np.ndarray | None


def fingerprint(words: list[bytes], codes: WordCodes) -> Fingerprint:
    """The stored bits of each bin; None for a text without words."""
    if not words:
        return None
    hashes = shingles_of(codes.of(words))
    bins = hashes >> _SHIFT
    # Sorted hashes: the first of each bin is its least.
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    values, filled = np.zeros(BINS, dtype=np.uint8), np.zeros(BINS, dtype=bool)
    at = bins[first].astype(np.int64)
    values[at], filled[at] = hashes[first] & np.uint64(2**BITS - 1), True
    source, empty, step, width = np.arange(BINS), np.flatnonzero(~filled), 0, 4
    while len(empty) and step < _WALKS.shape[1]:
        seen = _WALKS[empty, step:step + width]
        hit = filled[seen]
        done = hit.any(axis=1)
        source[empty[done]] = seen[done, hit[done].argmax(axis=1)]
        empty, step, width = empty[~done], step + width, width * 4
    if len(empty):  # a walk that met no filled bin goes on to the next one in order
        source[empty] = at[np.searchsorted(at, empty) % len(at)]
    return values[source]


def packed(bits: Fingerprint) -> bytes:
    return b"" if bits is None else (bits[0::2] << BITS | bits[1::2]).astype(np.uint8).tobytes()


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Estimated similarity from 0 to 1; texts without words are like each other only."""
    if a is None or b is None:
        return float(a is b)
    chance = 2.0**-BITS
    return float(np.clip(((a == b).mean() - chance) / (1 - chance), 0, 1))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COLUMNS = pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
                     ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
RESULT = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


class Comparison:
    def __init__(self):
        self.codes = WordCodes()

    def of(self, text: str) -> Fingerprint:
        return fingerprint(words_of(text), self.codes)

    def row(self, text: str, own: Fingerprint, following: str, its: Fingerprint) -> dict:
        changed = edited(text, following)
        new = self.of(changed)
        return {"n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode("utf-8", "surrogatepass")).digest(),
                "fingerprint": packed(own), "edited_fingerprint": packed(new),
                "near_edited": likeness(own, new), "near_next": likeness(own, its)}


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of its partition.

    The first text of a partition is also returned on its own, and the last with its
    text in place of a comparison, for the step across partitions.
    """
    compare, part, last = Comparison(), TaskContext.get().partitionId(), None
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.string()), ("text", pa.string()), *COLUMNS])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = compare.of(text)
            if last is None:
                rows.append({"part": part, "place": "first", "text": text})
            else:
                rows.append({"doc_id": last[0], **compare.row(last[1], last[2], text, own)})
            last = doc_id, text, own
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if last:
        yield pa.RecordBatch.from_pylist([{"doc_id": last[0], "part": part, "place": "last", "text": last[1]}], schema=schema)


def compare_pairs(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
    compare = Comparison()
    return pd.DataFrame([compare.row(a, compare.of(a), b, compare.of(b)) for a, b in zip(texts, following)],
                        columns=COLUMNS.names)


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document with its fingerprint, compared with an edited copy and the next document.

    Documents stand in order of doc_id, nulls first and rows of the same doc_id by a hash
    of their text; after the last comes the first. The edited copy has its second half
    replaced by the start of the next document. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    ranged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, F.xxhash64(text).alias("tie"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    rows = store(ranged.select("doc_id", "text").mapInArrow(
        compare_neighbours, f"doc_id long, part int, place string, text string, {RESULT}"), "fingerprints")
    firsts = rows.filter("place = 'first'").select("part", F.col("text").alias("following"))
    # One short row for each partition.
    order = Window.orderBy("part")
    after = firsts.select("part").withColumn("next", F.coalesce(
        F.lead("part").over(order), F.min("part").over(Window.partitionBy(F.lit(1)))))
    across = (rows.filter("place = 'last'").select("doc_id", "part", "text").join(after, "part")
              .join(firsts.withColumnRenamed("part", "next"), "next")
              .select("doc_id", F.pandas_udf(compare_pairs, RESULT)("text", "following").alias("c")).select("doc_id", "c.*"))
    # Digests are stored as bytes, which take half the space, and are written out only here.
    written = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return rows.filter("place IS NULL").select("doc_id", *COLUMNS.names).union(across).withColumns(written)
