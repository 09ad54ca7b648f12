"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. The rate target / size is the number of
copies expected of each of its documents. The expected copies are summed along
the source from a random start, and a document is taken once for every whole
number that the sum crosses at it. Documents stand in order of size, so a source
comes within a few documents of its target, and none is taken more often than the
rate rounded up. All documents of a source expect the same number of copies, so
the sum before a document is its running number times the rate, which is exact and
the same in every run. Sources of any size are numbered in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.ranks import numbered
from rosterflow.llm.words import WORD_PATTERN
from rosterflow.session import store

#: Weights by the order of the source's name, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and so no document, is taken more often.
MOST_COPIES = 3

SOURCE = ["source_missing", "source_name"]


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its size and target.

    Sources share the total by weight. Where that is over ``most`` times the size of
    a source, it stops there and the others share the excess by weight. Sources reach
    their limit in order of limit / weight; the first place where the rest can take
    its shares below their limits settles all targets.
    """
    by_name = Window.orderBy(*SOURCE)  # a row per source, not per document
    sources = (sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", most * F.col("source_size"))
               .withColumn("level", F.col("most") / F.col("weight")))
    by_level = Window.orderBy("level", *SOURCE)
    full = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))) / F.sum("weight").over(rest)
    # Below that place the shares rise, from there on they fall.
    return (sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .select(*SOURCE, "source_size",
                    F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def mixture(sizes: DataFrame, order=("size", "doc_id"), seed: int = 17) -> DataFrame:
    """Add source_size, target and copies to rows of doc_id, source and size (in words).

    A null source is a source of its own, last in order. Documents without words may
    be taken, which adds nothing. Repeated rows count each; ``order`` names columns
    that tell rows apart.
    """
    keyed = sizes.withColumns({
        "source_missing": F.col("source").isNull(), "source_name": F.coalesce("source", F.lit("")),
        # Half an octave of sizes each, so that large and small documents are each taken in proportion.
        "size_class": F.floor(2 * F.log2(F.col("size") + 1)).cast("int")})
    targets = store(source_targets(keyed), "source-targets")
    # Random but fixed starts: a hash of seed and source, as a fraction.
    start = F.pmod(F.xxhash64(F.lit(seed), *SOURCE), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor(start + rate * (F.col("number") + 1)) - F.floor(start + rate * F.col("number"))
    return (numbered(keyed, SOURCE, list(order), first="size_class", about=targets)
            .withColumn("copies", crossed).drop(*SOURCE, "size_class", "number"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words; a null text has none."""
    return docs.select("doc_id", "source", word_count().alias("size"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixture itself: each document as often as it is taken, columns unchanged."""
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_key"),
                       F.struct("*").alias("row"))
    taken = mixture(rows, ("size", "doc_id", "text_key"), seed).filter("copies > 0")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
