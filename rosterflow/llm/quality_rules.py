"""Quality rules whose limits follow the corpus.

Some rules are fixed: too few words, or most words in repeated passages. The others
compare shares of a text with what is usual for its language and source: a limit lies
three times the middle half's spread beyond the quartile. Quartiles come from quantile
sketches, counts of values in buckets of geometric width. Sketches merge by adding their
counts, are the same in every run, and are off by one percent of the value at most. The
sketch of a source is merged with that of its language, which weighs as much as a few
documents, so limits move smoothly from those of the language to the source's own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import WordCodes, window_codes, words_of
from rosterflow.operators.lookups import bounded_broadcast
from rosterflow.session import store

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Shares of a text, and the least spread that counts: where nearly all texts are alike,
#: a slightly different one is no outlier.
SHARES = {"symbol_share": 0.03, "capital_share": 0.08, "repeat_share": 0.12, "dup_line_share": 0.06, "word_length": 0.5}
SPREADS = 3
#: Documents of a source that all documents of its language weigh as much as. The middle
#: half takes in the source's own texts once they are a quarter of the whole, here from 7 on.
COMMON_WEIGHT = 20
#: Ratio of neighbouring bucket limits, and the value that counts as none.
WIDTH, NONE = 1.02, 1e-4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = [ord(c) for c in "#*$%&|<>"]


def repeated_words(codes: np.ndarray, width: int = 3) -> int:
    """Words within any window of ``width`` words that occurs twice or more."""
    if len(codes) <= width:
        return 0
    _, same, times = np.unique(window_codes(codes, width), return_inverse=True, return_counts=True)
    marked, again = np.zeros(len(codes), dtype=bool), times[same] > 1
    for i in range(width):
        marked[i:i + len(again)] |= again
    return int(marked.sum())


def counts_of(text: str | None, codes: WordCodes) -> tuple[int, ...]:
    text = text or ""
    words = words_of(text, lower=False)
    found = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=128)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (len(words), len(text) - int(found[_SPACES].sum()), int(found[_SYMBOLS].sum()), len(lines) - len(set(lines)),
            repeated_words(codes.of(words)), int(found[65:91].sum()), len(lines))


def text_counts(texts: pd.Series) -> pd.DataFrame:
    codes = WordCodes()
    return pd.DataFrame([counts_of(t, codes) for t in texts], columns=COUNTS, dtype="int64")


def quartile(sketch: Column, part: float) -> Column:
    """The value that ``part`` of the weight of a sketch reaches; its buckets (value, weight) are in order."""
    whole = F.aggregate(sketch, F.lit(0.0), lambda total, b: total + b["weight"])

    def add(done: Column, b: Column) -> Column:
        below = done["below"] + b["weight"]
        return F.struct(below.alias("below"), F.when(done["below"] < part * done["whole"], b["value"]).otherwise(done["value"]).alias("value"),
                        done["whole"].alias("whole"))

    return F.aggregate(sketch, F.struct(F.lit(0.0).alias("below"), F.lit(0.0).alias("value"), whole.alias("whole")), add)["value"]


def usual_ranges(rows: DataFrame) -> DataFrame:
    """Least and most of each share for every language and source: a row per pair of them."""
    shares = F.explode(F.array(*[F.struct(F.lit(s).alias("share"), F.col(s).alias("value")) for s in SHARES]))
    bucket = F.when(F.col("value") > NONE, F.ceil(F.log(F.col("value")) / float(np.log(WIDTH))))
    sketches = store(rows.select("language", "origin", shares.alias("s")).select("language", "origin", "s.*")
                     .groupBy("language", "origin", "share", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")),
                     "quantile-sketches")
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(F.pow(F.lit(WIDTH), F.col("bucket") - 0.5))
    buckets = lambda name: F.collect_list(F.struct(value.alias("value"), F.col("n").cast("double").alias("weight"))).alias(name)
    own = sketches.groupBy("language", "origin", "share").agg(buckets("own"))
    common = (sketches.groupBy("language", "share", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("language", "share").agg(buckets("common"), F.sum("n").alias("documents")))
    scaled = F.transform("common", lambda b: F.struct(b["value"].alias("value"), (b["weight"] * COMMON_WEIGHT / F.col("documents")).alias("weight")))
    merged = (own.join(common, ["language", "share"])
              .select("language", "origin", "share", F.array_sort(F.concat("own", scaled)).alias("sketch")))
    ranges = merged.select("language", "origin", "share", quartile(F.col("sketch"), 0.25).alias("low"), quartile(F.col("sketch"), 0.75).alias("high"))
    low, high = F.col("low"), F.col("high")
    least = F.create_map(*[F.lit(x) for item in SHARES.items() for x in item])[F.col("share")]
    beyond = SPREADS * F.greatest(high - low, least)
    limits = ranges.select(
        "language", "origin", "share", (low - beyond).alias("least"), (high + beyond).alias("most"))
    return limits.groupBy("language", "origin").agg(
        *[F.max(F.when(F.col("share") == s, F.struct("least", "most"))).alias(f"usual_{s}") for s in SHARES])


def judged(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and failed_rules.

    base_failed marks texts under 50 words or with over half of their words in repeated
    three-word passages. kept is false for them and for texts outside the usual range of
    any share. A null or empty text fails. Null languages and sources count as empty
    names; repeated rows count each.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rows = store(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("language"),
                             F.coalesce("source", F.lit("")).alias("origin"), F.pandas_udf(text_counts, ", ".join(f"{c} long" for c in COUNTS))("text").alias("c"))
                 .select("doc_id", "language", "origin", "c.*"), "text-counts")
    rows = rows.withColumns({
        "symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("n_capitals") / chars,
        "repeat_share": F.col("n_repeat_words") / words, "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words})
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Texts that fail anyway say nothing about what is usual.
    usual = bounded_broadcast(store(usual_ranges(rows.filter(~base_failed)), "usual-ranges"))
    outside = F.array_compact(F.array(*[
        F.when(~F.col(s).between(F.col(f"usual_{s}.least"), F.col(f"usual_{s}.most")), F.lit(s)) for s in SHARES]))
    return (rows.join(usual, ["language", "origin"], "left")
            .withColumn("base_failed", base_failed).withColumn("failed_rules", outside)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "failed_rules"))
