"""License statements in texts, found by ordered signature rules.

license_rules.txt holds the rules. A rule runs only on texts that hold its keyword,
and all rules are skipped on texts without any keyword, which are most. Where
matches overlap, rules of a higher priority win, then longer matches: a match that
lies within one already taken is dropped.

Phrases are rules as well, of the highest priority: words that stand one after the
other, whatever separates them.
"""

from __future__ import annotations

import os
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.spans import match_spans, scanned

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{NO_WORD}]"
#: What a space in a rule stands for: any white space, with comment marks where a line starts.
GAP = r"(?:(?:[^\S\n]++|\n[^\S\n]*+(?:[#*/;%>!|]|--|dnl\b|rem\b)*+)++)"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PHRASE_PRIORITY = 0
#: How sure a match is, by priority.
CERTAINTY = (0.95, 0.99, 0.95, 0.9, 0.5)


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


def phrase_rule(phrase: str, label: str) -> Rule:
    words = phrase.split()
    return Rule(label, PHRASE_PRIORITY, max(words, key=lambda w: (len(w), w)),
                f"(?i)(?<!{WORD})" + f"[{NO_WORD}]+".join(words) + f"(?!{WORD})")


@cache
def signature_rules() -> tuple[Rule, ...]:
    """The rules of license_rules.txt, in order."""
    rules = []
    with open(os.path.join(os.path.dirname(__file__), "license_rules.txt"), encoding="utf-8") as lines:
        for line in lines:
            if line.strip() and not line.startswith("#"):
                label, priority, keyword, pattern = line.strip().split(" | ", 3)
                pattern = pattern.replace("[ -]", f"(?:{GAP}|-)").replace(" ", GAP)
                rules.append(Rule(label, int(priority), keyword, "(?is)" + pattern))
    return tuple(rules)


MATCH = "struct<priority: int, size: int, start: int, end: int, label: string>"


def taken(matches: Column) -> Column:
    """Matches (priority, size, start, end, label) in order of preference, without those inside a preferred one.

    What holds a match starts no later and is no shorter. So, going through the matches by
    start and then from long to short, a match is inside one before if such of its priority
    or a higher one reach at least as far as its end.
    """
    levels = range(len(CERTAINTY))

    def step(reach: Column, m: Column) -> tuple[Column, Column]:
        inside = (m["priority"] > PHRASE_PRIORITY) & (F.get(reach, m["priority"]) >= m["end"])
        further = F.array(*[F.when(m["priority"] <= k, F.greatest(reach[k], m["end"])).otherwise(reach[k]) for k in levels])
        return further, F.when(inside, F.array().cast(f"array<{MATCH}>")).otherwise(F.array(m))

    places = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["size"].alias("size"), m["priority"].alias("priority"),
                                                     m["label"].alias("label"), m["end"].alias("end")))
    ordered = F.transform(F.array_sort(places), lambda m: F.struct(*[m[c].alias(c) for c in ("priority", "size", "start", "end", "label")]))
    return F.array_sort(scanned(ordered, F.array(*[F.lit(-1) for _ in levels]), f"array<{MATCH}>", step))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``licenses`` to the documents: an array of priority, start, end (code points, end
    exclusive) and label, in order of preference.

    Priority 0 marks the phrases; all their places are there. A null or empty text has
    none. Repeated rows are found alike, and an empty table stays empty.
    """
    rules = [phrase_rule(p, label) for p, label in phrases.items()] + list(signature_rules())
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in rule._asdict().items()]) for rule in rules])
    keywords = {r.keyword for r in rules}
    keywords = sorted(k for k in keywords if not any(o != k and o in k for o in keywords))
    lower = F.col("__lower")  # made once for all keywords
    hits = F.filter(table, lambda r: F.contains(lower, r["keyword"]))
    matches = F.flatten(F.transform(hits, lambda r: F.transform(
        match_spans(F.col("text"), r["pattern"]),
        lambda s: F.struct(r["priority"].alias("priority"), (s["start"] - s["end"]).alias("size"),
                           s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label")))))
    some = F.lit(False)
    for keyword in keywords:
        some = some | F.contains(lower, F.lit(keyword))
    found = F.transform(taken(matches), lambda m: F.struct(*[m[c].alias(c) for c in ("priority", "start", "end", "label")]))
    none = F.array().cast("array<struct<priority: int, start: int, end: int, label: string>>")
    # Keywords of several words are sought with single spaces, so all other gaps become one.
    return (docs.withColumn("__lower", F.regexp_replace(F.lower("text"), rf"(?!\x20\S){GAP}", " "))
            .withColumn("licenses", F.coalesce(F.when(some, found), none)).drop("__lower"))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "+")).cast("long")


def license_summary(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per document with its words, the places of phrases, labels and a score.

    n_base counts all places of phrases; first_word and last_word are the first and
    last word where one starts, from 0, else null. base_labels come from phrases,
    labels from all rules. score is the chance that at least one match is right.
    """
    text = F.coalesce("text", F.lit(""))
    found = find_licenses(docs.select("doc_id", text.alias("text")), phrases)
    base = F.filter("licenses", lambda m: m["priority"] == PHRASE_PRIORITY)
    starts = F.transform(base, lambda m: m["start"])
    names = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    before = lambda start: F.when(F.size(base) > 0, word_count(F.substring(F.col("text"), F.lit(1), start)))
    certainty = F.array(*map(F.lit, CERTAINTY))
    wrong = F.aggregate("licenses", F.lit(1.0), lambda p, m: p * (1 - certainty[m["priority"]]))
    return found.select(
        "doc_id", word_count(F.col("text")).alias("n_words"), F.size(base).cast("long").alias("n_base"),
        before(F.array_min(starts)).alias("first_word"), before(F.array_max(starts)).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("licenses")).alias("labels"), (1 - wrong).alias("score"))
