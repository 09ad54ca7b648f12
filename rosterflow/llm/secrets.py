"""Secrets in texts, found through an inverted index of trigrams.

Every rule is a regular expression. From its syntax follow strings that any match
must hold, and from those a Boolean query over trigrams. The index lists, for each
trigram that some query asks for, the texts that hold it in either case. Joining
queries and postings gives the rules that may match a text; only those run on it.
Rules whose matches need no trigram run on every text.
"""

from __future__ import annotations

from itertools import product
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.spans import SPANS, match_spans
from rosterflow.operators.lookups import bounded_broadcast
from rosterflow.session import store


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: Matches count if this group has at least so many characters.
    group: int = 0
    least: int = 1


KEY_NAME = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
#: A private key with all that stands before its END line, whatever the line ends and headers look
#: like. Without an END line it is what can be headers and key characters, plain or escaped.
#: What is repeated is never given back, so that long texts need no deep recursion.
PRIVATE_KEY = (rf"-----BEGIN {KEY_NAME}(?:(?:[^-]++|-(?!----))*+-----END {KEY_NAME}"
               r"|(?=[A-Za-z0-9+/=\s\\])(?:(?:\s|\\+[rn])++[A-Za-z]+(?:-[A-Za-z]+)?: [^\r\n\\]*+)*+[A-Za-z0-9+/=\s\\]*+)")

BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # A match takes the whole run of such characters, so its least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]{16,}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("temporary_access", r"ASIA[A-Z0-9]{16}"),
    Rule("bearer", r"(?i)authorization: (bearer|basic) [A-Za-z0-9+/_.=-]{16,}"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9_.%-]{1,64}:[^\s/@:]{6,64}@"),
)

#: More ways than this to read a part of a pattern, and it counts as unknown.
MOST_STRINGS = 32


def exact(item) -> set[str] | None:
    """The lower-case strings that one part of a parsed pattern can match, if they are few."""
    kind, value = item
    found = None
    if kind is syntax.LITERAL:
        found = {chr(value).lower()}
    elif kind is syntax.IN and all(k in (syntax.LITERAL, syntax.RANGE) for k, _ in value):
        codes = [c for k, v in value for c in ([v] if k is syntax.LITERAL else range(v[0], min(v[1], v[0] + MOST_STRINGS) + 1))]
        found = {chr(c).lower() for c in codes}
    elif kind is syntax.SUBPATTERN:
        found = exact_all(value[3])
    elif kind is syntax.BRANCH:
        ways = [exact_all(branch) for branch in value[1]]
        found = None if None in ways else set().union(*ways)
    elif kind is syntax.MAX_REPEAT and value[1] <= 2:
        once = exact_all(value[2])
        found = once and set().union(*({"".join(p) for p in product(once, repeat=n)} for n in range(value[0], value[1] + 1)))
    return found if found and len(found) <= MOST_STRINGS else None


def exact_all(items) -> set[str] | None:
    whole = {""}
    for item in items:
        part = exact(item)
        whole = part and {a + b for a in whole for b in part}
        if not whole or len(whole) > MOST_STRINGS:
            return None
    return whole


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """The trigrams that a match needs: of each group, all trigrams of one alternative.

    Runs of parts with few readings give the strings to look for; a part that can
    match anything ends a run. An empty query means that every text may match.
    """
    runs, run = [], {""}
    for item in parser.parse(pattern):
        part = exact(item)
        longer = part and {a + b for a in run for b in part}
        if longer and len(longer) <= MOST_STRINGS:
            run = longer
        else:
            runs.append(run)
            run = part or {""}
    groups = [[{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)] for run in [*runs, run]]
    # An alternative that asks for more than another adds nothing.
    return [[way for i, way in enumerate(group) if not any(o < way or (o == way and k < i) for k, o in enumerate(group))]
            for group in groups if all(group)]


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: a row (trigram, text_key) where a text holds one."""
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.select("text_key", F.lower("text").alias("lower")).select(F.explode(held).alias("trigram"), "text_key")


def candidates(texts: DataFrame, rules) -> DataFrame:
    """text_key and the kinds of the indexed rules whose query the text answers."""
    terms = [(rule.kind, g, a, trigram, len(alternative), len(query))
             for rule in rules if (query := trigram_query(rule.pattern))
             for g, group in enumerate(query) for a, alternative in enumerate(group) for trigram in sorted(alternative)]
    if not terms:
        return texts.select("text_key", F.array().cast("array<string>").alias("kinds")).limit(0)
    wanted = sorted({term[3] for term in terms})
    terms = texts.sparkSession.createDataFrame(
        terms, "kind string, part int, way int, trigram string, trigrams int, parts int")
    # A row per rule and trigram, so the queries fit into every task.
    return (postings(texts, wanted).join(F.broadcast(terms), "trigram")
            .groupBy("text_key", "kind", "part", "way", "trigrams", "parts").agg(F.count_distinct("trigram").alias("n"))
            .filter("n = trigrams").groupBy("text_key", "kind", "parts").agg(F.count_distinct("part").alias("n"))
            .filter("n = parts").groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def spans_of(rule: Rule) -> Column:
    """Matches of one rule as an array of kind, start and end."""
    found = F.filter(match_spans(F.col("text"), F.lit(rule.pattern), rule.group),
                     lambda s: F.char_length(s["value"]) >= rule.least)
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """Add ``secrets`` to the documents: an array of start, kind and end (code points, end
    exclusive), by start and then by the order of the rules.

    A null or empty text holds none. Each rule's matches do not overlap each other;
    those of different rules may. Repeated rows are found alike. The index is keyed by
    text, so doc_id may be null or repeated.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = store(candidates(texts, rules), "secret-candidates")
    # Few texts may hold secrets, so the texts stay where they are unless there are many.
    found = bounded_broadcast(found.select(F.col("text_key").alias("__key"), F.col("kinds").alias("__kinds")))
    none = F.array().cast("array<struct<start: int, kind: string, end: int>>")
    parts = [F.when(F.array_contains("__kinds", rule.kind), spans_of(rule)) if rule.kind in indexed
             else F.when(F.col("text").rlike(rule.pattern), spans_of(rule))
             for rule in rules]
    rank = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))])
    spans = F.transform(F.flatten(F.array(*[F.coalesce(p, none) for p in parts])),
                        lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (docs.join(found, F.xxhash64(docs["text"]) == found["__key"], "left")
            .withColumn("secrets", spans).drop("__key", "__kinds"))


def without_secrets(docs: DataFrame, mark: str = "[secret]", rules=RULES) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mark``, columns unchanged.

    Overlapping secrets are replaced as one. n_chars, where there is one, follows the text.
    """
    found = find_secrets(docs.withColumn("__row", F.struct("*")), rules)

    def cut(done: Column, span: Column) -> Column:
        # Text up to the span, unless the text written so far already reaches into it.
        gap = F.when(span["start"] >= done["at"], F.concat(
            F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(gap)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("secrets", start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    found = found.withColumn("__clean", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    changed = {"text": F.col("__clean"), "n_chars": F.when(F.size("secrets") > 0, F.char_length("__clean").cast("long")).otherwise(F.col("__row.n_chars"))
               if "n_chars" in docs.columns else None}
    return found.select(*[(changed[c] if c in changed else F.col("__row")[c]).alias(c) for c in docs.columns])
