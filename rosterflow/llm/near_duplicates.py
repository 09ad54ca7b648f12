"""Near-duplicate documents by b-bit MinHash.

Each text gets 128 minima over its distinct five-word shingles. Groups of four
whole minima give 32 band keys; texts that share a key are candidates. Of the
minima only the low four bits are kept, packed as four bit planes, so the
similarity of two candidates is estimated by XOR and bit counts and corrected
for chance agreement. Pairs that may reach the limit are confirmed on their full
shingle sets, and links join texts into classes.

Texts with the same words are one node from the start. A band key shared by a
large group never gives all its pairs: each round compares the members with a
few hubs of the group, and keys whose members already belong to one class drop
out. When a round finds no new link, the members outside the largest class of a
key are compared with all others of the key, so no pair of different classes stays
unseen. Members whose rarest shingles show that they can have no similar text in
another class, such as texts that only share a passage, are left out of this. At the similarity limit, a pair misses all bands with a probability of 5
in a million.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.words import WordCodes, mixed, shingles_of, words_of
from rosterflow.operators.graphs import linked_components
from rosterflow.operators.lookups import bounded_broadcast
from rosterflow.session import store

SIMILAR_PERCENT = 75
HASHES = 128
BAND_ROWS = 4
BITS = 4
#: Members of a band key that every other member is compared with in a round.
HUBS = 4
#: Shingles in a list of members when the last open pairs are settled; one larger set fills a list alone.
LISTED = 16_384
#: Four standard errors of the estimate below the limit.
LEAST_ESTIMATE = 0.58

_RNG = np.random.default_rng(20240607)
_LOW_FACTORS = _RNG.integers(0, 2**31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_HIGH_FACTORS = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]

SIGNATURE = "node binary, n_shingles long, bands array<long>, planes array<long>"
SHINGLES = "node binary, shingles array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(shingles), 512):
        values = low[i:i + 512] * _LOW_FACTORS
        values += high[i:i + 512] * _HIGH_FACTORS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x100000001B3) + rows[:, i])
    return keys.view(np.int64)


def bit_planes(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima: first bit of each, then second bit of each, and so on."""
    bits = (least[None, :] >> np.arange(BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=1).reshape(-1).view(np.int64)


def signatures(texts: pd.Series) -> pd.DataFrame:
    codes, rows = WordCodes(), []
    for text in texts:
        words = words_of(text)
        if not words:
            rows.append((None, 0, None, None))
            continue
        shingles = shingles_of(codes.of(words))
        least = minima(shingles)
        rows.append((xxhash.xxh3_128_digest(b" ".join(words)), len(shingles), band_keys(least), bit_planes(least)))
    return pd.DataFrame(rows, columns=["node", "n_shingles", "bands", "planes"])


def shingle_sets(texts: pd.Series) -> pd.DataFrame:
    codes, rows = WordCodes(), []
    for text in texts:
        words = words_of(text)
        rows.append((xxhash.xxh3_128_digest(b" ".join(words)), shingles_of(codes.of(words)).view(np.int64)))
    return pd.DataFrame(rows, columns=["node", "shingles"])


def estimate(a: str, b: str) -> str:
    """SQL for the similarity of two packed signatures, corrected for chance agreement."""
    words = HASHES // 64
    differing = " + ".join(
        "bit_count(" + " | ".join(f"({a}[{p * words + w}] ^ {b}[{p * words + w}])" for p in range(BITS)) + ")"
        for w in range(words))
    chance = 2.0**-BITS
    return f"((1 - ({differing}) / {HASHES}D - {chance}D) / {1 - chance}D)"


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the candidate pairs (a, b), those whose full shingle sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return (pairs.withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
            .filter(100 * F.col("both") >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - F.col("both")))
            .select("a", "b"))


def links_between(texts: DataFrame, nodes: DataFrame) -> DataFrame | None:
    """Component of every node that is linked with another; None if none is.

    texts: column text, all texts; nodes: node, text_key, bands, planes, one row a node.
    """
    keys = nodes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = store(keys.join(shared, "band"), "band-members")
    # A text that shares many keys lies in the middle of its group and makes a good hub.
    near = store(members.groupBy("node").agg(F.sum("n").alias("near"))
                 .join(nodes.select("node", "text_key", "planes"), "node"), "near-nodes")
    wanted = bounded_broadcast(near.select("text_key").distinct())
    sets = store(texts.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key", "left_semi")
                 .groupBy("text_key").agg(F.first("text").alias("text"))
                 .select(F.pandas_udf(shingle_sets, SHINGLES)("text").alias("s")).select("s.*"), "shingle-sets")
    near, linked, classes = near.drop("text_key"), False, near.select("node", F.col("node").alias("class"))
    for turn in count():
        # The hubs so far have met every member of the smaller groups.
        here = (members.filter(F.col("n") > (HUBS * turn + 1 if turn else 1)).select("band", "node", "n")
                .join(near, "node").join(classes, "node"))
        if turn:
            here = here.join(mixed_groups(here), "band")
        by_place = Window.partitionBy("band").orderBy(F.desc("near"), "node")
        hubs = (here.withColumn("place", F.row_number().over(by_place)).filter(F.col("place") <= HUBS * (turn + 1))
                .filter(F.col("place") > HUBS * turn).groupBy("band")
                .agg(F.collect_list(F.struct("node", "class", "planes")).alias("hubs")))
        links = store(confirmed(alike(here, hubs), sets), "links")
        if links.isEmpty():
            break
        linked, classes = True, joined_classes(links, classes)
    here = here.filter(F.col("n") > HUBS * (turn + 1) + 1)
    here = store(here.join(mixed_groups(here), "band").drop("n", "near"), "large-groups")
    rest = store(here.join(with_possible_links(here, sets), "node").join(sets, "node")
                 .join(nodes.select("node", "bands"), "node"), "mixed-groups")
    links = store(open_links(rest), "links")
    if not links.isEmpty():
        linked, classes = True, joined_classes(links, classes)
    return classes if linked else None


def mixed_groups(members: DataFrame) -> DataFrame:
    """Band keys whose members belong to more than one class."""
    return (members.groupBy("band").agg(F.min("class").alias("lo"), F.max("class").alias("hi"))
            .filter("lo < hi").select("band"))


def alike(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs (a, b) of a member and a hub of its band key that differ in class and may be similar enough."""
    near = F.expr(f"filter(hubs, h -> h.class != class AND {estimate('h.planes', 'planes')} >= {LEAST_ESTIMATE})")
    return (members.join(hubs, "band").select("node", F.explode(F.transform(near, lambda h: h["node"])).alias("hub"))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles by which each member can meet a similar one of another class.

    All sets are put in one order: first the shingles that only one class holds, then
    the others, rarest first. Sets that reach the limit share at least 6/7 of the smaller
    one and 3/4 of the larger one. So the first shingle they share stands before the
    last 3/4 of the larger set, and before the last 6/7 of the smaller one (early).
    """
    held = members.join(sets, "node").select("node", "class", F.explode("shingles").alias("shingle"))
    shared = (held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("lo"), F.max("class").alias("hi"))
              .filter("lo < hi").select("shingle", "n"))
    ordered = (held.join(shared, "shingle").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")))
    limit = SIMILAR_PERCENT
    return (members.join(ordered, "node").join(sets.select("node", F.size("shingles").alias("size")), "node")
            .withColumn("own", F.col("size") - F.size("shared"))
            .withColumn("first", F.expr(f"size - ceil({limit} * size / 100) + 1 - own").cast("int"))
            .withColumn("early", F.expr(f"size - ceil({2 * limit} * size / {100 + limit}) + 1 - own"))
            .filter("first > 0")
            .select("node", "class", "early", F.posexplode(F.slice("shared", 1, F.col("first"))))
            .select("node", "class", (F.col("pos") < F.col("early")).alias("early"), "col.shingle"))


def with_possible_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The nodes that share a rare shingle with a member of another class; no other one can have a link."""
    keys = store(rare_shingles(members.select("node", "class").distinct(), sets), "rare-shingles")
    shared = (keys.groupBy("shingle").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.max("early").alias("early"))
              .filter("early AND lo < hi").select("shingle"))
    return keys.join(shared, "shingle").select("node").distinct()


def open_links(members: DataFrame) -> DataFrame:
    """Links (a, b) between members of different classes that share a band key.

    Two such members are never both in the key's largest class, so it is enough to
    compare those outside it with all. They come in lists with their shingle sets
    and are confirmed in place, under the first key they share: only links leave the
    comparison, never pairs.
    """
    sizes = members.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("shingles")).alias("held"))
    largest = sizes.groupBy("band").agg(F.max_by("class", F.struct("n", "class")).alias("largest"),
                                        (F.sum("held") - F.max_by("held", F.struct("n", "class"))).alias("held"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("held") / LISTED))
    lists = (members.join(largest, "band").filter(F.col("class") != F.col("largest"))
             .groupBy("band", part.alias("part"))
             .agg(F.collect_list(F.struct("node", "class", "bands", "planes", "shingles")).alias("hubs")))
    similar = F.expr(f"""filter(hubs, h -> h.class != class AND {estimate('h.planes', 'planes')} >= {LEAST_ESTIMATE}
        AND array_intersect(h.bands, bands)[0] = band
        AND {100 + SIMILAR_PERCENT} * size(array_intersect(h.shingles, shingles))
            >= {SIMILAR_PERCENT} * (size(h.shingles) + size(shingles)))""")
    return (members.join(lists, "band").select("node", F.transform(similar, lambda h: h["node"]).alias("hubs"))
            .filter(F.size("hubs") > 0).select("node", F.explode("hubs").alias("hub"))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def joined_classes(links: DataFrame, classes: DataFrame) -> DataFrame:
    """The class of every node after new links; only the classes that these join are looked at."""
    for side in "ab":
        links = links.join(classes.select(F.col("node").alias(side), F.col("class").alias(f"class_{side}")), side)
    joined = linked_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    joined = joined.select(F.col("node").alias("class"), "component")
    return store(classes.join(joined, "class", "left").select("node", F.coalesce("component", "class").alias("class")),
                 "classes")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, class, component_id, kept.

    class names the texts linked with each other, component_id is the smallest
    doc_id among their documents, and kept marks the documents that carry it.
    Documents without words (null, empty, blank) have no class and are kept as
    they are. A null doc_id never is a component_id unless the class has no other.
    Rows repeated with the same doc_id are all marked kept. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    signed = store(texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.pandas_udf(signatures, SIGNATURE)("text").alias("s"))
                   .select("doc_id", "text_key", "s.*"), "signatures")
    nodes = (signed.filter("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("least_id"), F.first(F.struct("text_key", "bands", "planes")).alias("s"))
             .select("node", "least_id", "s.*"))
    nodes = store(nodes, "nodes")
    classes = links_between(texts.select("text"), nodes)
    named = nodes.select("node", "least_id")
    if classes is None:
        named = named.select("node", F.col("node").alias("class"), F.col("least_id").alias("component_id"))
    else:
        named = named.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        least = named.groupBy("class").agg(F.min("least_id").alias("component_id"))
        named = named.join(least, "class").select("node", "class", "component_id")
    return (signed.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "text_key", "n_shingles", "class", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each class, columns unchanged.

    The row with the smallest doc_id stays; rows that repeat it exactly are
    reduced to one. Documents without words all stay.
    """
    rows = store(near_duplicate_classes(docs).filter(F.col("class").isNotNull()), "near-duplicate-classes")
    several = rows.filter("kept").groupBy("class").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("class")
    # Most documents are kept and unique: only the others are looked up.
    fate = (rows.join(several.withColumn("again", F.lit(True)), "class", "left")
            .filter("NOT kept OR again").select("doc_id", "text_key", "kept", "class").distinct())
    fate = bounded_broadcast(store(fate, "near-duplicate-fates").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
        F.col("kept").alias("__kept"), F.col("class").alias("__class")))
    marked = docs.join(fate, docs["doc_id"].eqNullSafe(fate["__id"]) & (F.xxhash64(docs["text"]) == fate["__key"]), "left")
    unique = marked.filter("__kept IS NULL").select(docs.columns)
    if several.isEmpty():
        return unique
    repeated = marked.filter("__kept").dropDuplicates(["__class"]).select(docs.columns)
    return unique.unionByName(repeated)
