"""The trie of conversations that share beginnings, and what storing each turn once saves.

Conversations branch: each is rebuilt from the first turns of a base conversation and its
own later turns. No text is rebuilt for that. Every turn is stored once under its place;
the running hashes of a conversation's turns are elements of a group (sums of turn codes
times powers of a fixed base, modulo a prime), so the hash of any rebuilt beginning follows
from the hash of the base's head and that of a stretch of own turns.

Beginnings of equal depth and hash are one node of the trie. By induction they are equal
turn by turn if the last turns of each group are, which is checked on the codes of the
stored turns; should a group fail, all is hashed anew with another base.

What a node needs to know of its subtree is a sum over the conversations that pass through
it, so no step goes through the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.ranks import in_order
from rosterflow.session import store

#: Primes just below 2^31, so that products of two remainders fit into 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
LONGEST_HEAD = 8
#: Turns of a conversation, or conversations of a node, that one task takes at once.
BLOCK = 4096
NODE = ["depth", *[f"h{k}" for k in range(len(PRIMES))]]


def five_apart(conv_id: Column) -> Column:
    """The base of a conversation: the one whose number is the multiple of five before its own."""
    return conv_id - F.pmod(conv_id, F.lit(5))


def varied_head(conv_id: Column) -> Column:
    """How many turns come from the base: 0 to 8, by a checksum of the number."""
    return (F.crc32(conv_id.cast("string").cast("binary")) % 9).cast("int")


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to the ``exponent`` (from 0 to below 2^32), modulo ``prime``: a factor for each hexadecimal digit."""
    factors = [F.get(F.array(*[F.lit(pow(base, digit << shift, prime)).cast("long") for digit in range(16)]),
                     F.shiftright(exponent, shift).bitwiseAND(15).cast("int")) for shift in range(0, 32, 4)]
    return reduce(lambda a, b: a * b % prime, factors)


def running_sums(rows: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Replace ``values`` by their sums over the rows of the same ``key`` up to each row by ``at``.

    ``at`` numbers the rows of a key. A key is summed in blocks side by side, and the sums
    of whole blocks are added.
    """
    rows = rows.withColumn("__block", F.floor(F.col(at) / BLOCK))
    before = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(key, "__block").agg(*[F.sum(v).alias(f"__{v}") for v in values])
            .select(key, "__block", *[F.coalesce(F.sum(f"__{v}").over(before), F.lit(0)).alias(f"__{v}") for v in values]))
    inside = Window.partitionBy(key, "__block").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumns({v: F.sum(v).over(inside) for v in values}).join(sums, [key, "__block"])
            .withColumns({v: F.col(v) + F.col(f"__{v}") for v in values}).drop("__block", *[f"__{v}" for v in values]))


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Turns by conversation and place (from 0), with codes and size in place of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("code"),
                                 F.xxhash64(F.lit(1), text, role).alias("check"), F.octet_length(text).cast("long").alias("bytes"))
    placed = in_order(turns, ["conv_id", "turn", "role", "code"])
    first = placed.groupBy("conv_id").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("turns"))
    return (placed.join(first, "conv_id")
            .select("conv_id", (F.col("number") - F.col("first")).alias("at"), "code", "check", "bytes", "turns"))


def hashed_turns(turns: DataFrame, base: int) -> DataFrame:
    """Add to each turn the hashes of its conversation up to and with it."""
    terms = {f"h{k}": F.pmod(F.xxhash64("code", "check", F.lit(k)), F.lit(p)) * power(base, F.col("at"), p) % p for k, p in enumerate(PRIMES)}
    sums = running_sums(turns.withColumns(terms), "conv_id", "at", list(terms))
    return sums.withColumns({f"h{k}": F.col(f"h{k}") % p for k, p in enumerate(PRIMES)})


def rebuilt_beginnings(turns: DataFrame, base_of, head_of, base: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, down to the empty one: conv_id, its
    length, depth and hashes, with code, check, bytes and place of the last turn."""
    hashes = [f"h{k}" for k in range(len(PRIMES))]
    last = ["code", "check", "bytes"]
    early = F.filter(F.array_sort(F.collect_list(F.when(F.col("at") < LONGEST_HEAD, F.struct("at", *hashes, *last)))), lambda t: t.isNotNull())
    own = turns.groupBy("conv_id").agg(F.max("turns").alias("turns"), early.alias("own"))  # at most eight turns each
    bases = own.select(F.col("conv_id").alias("base_id"), F.col("own").alias("head"))
    plan = (own.withColumns({"base_id": base_of(F.col("conv_id")), "cut": head_of(F.col("conv_id"))}).join(bases, "base_id", "left")
            .withColumn("head", F.slice(F.coalesce("head", F.array().cast(own.schema["own"].dataType)), F.lit(1), F.col("cut")))
            .withColumn("taken", F.size("head"))
            .withColumn("length", F.col("taken") + F.greatest(F.col("turns") - F.col("cut"), F.lit(0))))
    none = {c: F.lit(0).cast("long") for c in [*hashes, *last]}
    at_end = lambda turn, n, name: F.coalesce(F.when(n > 0, F.get(turn, n - 1)[name]), F.lit(0))

    heads = (plan.select("conv_id", "length", "base_id", F.explode("head").alias("t"))
             .select("conv_id", "length", (F.col("t.at") + 1).alias("depth"), *[F.col(f"t.{c}").alias(c) for c in [*hashes, *last]],
                     F.struct(F.col("base_id").alias("conv_id"), F.col("t.at").alias("at")).alias("turn")))
    empty = plan.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), *[v.alias(c) for c, v in none.items()],
                        F.lit(None).cast(heads.schema["turn"].dataType).alias("turn"))
    # Hash of the base's head, and of the own turns that are left out, of conversations that go on after the head.
    joints = plan.filter("turns > cut").select("conv_id", "length", "cut", "taken",
                                               *[at_end(F.col("head"), F.col("taken"), h).alias(f"head_{h}") for h in hashes],
                                               *[at_end(F.col("own"), F.col("cut"), h).alias(f"left_{h}") for h in hashes])

    def joined(k: int, p: int) -> Column:
        # Own turns move up where the base has fewer turns than asked for: divide by a power of the base.
        moves = F.array(*[F.lit(pow(base, -n, p)).cast("long") for n in range(LONGEST_HEAD + 1)])
        stretch = F.pmod(F.col(f"h{k}") - F.col(f"left_h{k}"), F.lit(p)) * F.get(moves, F.col("cut") - F.col("taken")) % p
        return (F.col(f"head_h{k}") + stretch) % p

    tails = (turns.drop("turns").join(joints, "conv_id").filter("at >= cut")
             .select("conv_id", "length", (F.col("taken") + F.col("at") - F.col("cut") + 1).alias("depth"),
                     *[joined(k, p).alias(f"h{k}") for k, p in enumerate(PRIMES)], *last, F.struct("conv_id", "at").alias("turn")))
    return empty.unionByName(heads).unionByName(tails)


def digest_lists(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists in a row, comma-joined; a node's rows follow each other in order."""
    node, digest, done = None, None, []
    for batch in chunks:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*[d[:-1] for d in done])] + [pa.array([d[-1] for d in done])],
                                         [*NODE, "ends_sha256"]) if done else pa.RecordBatch.from_pylist([], DIGESTS)
        done = []
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in node] + [pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])


DIGESTS = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])


def end_digests(beginnings: DataFrame) -> DataFrame:
    """Per node, the digest of the conversations that end there, in ascending order.

    Their numbers are joined by ranges first, so a task that digests the ends of a common
    conversation reads few rows and holds one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = (beginnings.filter("depth = length").withColumn("range", F.floor(F.col("conv_id") / BLOCK))
              .groupBy(*NODE, "range").agg(ids.alias("ids")))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "range")
            .mapInArrow(digest_lists, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string"))


def prefix_trie(conversations: DataFrame, base_of=five_apart, head_of=varied_head, seed: int = 1_000_003) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations, from the empty one on.

    ``base_of`` and ``head_of`` map the column conv_id to its base conversation and the number
    of turns taken from it, at most LONGEST_HEAD; a missing base gives none. Turns stand in
    order of turn, nulls first, then role; null roles and texts count as empty. Repeated rows
    are turns of their own. Rows without conv_id are left out. No conversations give no nodes.

    conv_id is the smallest conversation that starts so, and turn tells where the last turn is
    stored: conversation and place there. n_convs counts conversations, n_children the nodes one
    turn longer, n_leaves the nodes below (or itself) without children. saved_tokens adds up,
    over the node and all below, the bytes of each last turn that need not be stored again.
    """
    turns = store(stored_turns(conversations.filter("conv_id IS NOT NULL")), "turns")
    beginnings = store(rebuilt_beginnings(hashed_turns(turns, seed), base_of, head_of, seed), "beginnings")
    nodes = store(beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("deepest"),
        ((F.min("code") != F.max("code")) | (F.min("check") != F.max("check"))).alias("mixed")), "nodes")
    if not nodes.filter("mixed").isEmpty():
        return prefix_trie(conversations, base_of, head_of, seed + 2)

    # What a conversation owns, nodes of which it is the smallest member, is the last stretch of its path.
    path = store(beginnings.join(nodes.drop("mixed"), NODE).withColumn("own", F.col("owner") == F.col("conv_id"))
                 .withColumn("saved", F.when(F.col("own"), (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)), "paths")
    owned = path.groupBy("conv_id").agg(
        F.min(F.when(F.col("own"), F.col("depth"))).alias("own_from"), F.sum("saved").alias("all_saved"),
        F.max(F.when(~F.col("own"), F.struct("depth", "owner"))).alias("above"),
        F.max((F.col("own") & (F.col("depth") == F.col("deepest"))).cast("long")).alias("leaf"))
    saved = running_sums(path.select("conv_id", "depth", F.col("saved").alias("saved_to")), "conv_id", "depth", ["saved_to"])
    path = path.join(owned, "conv_id").join(saved, ["conv_id", "depth"])
    parent = F.when(F.col("depth") > F.col("own_from"), F.col("conv_id")).otherwise(F.col("above.owner"))
    summed = path.groupBy(*NODE).agg(
        F.min("owner").alias("conv_id"), F.max(F.when(F.col("own"), parent)).alias("parent_conv_id"),
        F.max(F.when(F.col("own"), F.col("turn"))).alias("turn"), F.max("n_convs").alias("n_convs"),
        F.sum(((F.col("depth") + 1 >= F.col("own_from")) & (F.col("depth") < F.col("length"))).cast("long")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("all_saved") - F.col("saved_to") + F.col("saved")).alias("saved_tokens"))
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return (summed.join(end_digests(beginnings), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", ends.alias("ends_sha256"), "turn"))
