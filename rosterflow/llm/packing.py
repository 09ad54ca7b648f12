"""Packing tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the capacity, so how often each occurs states the
whole packing problem in a table of bounded size, whatever the number of
documents. The driver solves that table and Spark gives every piece its place.

Solving starts with the dominance reduction of Martello and Toth: a set of pieces
that fills a sequence at least as well as any other set with the same longest
piece is fixed for good. That leaves a smaller instance, and so on until no set
dominates. Best fit, longest first, packs the rest.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_right
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterflow.llm.ranks import numbered
from rosterflow.llm.words import Memory
from rosterflow.session import store

CAPACITY = 4096
#: Token that ends every document.
END_ID = 1
#: How the tokenizer cuts lower-case text into parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for text that has only Latin letters, digits, ASCII signs and white space.
PARTS = re.compile(r"[a-zß-öø-ɏ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^a-zß-öø-ɏ0-9\x09-\x0D\x20]+")
#: Small letters alone; beyond these, small and capital letters alternate.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
PLAIN = re.compile(r"[\x09-\x0D\x20-~ß-öø-ɏ]*")
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: array<int>>>"


class Run(NamedTuple):
    """Pieces of one length, by number from ``first`` to before ``end``: ``each`` of them
    side by side at ``offset`` in every sequence from ``sequence`` on."""

    length: int
    first: int
    end: int
    sequence: int
    each: int
    offset: int


class Plan:
    """Places for the pieces of each length, in order of their numbers."""

    def __init__(self, capacity: int):
        self.capacity, self.runs, self.sequences = capacity, [], 0
        self.placed = defaultdict(int)

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, sequence: int, n: int, length: int, each: int, offset: int) -> None:
        first = self.placed[length]
        self.placed[length] = end = first + n * each
        self.runs.append(Run(length, first, end, sequence, each, offset))


def best_pair(sizes: list[int], counts: dict[int, int], room: int) -> int:
    """The largest sum of two pieces that fits into ``room``; 0 if none does."""
    best, low, high = 0, 0, bisect_right(sizes, room) - 1
    while low <= high:
        a, b = sizes[low], sizes[high]
        if a + b > room or (low == high and counts[a] < 2):
            high -= 1
        else:
            best, low = max(best, a + b), low + 1
    return best


def dominating_partner(length: int, counts: dict[int, int], sizes: list[int], room: int) -> int | None:
    """The piece that belongs beside ``length`` in some best packing: 0 for none beside it,
    None if no set dominates. ``counts`` and ``sizes`` are without the piece itself."""
    if not sizes or sizes[0] > room:
        return 0
    if counts.get(room):
        return room
    partner = sizes[bisect_right(sizes, room) - 1]
    smallest = [s for s in sizes[:3] for _ in range(min(3, counts[s]))][:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return partner
    if (len(smallest) < 3 or sum(smallest) > room) and best_pair(sizes, counts, room) <= partner:
        return partner
    return None


def fix_dominating_sets(counts: dict[int, int], plan: Plan) -> None:
    """Place the sets that dominate all others with the same longest piece; take them out of ``counts``."""
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                rest = {k: n - (k == length) for k, n in counts.items() if n > (k == length)}
                partner = dominating_partner(length, rest, sorted(rest), plan.capacity - length)
                if partner is None:
                    break
                changed = True
                if partner == length:
                    n = counts[length] // 2
                    plan.put(plan.open(n), n, length, 2, 0)
                    counts[length] -= 2 * n
                else:
                    n = min(counts[length], counts.get(partner, counts[length]))
                    first = plan.open(n)
                    plan.put(first, n, length, 1, 0)
                    counts[length] -= n
                    if partner:
                        plan.put(first, n, partner, 1, length)
                        counts[partner] -= n
                for k in (length, partner):
                    if counts.get(k) == 0:
                        del counts[k]


def best_fit(counts: dict[int, int], plan: Plan) -> None:
    """Longest pieces first, each into the fullest sequence with room for it.

    Sequences with the same room are filled together: the fullest one stays the
    fullest until the length no longer fits, so it takes as many as it can hold.
    """
    capacity, open_at = plan.capacity, defaultdict(list)  # room: runs of (first sequence, how many)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in [r for r in sorted(open_at) if r >= length] + [capacity]:
            if not left:
                break
            each = room // length
            runs = [(plan.open(n), n)] if room == capacity and (n := -(-left // each)) else open_at.pop(room, [])
            for first, n in runs:
                full = min(n, left // each)
                if full:
                    plan.put(first, full, length, each, capacity - room)
                    open_at[room - each * length].append((first, full))
                    left -= full * each
                first, n = first + full, n - full
                if n and left:
                    plan.put(first, 1, length, left, capacity - room)
                    open_at[room - left * length].append((first, 1))
                    first, n, left = first + 1, n - 1, 0
                if n:
                    open_at[room].append((first, n))


def solve(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Places for ``counts[length]`` pieces of every length from 1 to ``capacity``."""
    plan, left = Plan(capacity), {k: n for k, n in counts.items() if n}
    fix_dominating_sets(left, plan)
    best_fit(left, plan)
    return plan


class WordIds(Memory):
    """Token ids of text between spaces, as packed 32-bit numbers, remembered while they fit.

    The tokenizer drops white space and joins nothing across it, so the ids of a text
    are those of its words in a row. In Latin script these are cut further, into the parts
    that the tokenizer encodes one by one, as far fewer of them are new.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core belongs to one task
        self.tokenizer = Tokenizer.from_file(path)
        self.model, rules = self.tokenizer.model, self.tokenizer.to_str()
        self.known_rules = all(json.dumps(r) in rules for r in (SPLIT, "Lowercase", "ByteLevel"))
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        # The model's own signs for the bytes of each letter.
        signs = ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {c: signs.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x250) if PLAIN.fullmatch(chr(c))}

    def of(self, text: str) -> bytes:
        parts = self.cut(text)
        if parts is None:
            parts = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, parts))

    def cut(self, text: str) -> list[str] | None:
        """The parts of a text in Latin script; None for other texts and those with special tokens."""
        low = text.lower()
        if self.known_rules and PLAIN.fullmatch(low) and not self.special.search(text):
            return PARTS.findall(low)
        return None

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self.keep(word, ids)
        return ids

    def encode(self, word: str) -> bytes:
        parts = [word] if self.known_rules and LETTERS.fullmatch(word) and not self.special.search(word) else self.cut(word)
        if parts is None:
            return packed_ids(self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
        if parts == [word]:
            return packed_ids([t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.signs))])
        return b"".join(map(self.__getitem__, parts))


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(tokenizer_file: str, capacity: int, with_ids: bool):
    """UDF: the pieces of at most ``capacity`` ids that a text with its end token is cut into."""
    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        encode, end, out = word_ids(tokenizer_file).of, np.array([END_ID], dtype="<u4").tobytes(), []
        for text in texts:
            ids = encode(text or "") + end
            cuts = [ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
            out.append([{"piece": k, "start": k * capacity, "length": len(c) // 4, "ids_crc32": zlib.crc32(c),
                         "ids": np.frombuffer(c, dtype="<i4") if with_ids else None} for k, c in enumerate(cuts)])
        return pd.Series(out)
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all texts into few sequences of at most ``capacity`` tokens.

    A document is its token ids and one end token; a null or empty text is the end
    token alone. Only documents over the capacity are cut. Returns a row per piece:
    doc_id, piece, start (ids of the document before it), length, ids_crc32 (of the
    ids as unsigned little-endian 32-bit numbers), sequence_id and offset, its place
    there; sequences have no gaps. With ``with_ids``, ids holds the token ids.
    Repeated rows are packed each; a null doc_id is carried along.
    """
    cut = docs.select("doc_id", F.explode(token_pieces(tokenizer_file, capacity, with_ids)("text")).alias("p"))
    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    pieces = store(cut.select("doc_id", *[F.col(f"p.{c}") for c in columns]), "token-pieces")
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in solve(counts, capacity).runs],
        "length long, first long, end long, sequence long, each long, at long")
    placed = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"]).join(F.broadcast(runs), "length")
    since = F.col("number") - F.col("first")
    return (placed.filter((since >= 0) & (F.col("number") < F.col("end")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(since / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + since % F.col("each") * F.col("length")).alias("offset"), *["ids"] * with_ids))


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, doc_ids and ids in order, of pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids")))
