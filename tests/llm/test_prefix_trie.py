import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from rosterflow.llm import prefix_trie
from rosterflow.sources.tables import read_table


def plain_trie(rows):
    """The same trie from texts that are rebuilt in full."""
    own = defaultdict(list)
    for r in rows:
        if r["conv_id"] is not None:
            own[r["conv_id"]].append(((r["turn"] is not None, r["turn"]), r["role"] or "", r["text"] or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        built[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    members = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members[tuple(built[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[n] for n in children[node])
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in m if len(built[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def result(conversations):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:8]) for r in prefix_trie.prefix_trie(conversations).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_trie_of_rebuilt_texts(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 3)  # small blocks, so that conversations span several
    conversations = read_table(spark, os.path.join(data_root, folder), "conversations")
    assert result(conversations) == plain_trie(conversations.collect())


def test_made_up_conversations_with_common_starts_and_gaps(spark):
    rows = [(c, t, "user", f"say {t // (1 + c % 3)}") for c in range(0, 60) for t in range(c % 12) if c % 10 != 5]
    rows += [(70, None, None, None), (70, None, "user", ""), (None, 1, "user", "lost"), (71, 5, "user", "x"), (71, 5, "user", "x")]
    rows += [(c, 1, "user", "the same") for c in range(100, 140)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert result(table) == plain_trie(table.collect())
    assert result(table.limit(0)) == []


def test_hashing_starts_anew_when_beginnings_are_mixed_up(spark, monkeypatch):
    rows = [(c, t, "user", f"turn {c} {t}") for c in range(12) for t in range(6)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    seeds, hashed = [], prefix_trie.hashed_turns

    def poor_at_first(turns, base):
        seeds.append(base)
        good = hashed(turns, base)
        return good if len(seeds) > 1 else good.withColumns({f"h{k}": good["at"] for k in range(3)})
    monkeypatch.setattr(prefix_trie, "hashed_turns", poor_at_first)
    assert result(table) == plain_trie(table.collect()) and len(seeds) == 2
