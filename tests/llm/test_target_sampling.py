import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from rosterflow.llm import target_sampling
from rosterflow.llm.target_sampling import features_of, resampled
from rosterflow.sources.tables import read_table


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_result(docs, target, longest):
    """The same draw, one document after the other."""
    found = [(doc_id, *features(text, longest)) for doc_id, text in docs]
    s, t = Counter(b for *_, bs in found for b in bs), Counter(b for text in target for b in features(text, longest)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, words, bs in found:
        weight = sum(map(gain, bs)) // len(bs) if bs else 0
        h = doc_id is not None and int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, words, len(bs), weight, score))
    entered = sorted((r for r in rows if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(entered[:len(entered) * 10 // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_equals_a_plain_draw(spark, sf01, docs, odd_docs, longest, monkeypatch):
    monkeypatch.setattr(target_sampling, "BLOCK_BYTES", 50_000)
    benchmark = read_table(spark, sf01, "benchmark")
    target = [r["text"] for r in benchmark.collect()]
    for table in (docs.select("doc_id", "text"), odd_docs):
        want = plain_result([(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()], target, longest)
        got = [tuple(r) for r in resampled(table, benchmark, longest).collect()]
        assert sorted(got, key=str) == want


def test_empty_tables(odd_docs):
    assert resampled(odd_docs.limit(0), odd_docs).collect() == []
    assert len(resampled(odd_docs, odd_docs.limit(0)).collect()) == odd_docs.count()


def test_runs_do_not_cross_texts():
    words, buckets, ends = features_of(pa.array(["a b", None, "c", "", "!d! E"]), 2)
    assert words.tolist() == [2, 0, 1, 0, 2] and ends.tolist() == [3, 3, 4, 4, 7]
    assert sorted(buckets[4:].tolist()) == sorted(zlib.crc32(x) % 10_000 for x in (b"d", b"e", b"d e"))
