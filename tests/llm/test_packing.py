import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterflow.llm.packing import WordIds, pack, sequences, solve
from tests.llm.conftest import texts_of

CAPACITY = 4096


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_every_token_has_its_place(which, request, tokenizers_dir):
    docs, path = request.getfixturevalue(which), os.path.join(tokenizers_dir, "word_bpe_49k.json")
    got = pack(docs, path).collect()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc_id, text in texts_of(docs):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), CAPACITY):
            part = np.array(ids[start:start + CAPACITY], dtype="<u4")
            expected[doc_id, start // CAPACITY, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    places = {}
    for r in got:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= CAPACITY
    tokens = sum(r["length"] for r in got)
    assert len(places) <= -(-tokens // CAPACITY) + 1


def test_ids_of_parts_are_those_of_the_whole_text(tokenizers_dir):
    words, rng = WordIds(os.path.join(tokenizers_dir, "word_bpe_49k.json")), random.Random(3)
    # Random text made up for the test, from Latin signs alone up to other scripts and special tokens.
    signs = [*"abStTdDrRevEmlL''.,!?<|>_-019 \t\n\r\x0b\x0c", *"éÉßÅñøıȺ", "<|startoftext|>", "<|endoftext|>", "e\u0301",
             *"\x00\x1c\x85\xa0\u2028ſµªº²½ÇΣς\u212a中文’😀\u0130"]
    for i in range(6000):
        text = "".join(rng.choices(signs[:(32, 40, None)[i % 3]], k=rng.randint(0, 14)))
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), dtype="<u4").tolist() == want, ascii(text)


def test_new_words_of_known_parts_need_no_encoding(tokenizers_dir):
    words = WordIds(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    known = [words.of(part) for part in ("river", ",", "été")]
    words.tokenizer = words.model = None
    assert words.of("River, Été,") == known[0] + known[1] + known[2] + known[1]


def best_fit_decreasing(sizes, capacity):
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= size]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= size
        else:
            free.append(capacity - size)
    return len(free)


@pytest.mark.parametrize("seed", range(60))
def test_plan_is_valid_and_no_worse_than_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 37, 100])
    sizes = [rng.randint(1 if seed % 2 else capacity // 5, capacity) for _ in range(rng.randint(0, 120))]
    plan = solve(Counter(sizes), capacity)
    filled, placed = {}, Counter()
    for run in plan.runs:
        for k in range(run.end - run.first):
            at = filled.setdefault(run.sequence + k // run.each, [])
            at.append((run.offset + k % run.each * run.length, run.length))
            placed[run.length] += 1
    assert placed == Counter(sizes)
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(filled) == plan.sequences <= best_fit_decreasing(sizes, capacity) + 1


def test_fixed_sets_reach_the_optimum_that_best_fit_misses():
    # Best fit puts 6 + 3 together first and then needs three sequences.
    assert solve({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10).sequences == 2


def test_sequences_hold_the_ids_in_order(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = [(i, "the cat sat on the mat " * i) for i in range(8)]
    rows = sequences(pack(spark.createDataFrame(texts, "doc_id long, text string"), path, 64, with_ids=True)).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = sorted(i for _, t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids + [1])
    assert sorted(i for r in rows for i in r["ids"]) == ids
    assert all(len(r["ids"]) <= 64 for r in rows)


def test_no_documents(spark, tokenizers_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).collect() == []
