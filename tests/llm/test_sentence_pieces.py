import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rosterflow.llm.sentence_pieces import Normaliser, PieceEncoder, encode_texts, round_trips
from rosterflow.llm.words import Memory
from tests.llm.conftest import texts_of

#: Made up for the test: spaces of all kinds, marks that normalise, and pieces' own characters.
TEXTS = ["", " ", "   ", "a", "a ", "  a  b ", "▁x▁ ▁", "é é ﬁ Ⅷ ㌔ １２ ｶﾞ", "tab\tline\nend\r\n", "　wide space​",
         "日本語 \U0001F600 text", "<s>not special</s> <0x0A>", "zero\0byte", "Ǻ ½ … ™", "word " * 50]


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("flags", [(True, False, True), (False, True, True), (True, True, False)])
def test_normaliser_equals_the_library(rule, flags):
    prefix, trim, escape = flags
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=prefix, remove_extra_whitespaces=trim, escape_whitespaces=escape)
    own = Normaliser(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in TEXTS:
        plain, sources = own(text)
        assert plain == library.normalize(text), text
        assert len(sources) == len(plain.encode()) + 1 and (np.diff(sources) >= 0).all()


def test_pieces_and_places_equal_the_library(model_file, docs, odd_docs):
    library, own = SentencePieceProcessor(model_file=model_file), PieceEncoder(model_file)
    for text in TEXTS + [t for _, t in texts_of(docs)][:300] + [t for _, t in texts_of(odd_docs)]:
        got, want = own.encode(text), library.encode(text, return_type="proto")
        assert got.ids.tolist() == [p.id for p in want.pieces]
        assert got.starts.tolist() == [p.begin for p in want.pieces] and got.ends.tolist() == [p.end for p in want.pieces]
        assert own.decode(got.ids) == library.decode(library.encode(text))


def test_round_trips_of_odd_and_given_documents(spark, model_file, docs, odd_docs):
    library = SentencePieceProcessor(model_file=model_file)
    for table in (docs, odd_docs):
        want = sorted((str(doc_id), len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                       hashlib.sha256(library.decode(ids).encode()).hexdigest(), len(text.encode()))
                      for doc_id, text in texts_of(table) for ids in [library.encode(text, add_bos=True, add_eos=True)])
        assert sorted((str(r[0]), *r[1:]) for r in round_trips(table, model_file).collect()) == want
    assert round_trips(odd_docs.limit(0), model_file).collect() == []
    kept = encode_texts(odd_docs, model_file, begin=False, end=False)
    assert kept.columns == [*odd_docs.columns, "pieces"]
    assert all(r["pieces"]["ids"] == [] for r in kept.filter("text IS NULL OR text = ''").collect())


def test_memory_stays_within_its_limit():
    memory, learn = Memory(limit=100_000), lambda words: {w: w.encode() for w in words}
    for start in range(0, 5000, 50):
        words = ["again", "x" * 5000] + [f"word{i}" for i in range(start, start + 50)]
        assert memory.joined(words, learn) == "".join(words).encode()
        assert (len(memory) + len(memory.older)) * Memory.ENTRY <= 100_000 and "x" * 5000 not in memory
    assert "again" in memory or "again" in memory.older


def test_results_stay_right_while_the_memory_forgets():
    # Made-up words; the memory has room for a few of them only, or not even for one text.
    asked, rng = [], random.Random(6)

    def learn(words):
        asked.extend(words)
        return {w: f"<{w}>".encode() for w in words}

    for limit in (500, 5_000, 1_000_000):
        memory = Memory(limit, longest=8)
        for _ in range(300):
            words = [f"w{int(rng.paretovariate(0.6))}"[:20] for _ in range(rng.randrange(12))] + ["long" * 5]
            assert memory.joined(words, learn) == "".join(f"<{w}>" for w in words).encode()
            assert (len(memory) + len(memory.older)) * memory.ENTRY <= limit and memory.used <= memory.half
            assert "long" * 5 not in memory
