import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rosterflow.llm.token_counts import PieceCounter, token_counts, vocabulary
from tests.llm.conftest import texts_of


def plain_tokenizer(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(s for _, s in pieces)), *pieces], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    return tokenizer


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_counts_equal_those_of_the_tokenizer(which, request, tokenizers_dir):
    docs, path = request.getfixturevalue(which), os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    known = list(vocabulary(path))
    tokenizer, pieces = plain_tokenizer(known), {p for p, _ in known}

    def count(text):
        encoded = tokenizer.encode(text)
        return sum(1 if t in pieces else len(t.encode()) for t in encoded.tokens)

    got = sorted((r["doc_id"] or -1, r["n_tokens"]) for r in token_counts(docs, path).collect())
    assert got == sorted((doc_id or -1, count(text)) for doc_id, text in texts_of(docs))


@pytest.mark.parametrize("scores", [(-1.0, -1.0, -2.0, -1.0, -3.0, -2.0, -2.0), (-2.0, -1.0, -3.0, -4.0, -4.0, -1.0, -3.0)])
def test_ties_and_unknown_characters(scores):
    pieces = list(zip(["▁", "a", "b", "ab", "▁ab", "ba", "▁a"], scores))
    counter, tokenizer = PieceCounter(pieces, bytes_for_unknown=False), plain_tokenizer(pieces)
    for text in ["abab", "aabb abba", "xy", "axyb xx", "bbbababa", "é", ""]:
        assert counter.count(text) == len(tokenizer.encode(text).tokens), text
