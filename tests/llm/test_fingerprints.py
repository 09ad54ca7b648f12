import hashlib
from collections import Counter

import numpy as np
import pytest

from rosterflow.llm.fingerprints import edited, fingerprint, fingerprints, likeness
from rosterflow.llm.words import WordCodes, words_of
from tests.llm.conftest import texts_of
from tests.llm.test_near_duplicates import shingles


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_and_estimates(docs):
    rows, texts = {r["doc_id"]: r for r in fingerprints(docs).collect()}, dict(texts_of(docs))
    order, errors = sorted(texts), []
    assert sorted(rows) == order
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, following, row = texts[doc_id], texts[after], rows[doc_id]
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        errors += [row["near_edited"] - similarity(text, changed), row["near_next"] - similarity(text, following)]
    assert np.mean(np.abs(errors)) < 0.02 and abs(np.mean(errors)) < 0.01 and np.quantile(np.abs(errors), 0.99) < 0.1
    prints = {}
    assert all(prints.setdefault(texts[i], rows[i]["fingerprint"]) == rows[i]["fingerprint"] for i in order)


def test_odd_documents_in_one_or_many_partitions(odd_docs):
    rows = fingerprints(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert Counter(r["n_chars"] for r in rows) == Counter(len(t) for _, t in texts_of(odd_docs))
    assert fingerprints(odd_docs.limit(0)).collect() == []
    alone = fingerprints(odd_docs.filter("doc_id = 1")).first()
    assert (alone["fingerprint"], alone["near_next"]) == ("", 1.0)


@pytest.mark.parametrize("words", [6, 40, 400, 4000])
def test_filled_bins_keep_the_estimate_unbiased(words):
    rng, codes, errors = np.random.default_rng(words), WordCodes(), []
    for _ in range(60):
        text = " ".join(map(str, rng.integers(0, 10**6, words)))
        changed = edited(text, " ".join(map(str, rng.integers(0, 10**6, words)))) if rng.random() < 0.5 else text + " end"
        errors.append(likeness(*[fingerprint(words_of(t), codes) for t in (text, changed)]) - similarity(text, changed))
    assert abs(np.mean(errors)) < (0.15 if words < 10 else 0.03)
