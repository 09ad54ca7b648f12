import math
import random

import numpy as np
from pyspark.sql import functions as F

from rosterflow.llm import pseudo_likelihood as lm


def test_ordered_texts_score_above_shuffled_ones(spark):
    # Made-up grammar: each word is followed by one of two others.
    rng, rows = random.Random(1), []
    for i in range(3000):
        at, words = rng.randrange(40), []
        for _ in range(120):
            words.append(f"w{at}")
            at = (3 * at + rng.randrange(2)) % 40
        if i % 20 == 0:
            rng.shuffle(words)
        rows.append((i, " ".join(words)))
    got = lm.log_probabilities(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    ordered = [r["mean_log_probability"] for r in got if r["doc_id"] % 20]
    shuffled = [r["mean_log_probability"] for r in got if r["doc_id"] % 20 == 0]
    assert np.mean(ordered) > np.log(1 / 40) + 1
    assert min(ordered) > max(shuffled)


def test_odd_documents(odd_docs):
    rows = lm.log_probabilities(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all((r["n_words"] == 0) == (r["mean_log_probability"] is None) and r["log_probability"] <= 0 for r in rows)
    assert lm.log_probabilities(odd_docs.limit(0)).collect() == []


def test_word_counts_cover_the_corpus(docs):
    words = docs.select(F.sum(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")))).first()[0]
    assert lm.word_counts(docs).agg(F.sum("n")).first()[0] == words


def test_every_word_is_a_training_target_once(monkeypatch):
    seen = []
    monkeypatch.setattr(lm, "train", lambda *args: seen.append((np.flatnonzero(args[4]), np.sort(args[5]))))
    vocabulary = lm.Vocabulary(*[np.zeros(1, dtype=np.int64)] * 4)
    lm.learn(None, None, None, vocabulary, ["a b c d e", None, "f g"], lm.WordCodes(), np.random.default_rng(1))
    assert len(seen) == 1 and len(seen[0][0]) == 7 and np.array_equal(*seen[0])


def test_scores_equal_a_plain_computation():
    rng = np.random.default_rng(5)
    weights, shares = rng.normal(0, 0.3, (lm.ROWS, lm.HIDDEN)), rng.random(lm.CLASSES)
    text = np.array([0, 0, 5, 9, 7000, 5, 0, 0])
    for at in range(2, 6):
        total = [sum(weights[k * lm.CLASSES + text[at + o]][j] for k, o in enumerate([-2, -1, 1, 2])) for j in range(lm.HIDDEN)]
        layer = [1.0] + [math.tanh(x) for x in total[1:]]
        gain = sum(x * w for x, w in zip(layer, weights[4 * lm.CLASSES + text[at]]))
        want = min(0.0, gain + math.log(shares[text[at]]))
        assert math.isclose(lm.log_probability(weights, shares, text, np.array([at]))[0], want, abs_tol=1e-9)


def chains(n, rng):
    """Made-up texts over 2000 words, each of which fixes the next one."""
    after = list(range(2000))
    rng.shuffle(after)
    for _ in range(n):
        at, words = rng.randrange(2000), []
        for _ in range(200):
            words.append(f"w{at}")
            at = after[at]
        yield words


def test_neighbours_predict_each_word_of_a_large_vocabulary(spark):
    rng = random.Random(8)
    texts = list(chains(2500, rng))
    for words in texts[::50]:
        rng.shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["mean_log_probability"] for r in lm.log_probabilities(docs.repartition(2)).collect()}
    ordered, shuffled = [v for k, v in got.items() if k % 50], [v for k, v in got.items() if k % 50 == 0]
    by_count = np.log(1 / 2000)
    assert np.mean(ordered) > by_count + 3.5
    # A shuffled text still holds a few true neighbours by chance, so single ones may pass the score by counts.
    assert np.mean(shuffled) < by_count + 0.2
    assert max(shuffled) + 2 < min(ordered)


def test_probabilities_of_all_words_sum_to_about_one():
    rng, codes = random.Random(8), lm.WordCodes()
    texts = [" ".join(words) for words in chains(1500, rng)]
    words, n = np.unique(lm.codes_of(texts, codes)[0], return_counts=True)
    own = 1 + np.arange(len(words))
    vocabulary = lm.Vocabulary(words, n, own, np.bincount(own, weights=n, minlength=lm.CLASSES))
    weights, squares = lm.untrained()
    lm.learn(weights, squares, np.zeros(lm.ROWS, dtype=np.int64), vocabulary, texts, codes, np.random.default_rng(2))
    row, places, _ = lm.spread(vocabulary.find(lm.codes_of(texts[:5], codes)[0])[0], np.full(5, 200))
    layer = lm.layer_of(weights, lm.used_rows(row, places))
    sums = np.exp(layer @ weights[lm.OUTPUTS:].T) @ vocabulary.shares
    assert 0.5 < np.median(sums) < 1.5


def test_rare_words_are_scored_by_their_own_counts(spark, monkeypatch):
    # Made-up words: 600 that occur often, and in the last two texts the same places hold others.
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(600)}" for _ in range(100)) for _ in range(600)]
    texts += [" ".join(f"{kind}{i}" for i in range(100)) for kind in ("w", "unknown")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["mean_log_probability"] for r in lm.log_probabilities(docs).collect()}
    assert got[600] > got[601] + 3
    # The same when only few counts are sent to the tasks and a join finds the others.
    monkeypatch.setattr(lm, "CARRIED", 300)
    joined = {r["doc_id"]: r["mean_log_probability"] for r in lm.log_probabilities(docs).collect()}
    assert joined[600] > joined[601] + 3 and abs(joined[601] - got[601]) < 0.2
