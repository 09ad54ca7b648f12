import random
import re
from collections import Counter

import pytest

from rosterflow.llm.quality_rules import judged
from tests.llm.conftest import texts_of


def expected(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_counts_match_plain_ones(which, request):
    docs = request.getfixturevalue(which)
    rows = judged(docs).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((doc_id, *expected(text)) for doc_id, text in texts_of(docs))
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_clean_documents_stay_and_junk_goes(docs, labels):
    rows = judged(docs).filter("NOT base_failed").join(labels, "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.4 * len(bad)


def test_a_small_source_is_not_judged_by_a_large_one(spark):
    # Made-up texts: one source has short words, a much smaller one long words, and one text in it is junk.
    rng = random.Random(3)
    text = lambda size: " ".join("".join(rng.choices("abcdefghij", k=size + rng.randrange(2))) for _ in range(80))
    rows = [(i, "en", "large", text(4)) for i in range(1000)] + [(i, "en", "small", text(9)) for i in range(1000, 1040)]
    rows.append((1040, "en", "small", text(40)))
    kept = {r["doc_id"]: r["kept"] for r in judged(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()}
    assert [i for i, k in kept.items() if not k] == [1040]


def test_no_documents(docs):
    assert judged(docs.limit(0)).collect() == []
