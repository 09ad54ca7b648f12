import random
import re
from collections import Counter, defaultdict

import pytest

from rosterflow.llm import near_duplicates
from rosterflow.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from tests.llm.conftest import texts_of


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """n_shingles and component of each row, from all pairs that share a shingle."""
    sets = [shingles(t) for _, t in rows]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for held in holders.values() for k, a in enumerate(held) for b in held[k + 1:])
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            parent[root(a)] = root(b)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if sets[i] and doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(root(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(rows)]


def made_up_copies():
    """Families of copies with a few words changed in each, some near the limit."""
    rng, rows = random.Random(4), []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.choice([1, 2, 6, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("which", ["docs", "odd_docs", "made_up"])
def test_classes_equal_those_of_all_pairs(which, spark, request):
    docs = (spark.createDataFrame(made_up_copies(), "doc_id long, text string") if which == "made_up"
            else request.getfixturevalue(which))
    got = near_duplicate_classes(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == Counter(expected(texts_of(docs)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_groups_at_the_limit_lose_no_link(spark, monkeypatch):
    """With one hub a round, most pairs are left to the comparison of what is still open."""
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    monkeypatch.setattr(near_duplicates, "LISTED", 300)
    rng, rows = random.Random(9), []
    for family in range(3):
        base = [f"w{rng.randrange(5000)}" for _ in range(90)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(copy)))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = expected(rows)
    assert len({c for _, _, c in want}) > 6
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Half of each text is the same; every tenth text has a near copy, which must be found."""
    compared = []

    def counting(members, settle=near_duplicates.open_links):
        compared.append(members.select("node").distinct().count())
        return settle(members)

    monkeypatch.setattr(near_duplicates, "open_links", counting)
    rng, rows = random.Random(3), []
    passage = [f"p{i}" for i in range(150)]
    for i in range(3000):
        own = [f"w{rng.randrange(100_000)}" for _ in range(50)]
        rows.append((len(rows), " ".join(passage + own)))
        if i % 10 == 0:
            rows.append((len(rows), " ".join(passage + own[:-1] + ["changed"])))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    near = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] != r["component_id"]}
    assert near == {b: b - 1 for b in range(1, len(rows)) if rows[b][1].endswith("changed")}
    assert len(compared) == 1 and compared[0] < len(rows) / 20


def test_one_row_stays_of_each_class(spark, odd_docs):
    left = without_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    words = Counter(" ".join((r["text"] or "").lower().split()) for r in left.collect())
    assert words.pop("") == 3
    assert set(words.values()) == {1} and len(words) == 5
    assert without_near_duplicates(odd_docs.limit(0)).collect() == []
