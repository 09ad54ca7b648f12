import re
from collections import Counter, defaultdict

import pytest

from rosterflow.llm.mixing import document_sizes, mixed_documents, mixture


def targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        weights = sum(weight[s] for s in names if s not in full)
        shares = {s: 3 * sizes[s] if s in full else left * weight[s] / weights for s in names}
        over = {s for s in names if s not in full and shares[s] > 3 * sizes[s]}
        if not over:
            return shares
        full |= over


@pytest.mark.parametrize("which", ["docs", "odd_docs", "uneven"])
def test_sources_come_near_their_targets(which, spark, request):
    if which == "uneven":
        rows = [(i, "w " * (i % 50), "big" if i % 10 else f"s{i % 7}") for i in range(3000)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    else:
        docs = request.getfixturevalue(which)
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r["source"]] += len(re.findall("[^\x20\x09-\x0d]+", r["text"] or ""))
    got = mixture(document_sizes(docs)).collect()
    assert len(got) == docs.count()
    wanted, taken, largest = targets(sizes), Counter(), defaultdict(int)
    for r in got:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
        taken[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 2 * largest[source])
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixture(document_sizes(docs.repartition(5))).collect()))


def test_mixed_documents_are_repeated_as_counted(docs, odd_docs):
    counts = Counter()
    for r in mixture(document_sizes(docs)).collect():
        counts[r["doc_id"]] += r["copies"]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(r["count"] for r in mixed.groupBy("doc_id").count().collect()) == pytest.approx(sum(counts.values()), abs=20)
    assert mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixed_documents(odd_docs.limit(0)).collect() == []
