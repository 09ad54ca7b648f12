import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.licenses import MATCH, find_licenses, license_summary, signature_rules, taken
from tests.llm.conftest import texts_of

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def expected(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if tuple(words[i:i + len(phrase)]) == phrase]
    places = [i for i, _ in starts]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in starts})))


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_phrases_match_a_plain_search(which, request):
    docs = request.getfixturevalue(which)
    found = defaultdict(list)
    for r in license_summary(docs).collect():
        found[r["doc_id"]].append(tuple(r)[1:6])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1
    wanted = defaultdict(list)
    for doc_id, text in texts_of(docs):
        wanted[doc_id].append(expected(text))
    assert {k: sorted(v, key=str) for k, v in found.items()} == {k: sorted(v, key=str) for k, v in wanted.items()}


def test_made_up_statements(spark):
    texts = {
        "Released under the MIT\n -- License, see MIT license.": "mit",
        "xmit license, mit licenses": "",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "GNU General Public License, version 3, or GNU Lesser General Public License version 2.1": "gpl,gpl-3.0,lgpl-2.1",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "plain prose about a summit": "",
    }
    rows = license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(texts.values()))


def test_statements_broken_across_lines(spark):
    texts = {
        "Shared under Creative\nCommons Attribution\n    4.0.": "cc-by-4.0",
        " * Neither the name of the University nor the names of its\n *    contributors may be used to endorse or\n *\n * promote products": "bsd-3-clause",
        "This program is free\r\n    software: you can  redistribute it and/or modify": "gpl",
        "It was released into the public\n# domain.": "public-domain",
        "// Permission is hereby granted, free of charge, to any\n//   person obtaining a copy": "mit",
        "available under CC\n\tBY-SA 4.0": "cc-by-sa-4.0",
        "the public\n#1 domain": "",
    }
    rows = license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(texts.values()))


def test_matches_within_a_surer_one_are_dropped(spark):
    text = "é SPDX-License-Identifier: Apache-2.0 apache license 2.0"
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["licenses"]
    assert [(text[m["start"]:m["end"]], m["label"]) for m in found] == [
        ("apache license", "apache"), ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"), ("apache license 2.0", "apache-2.0")]


def test_rules_are_well_formed():
    rules = signature_rules()
    assert len(rules) > 200
    for rule in rules:
        assert rule.keyword == rule.keyword.lower() and 1 <= rule.priority <= 4
        assert not re.compile(rule.pattern).match("")


def test_overlaps_as_in_a_plain_comparison(spark):
    rng = random.Random(3)
    for _ in range(30):
        spans = [(rng.randint(0, 4), a, a + rng.randint(1, 12), rng.choice("xy")) for a in rng.choices(range(40), k=rng.randint(0, 30))]
        kept = []
        for p, size, a, b, label in sorted((p, a - b, a, b, label) for p, a, b, label in spans):
            if p == 0 or not any(k[2] <= a and b <= k[3] for k in kept):
                kept.append((p, size, a, b, label))
        table = spark.createDataFrame([([(p, a - b, a, b, label) for p, a, b, label in spans],)], f"m array<{MATCH}>")
        assert [tuple(m) for m in table.select(taken(F.col("m"))).first()[0]] == kept


def test_many_matches_in_one_text(spark):
    text = "see the MIT license, or " * 20_000  # made up
    row = license_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_base"], row["first_word"], row["last_word"]) == (20_000, 2, 5 * 19_999 + 2)
