import os

import pytest

from rosterflow.sources.tables import read_table

#: Made-up rows with every oddity that jobs have to stand: nulls, repeats, blanks, clashing columns.
ODD_ROWS = [
    (1, None, "en", "web", 0, "x"), (None, "", "en", None, 0, "x"), (2, "   \n\t ", None, "web", 5, None),
    (3, "one two three", "en", "", 13, "x"), (3, "one two three", "en", "", 13, "x"), (3, "One  TWO\nthree", "en", "a", 14, "x"),
    (None, "one two three four five six", "fr", None, 27, "x"), (None, "one two three four five six", "fr", None, 27, "x"),
    (4, "é ß 日本語 \U0001F600 ́x <|endoftext|> it's a<|startoftext|>b", "en", "web", 40, "x"),
    (5, "word " * 30_000, "en", "web", 150_000, "x"), (6, "A" * 70_000, "en", "web", 70_000, "x"),
]
ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


@pytest.fixture(scope="session")
def docs(spark, sf01):
    return read_table(spark, sf01, "documents")


@pytest.fixture(scope="session")
def labels(spark, sf01):
    return read_table(spark, sf01, "labels")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
