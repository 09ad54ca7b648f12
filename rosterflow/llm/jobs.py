"""Jobs over the text tables of a data folder, one function of (spark, data_dir) each.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (fingerprints, licenses, mixing, near_duplicates, packing, prefix_trie, pseudo_likelihood,
                            quality, quality_rules, secrets, sentence_pieces, target_sampling, token_counts)
from rosterflow.session import store
from rosterflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return licenses.license_summary(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: numbers by base kind, all places, and a digest of the base ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base = [rule.kind for rule in secrets.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find_secrets(docs).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest doc_id."""
    return (near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and the next document."""
    return fingerprints.fingerprints(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    sizes = store(mixing.document_sizes(read_table(spark, data_dir, "documents")), "document-sizes")
    return mixing.mixture(sizes).select("doc_id", "size", "source_size", "target",
                                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return pseudo_likelihood.log_probabilities(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return sentence_pieces.round_trips(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and a tenth drawn by it."""
    drawn = target_sampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all beginnings that conversations share once their branches are rebuilt."""
    return prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations")).drop("turn")
