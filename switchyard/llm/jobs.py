"""Runnable corpus jobs: each takes ``(spark, data_dir)``, a folder of
``<table>.parquet``, and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.llm import (byte_bpe, collocations, line_dedup, ngram_lm, packing, quality_classifier, quality_rules, secret_scan,
                            simhash, topk_search, warc)
from switchyard.llm import token_counts as counts
from switchyard.llm.pretokens import tokenizer_file


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return counts.token_counts(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and bytes."""
    return byte_bpe.round_trip_digests(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_classifier.quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every 50th vector id."""
    vectors = topk_search.quantised(read(spark, data_dir, "embeddings"))
    return topk_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with repeated payloads stored once."""
    return warc.archive_round_trip(read(spark, data_dir, "pages"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or up to one word."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a trigram model of the corpus."""
    return ngram_lm.corpus_scores(read(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and passwords in every document, by pattern and by a network trained on what the patterns found."""
    return secret_scan.finding_digests(secret_scan.find_secrets(read(spark, data_dir, "documents")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of 2 to 5 words that occur together 100 times or more."""
    return collocations.collocations(read(spark, data_dir, "documents"))
