"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, data_dir)``.  All but the last return
the columns of ``docs``; ``run`` writes every result to the shared checkpoint
folder and hands it to the next stage.

Null and empty texts are rejected by the quality rules.  Repeated rows are
near duplicates of each other, of which one stays, and an empty table gives no
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import line_dedup, packing, quality_classifier, quality_rules, simhash
from switchyard.llm.pretokens import tokenizer_file
from switchyard.llm.storage import materialise


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``."""
    ids = kept.select(F.col("doc_id").alias("_kept"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike text of any known language."""
    return only(docs, quality_rules.quality_verdicts(docs).filter("kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality.

    It learns from all labelled documents, also those an earlier stage
    dropped: they are most of its bad examples.
    """
    read = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet")
    scores = quality_classifier.quality_scores(docs, read("labels"), examples=read("documents"))
    return only(docs, scores.filter("predicted = 1"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line, exactly or up to one word; every document stays."""
    return (line_dedup.deduplicate_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return only(docs, simhash.near_duplicate_groups(docs).filter("doc_id = component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
