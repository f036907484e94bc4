"""Prepares a document table for training, in stages that each read what the one before kept.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder of Parquet tables, drops junk, copies, near copies and documents with
benchmark passages, and returns the SentencePiece ids of the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflows.llm.contamination import drop_contaminated
from tradeflows.llm.exact_dedup import drop_exact_duplicates
from tradeflows.llm.jobs import tokenizer_file
from tradeflows.llm.pieces import encode_pieces
from tradeflows.llm.quality import keep_good_texts, learn_quality
from tradeflows.llm.similar_sets import drop_similar
from tradeflows.runtime import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text passes the quality model learned from ``labels``."""
    return keep_good_texts(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal without white space."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by a Jaccard similarity of 0.8 over 5-word shingles."""
    return drop_similar(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` occurs."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, n_pieces`` of every document."""
    encoded = docs.select("doc_id", encode_pieces(tokenizer_file("piece_bpe_32k.model"))("text").alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the shared checkpoint folder and read back."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
