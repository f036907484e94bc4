"""Named corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes (spark, folder) and covers every row and whole text.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflows.llm.contamination import find_contamination
from tradeflows.llm.exact_dedup import exact_duplicates
from tradeflows.llm.language import learn_dictionaries, predict_language
from tradeflows.llm.personal_data import BASE_KINDS, KINDS, find_personal_data
from tradeflows.llm.pieces import decode_pieces, encode_pieces
from tradeflows.llm.quality import learn_quality, quality_score
from tradeflows.llm.similar_sets import similar_documents
from tradeflows.llm.token_files import read_tokens, write_tokens
from tradeflows.llm.url_filter import RULE_SCHEMA, filter_urls
from tradeflows.llm.vector_codes import compress_vectors
from tradeflows.runtime import shared_dir, small_side

# Ends each document in stored token ids.
END_ID = 2

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = _documents(spark, folder).select("doc_id", "text", encode_pieces(model)("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                          decode_pieces(model)("ids").eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _documents(spark, folder)
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return predict_language(docs, dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "margin", "accepted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_duplicates(_documents(spark, folder))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.85 of their 4-word shingles."""
    return similar_documents(_documents(spark, folder), words=4, percent=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by url rules and its aliases."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(URL_RULES, RULE_SCHEMA))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to token files and read back."""
    out = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex[:12]}"
    files = write_tokens(_documents(spark, folder), out, tokenizer_file("byte_bpe_50k.json").decode(), END_ID)
    return read_tokens(files, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of those that are not held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""
    def listed(kinds: tuple[str, ...]) -> Column:
        chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(_documents(spark, folder)).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, with the number of words changed."""
    return find_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding, its error, and the error summed over all embeddings of its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(small_side(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
