"""Each operator applied to its whole table with production settings.

Every function takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.llm import (
    bpe, fingerprints, html_text, language, neighbours, packing, phrases, quality, repeats, sharding, shingles, vector_codes, vector_search,
)
from skillpulse.sources.tables import broadcast_if_small

#: Labels whose errors are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_LABELS = 500_000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards, and in 17."""
    return sharding.assign_shards(_table(spark, root, "documents"), sharding.topology(16), sharding.topology(17))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.digest_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def _fold(key: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id's digits, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned without the held-out fifth."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    weights = quality.fit_quality(docs, _table(spark, root, "labels"), _fold("doc_id", 5) != 0)
    return quality.score_quality(docs, weights).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned without the held-out third."""
    docs = _table(spark, root, "documents")
    model = language.fit_languages(docs, _fold("doc_id", 3) != 1)
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sketch, compared with an edited version and with the next document."""
    return fingerprints.fingerprint_documents(_table(spark, root, "documents"))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near duplicates by five-word n-grams."""
    return shingles.near_duplicates(_table(spark, root, "documents"))


def trim_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses as strings of 50 bytes that an earlier document has."""
    return repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and component at a cosine of 0.93."""
    return neighbours.near_vectors(_table(spark, root, "embeddings"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    found = phrases.collocations(phrases.count_phrases(_table(spark, root, "documents")))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return vector_search.search(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code and its error, with the errors of its label and a digest of the codebooks."""
    codes, books = vector_codes.compress(_table(spark, root, "embeddings"))
    codes = codes.checkpoint()
    labels = broadcast_if_small(codes.groupBy("label").agg(F.sum("error").alias("label_error")), MAX_BROADCAST_LABELS)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return codes.alias("c").join(labels.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
