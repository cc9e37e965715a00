"""From raw documents to packed training sequences.

The stages run in order, each over all documents that the one before kept. Between them the
documents are written as Parquet, so a lost executor costs a stage at most. Null and empty texts,
repeated rows, empty tables and missing labels are no special case; each stage says what it does
with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.llm import language, packing, quality, repeats, shingles
from skillpulse.session import work_folder
from skillpulse.sources.tables import broadcast_if_small

#: Documents below this quality score go.
LEAST_QUALITY = 0.3
#: Repeated ids that are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every known language; fill in and correct the others' language.

    Where no document has a language to learn from, all stay as they are.
    """
    model = language.fit_languages(docs, F.lit(True))
    if model is None:
        return docs
    found = language.identify_languages(docs, model, out=("_lang", "_cosine", "_accepted")).where("_accepted")
    return found.withColumn("lang", F.col("_lang")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores low; without labels to learn from all stay."""
    weights = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return quality.score_quality(docs, weights, out="_score").where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Of rows that repeat both id and text one stays. Different texts that share an id are
    documents of their own, as are rows without an id.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_repeats"))
    marked = docs.join(broadcast_if_small(repeated, MAX_BROADCAST_ROWS), "doc_id", "left")
    own = F.when(F.col("_repeats"), -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)).otherwise(F.col("doc_id").cast("long"))
    keyed = marked.withColumn("_key", own)
    groups = shingles.near_duplicates(keyed.select("_key", "text"), key="_key")
    later = groups.where(F.col("_key") != F.col("component_id")).select("_key").distinct()
    kept = keyed.join(later, "_key", "left_anti")
    return kept.where("_repeats is null").select(docs.columns).unionByName(
        kept.where("_repeats").dropDuplicates(["_key"]).select(docs.columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that an earlier document has too; null texts become empty."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens; an empty text is its end token alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
