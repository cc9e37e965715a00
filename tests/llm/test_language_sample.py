"""Training documents for language identification, and the texts that it rejects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from skillpulse.llm import language


def test_model_does_not_depend_on_the_parts_of_a_language(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    monkeypatch.setattr(language, "TRAINING_DOCS", 10)
    models = []
    for parts in (1, 256):
        monkeypatch.setattr(language, "LANGUAGE_PARTS", parts)
        models.append(language.fit_languages(docs, F.lit(True)))
    one, many = models
    assert list(one.languages) == list(many.languages)
    assert np.allclose(one.idf, many.idf)
    assert np.allclose(one.centroids, many.centroids, atol=1e-5)


def test_languages_that_were_not_learned_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and n_chars >= 300")
    held = F.col("doc_id") % 3 == 1
    model = language.fit_languages(docs, ~held & (F.col("lang") != "de"))
    accepted = F.avg(F.col("accepted").cast("int"))
    texts = docs.where(held).select("lang", F.explode(F.array("text", F.substring("text", 1, 40))).alias("text"))
    found = language.identify_languages(texts, model).groupBy((F.col("lang") == "de").alias("new"), (F.length("text") > 40).alias("whole")).agg(accepted.alias("part"))
    part = {(r["new"], r["whole"]): r["part"] for r in found.collect()}
    assert part[True, True] < 0.1
    assert part[False, True] > 0.97 and part[False, False] > 0.97, part
