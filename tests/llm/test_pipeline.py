"""Every stage of the corpus pipeline, and all of them in a row, on invented documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
PLAIN = "The river runs past {0} old mills, and on day {0} the {0} boats wait there for the tide to turn before they leave for port number {0}."
OTHER = "Eine kleine Stadt mit {0} Häusern liegt am Fluss, und im Jahr {0} wurde dort eine Brücke für {0} Menschen und ihre Tiere gebaut."


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], SCHEMA)


def texts(found):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    english = [(i, PLAIN.format(i * 7919), "en") for i in range(40)]
    german = [(100 + i, OTHER.format(i * 7919), "de") for i in range(40)]
    return english + german


@pytest.fixture()
def folder(spark, rows, scratch):
    table(spark, [*rows, (7, PLAIN.format("sundry"), None), (200, None, "en"), (201, "", None), (None, PLAIN.format("no"), "en")]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_languages(spark, rows):
    found = pipeline.keep_known_languages(spark, table(spark, [*rows, (300, "これは日本語の文章です。" * 5, None), (301, None, "en"), (302, PLAIN.format(77), None)]), "")
    languages = {r["doc_id"]: r["lang"] for r in found.collect()}
    assert languages == {i: lang for i, _, lang in rows} | {302: "en"}


def test_languages_without_labels_and_rows(spark, rows):
    unlabelled = table(spark, [(i, t, None) for i, t, _ in rows])
    assert texts(pipeline.keep_known_languages(spark, unlabelled, "")) == texts(unlabelled)
    assert pipeline.keep_known_languages(spark, unlabelled.limit(0), "").count() == 0


def test_quality_with_and_without_labels(spark, rows, folder, scratch):
    documents = table(spark, rows)
    assert texts(pipeline.keep_good_documents(spark, documents, folder)) == texts(documents)
    spark.createDataFrame([(i, int(i < 100), 0) for i, _, _ in rows], LABELS).write.parquet(f"{scratch}/marked/labels.parquet")
    good = pipeline.keep_good_documents(spark, documents, f"{scratch}/marked")
    assert {r["doc_id"] for r in good.collect()} == set(range(40))
    assert pipeline.keep_good_documents(spark, documents.limit(0), folder).count() == 0


def test_one_of_each_near_duplicate(spark):
    long = " ".join(f"word{i}" for i in range(60))
    found = pipeline.keep_one_of_each(spark, table(spark, [
        (1, long, None), (1, long, None), (2, long, None), (3, long + " more", None),  # copies and a near copy
        (4, "first text under this number", None), (4, "second text under this number", None), (4, "second text under this number", None),
        (5, None, None), (6, "", None), (None, "no number", None),
    ]), "")
    assert texts(found) == [(-1, "no number"), (1, long), (4, "first text under this number"), (4, "second text under this number"), (5, ""), (6, "")]
    assert pipeline.keep_one_of_each(spark, found.limit(0), "").count() == 0


def test_repeated_passages_go_from_the_later_text(spark):
    passage = "This passage of more than fifty bytes stands in two documents, word for word."
    found = pipeline.remove_repeated_passages(spark, table(spark, [(1, "One: " + passage, None), (2, "Two: " + passage + " End.", None), (3, None, None)]), "")
    assert texts(found) == [(1, "One: " + passage), (2, "Two End."), (3, "")]  # the colon before it is repeated too
    assert {r["doc_id"]: r["n_chars"] for r in found.collect()}[1] == len(passage) + 5


def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    packed = {r["doc_id"] for r in pieces}
    assert len(packed) > 50 and 7 in packed
    assert all(r["length"] <= 2048 for r in pieces)


def test_whole_pipeline_on_empty_tables(spark, scratch):
    table(spark, []).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(os.path.join(scratch, "labels.parquet"))
    assert pipeline.run(spark, scratch).count() == 0
