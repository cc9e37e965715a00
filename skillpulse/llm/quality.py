"""Document quality by logistic regression over hashed word n-grams.

Words, numbers and runs of signs are hashed alone and in pairs; a feature's value is its share
of the document's n-grams, so a score is a sparse dot product whatever the length. Training
follows the regularised leader: each coordinate keeps its summed gradient and has a step size
of its own, and weak ones stay at exactly zero.

The model learns from a bounded sample of labelled documents; every document is scored whole.
Defined results: null and empty texts get the score of the bias alone; null labels are not
learned from; an empty table gives an empty result, and without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.text_arrays import row_blocks, splitter, text_bytes

#: Weights of the model, one per hash value; the last one is the bias.
DIMENSIONS = 1 << 18
#: Labelled documents that are learned from, at most.
TRAINING_DOCS = 8000
EPOCHS = 3
#: Shares of n-grams are small numbers; this brings them to the range that step sizes suit.
SCALE = 30.0


def ngrams(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed word n-grams of texts, and how many each text has.

    A pair of equal words counts as one and the same n-gram for all words, as repetition is
    what tells there.
    """
    filled = np.unique(edges[:-1][edges[1:] > edges[:-1]])
    if not filled.size:
        return np.zeros(0, np.int64), np.zeros(edges.size - 1, np.int64)
    starts = splitter().split(data, filled)
    bounds = np.append(starts, data.size)
    keys = splitter().hashes(data, bounds)
    # " word" and "word" are one word
    blank = (data[starts] == 0x20) & (np.diff(bounds) > 1)
    inner = np.flatnonzero(blank)
    if inner.size:
        pairs = np.stack([starts[inner] + 1, bounds[inner + 1]], 1).ravel()
        keys[inner] = splitter().hashes(data, np.append(pairs, data.size))[::2]
    row = np.searchsorted(edges, starts, side="right") - 1
    same = row[1:] == row[:-1]
    twice = np.where(keys[1:] == keys[:-1], np.uint64(7), keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:])[same]
    features = np.concatenate([keys, twice])
    rows = np.concatenate([row, row[1:][same]])
    order = np.argsort(rows, kind="stable")
    index = (features[order] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int64) % (DIMENSIONS - 1)
    return index, np.bincount(rows, minlength=edges.size - 1)


def train(samples: list[tuple[np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Follow the regularised leader through documents given as (n-grams, label)."""
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    weigh = lambda i: np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))
    prepared = []
    for index, label in samples:
        distinct, counts = np.unique(index, return_counts=True)
        prepared.append((np.append(distinct, DIMENSIONS - 1), np.append(counts * SCALE / max(1, index.size), 1.0), label))
    for _ in range(EPOCHS):
        for index, value, label in prepared:
            w = weigh(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            step = (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha
            z[index] += gradient - step * w
            n[index] += gradient**2
    return weigh(np.arange(DIMENSIONS)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, learnable: Column, label: str = "quality", key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights learned from at most TRAINING_DOCS labelled documents, picked by a hash of their key."""
    picked = (
        labels.where(learnable & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_DOCS)
    )
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked), "_key")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = []
        for batch in batches:
            data, edges = text_bytes(batch.column("_text"))
            parts = []
            for i, j in row_blocks(edges):
                index, counts = ngrams(data[edges[i] : edges[j]], edges[i : j + 1] - edges[i])
                parts += np.split(index.astype(np.int32), np.cumsum(counts)[:-1])
            samples += zip(batch.column("_key").to_pylist(), parts, batch.column("_label").to_pylist(), strict=True)
        samples.sort(key=lambda x: hash((x[0], 1)))  # the order of arrival differs between runs
        yield pa.RecordBatch.from_arrays([pa.array([train([x[1:] for x in samples]).tobytes()], pa.binary())], names=["weights"])

    found = rows.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(DIMENSIONS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", out: str = "score") -> DataFrame:
    """Add each document's probability of being a good one, from its whole text.

    A column of ``docs`` with the name of ``out`` is replaced.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    position = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            data, edges = text_bytes(batch.column(position))
            linear = np.full(len(batch), w[-1], np.float64)
            for i, j in row_blocks(edges):
                index, counts = ngrams(data[edges[i] : edges[j]], edges[i : j + 1] - edges[i])
                sums = np.concatenate([[0.0], np.cumsum(w[index], dtype=np.float64)])[np.concatenate([[0], np.cumsum(counts)])]
                linear[i:j] += np.diff(sums) * SCALE / np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(linear, -30, 30))))], names=[*batch.schema.names, out])

    schema = docs.select("*").schema.add(out, "double")
    return docs.mapInArrow(score, schema)
