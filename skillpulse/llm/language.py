"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and normalised. The
training texts of each language are clustered, so that its styles get centroids of their own,
and a text takes the language of the centroid with the highest cosine. A text that is much farther
from every centroid than the language's training texts are, cut to a like length, is rejected.

The model learns from a bounded sample per language; every document is classified by its whole
text. Defined results: a null text, or one without letters, is ``und`` with score 0 and is
rejected; null languages are not learned from; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.text_arrays import row_blocks, text_bytes

DIMENSIONS = 4096
#: Training documents of each language, at most.
TRAINING_DOCS = 1500
CENTROIDS = 4
#: A text is rejected below this part of the cosine that all but a hundredth of its language's training texts reach at its length.
REJECT_PART = 0.6
#: Bytes to which training texts are cut for that.
LENGTHS = 2 ** np.arange(2, 12)
BLOCK_ROWS = 256
#: Parts in which a language's training documents are picked first, as one language may hold most rows.
LANGUAGE_PARTS = 256
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    least: np.ndarray  # by language and length


def _letters() -> np.ndarray:
    """Lower-cases ASCII and turns all but letters into blanks; other bytes stay."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for a in range(26):
        table[[0x41 + a, 0x61 + a]] = 0x61 + a
    return table


LETTERS = _letters()


def count_ngrams(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A row of hashed counts of letter pairs and triples for each text."""
    rows = edges.size - 1
    plain = LETTERS[data]
    if plain.size < 3:
        return np.zeros((rows, DIMENSIONS), np.float32)
    capital = np.flatnonzero((plain[:-1] == 0xC3) & (plain[1:] >= 0x80) & (plain[1:] <= 0x9E)) + 1
    plain[capital] += 0x20
    wide = plain.astype(np.uint32)
    pair = wide[:-1] * np.uint32(0x9E3779B1) ^ wide[1:] * np.uint32(0x85EBCA77)
    triple = (pair[:-1] * np.uint32(3) ^ wide[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    pair = pair * np.uint32(0x165667B1) >> np.uint32(20)
    row = np.repeat(np.arange(rows, dtype=np.int32), np.diff(edges)) * DIMENSIONS
    out = np.zeros(rows * DIMENSIONS, np.int64)
    for width, code in ((2, pair), (3, triple)):
        n = code.size
        inside = (row[:n] == row[width - 1 :]) & ((plain[:n] != 0x20) | (plain[1 : n + 1] != 0x20))
        out += np.bincount((row[:n] + code.astype(np.int32))[inside], minlength=out.size)
    return out.reshape(rows, DIMENSIONS).astype(np.float32)


def _blocks(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are bounded in rows and, but for a single longer text, in bytes."""
    for row, end in row_blocks(edges):
        for i in range(row, end, BLOCK_ROWS):
            yield i, min(end, i + BLOCK_ROWS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine; each new seed is the point farthest from those before."""
    seeds = [0]
    while len(seeds) < min(k, len(points)):
        seeds.append(int(np.argmin((points @ points[seeds].T).max(1))))
    centroids = points[seeds]
    for _ in range(rounds):
        nearest = np.argmax(points @ centroids.T, 1)
        sums = np.stack([points[nearest == i].sum(0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _least_cosines(model: LanguageModel, starts: list[bytes]) -> np.ndarray:
    """For each language and length the cosine below which a text is rejected."""
    least = np.zeros((len(model.languages), len(LENGTHS)))
    for j, length in enumerate(LENGTHS.tolist()):
        cut = [x[:length] for x in starts if len(x) >= length]
        owners, cosines = [np.zeros(0, int)], [np.zeros(0)]
        for i in range(0, len(cut), BLOCK_ROWS):
            block = cut[i : i + BLOCK_ROWS]
            counts = count_ngrams(np.frombuffer(b"".join(block), np.uint8), np.arange(len(block) + 1) * length)
            likeness = vectors(counts, model.idf) @ model.centroids.T
            owners.append(np.where(counts.any(1), model.owners[np.argmax(likeness, 1)], -1))
            cosines.append(likeness.max(1))
        owner, cosine = np.concatenate(owners), np.concatenate(cosines)
        for language in range(len(model.languages)):
            own = cosine[owner == language]
            least[language, j] = REJECT_PART * np.quantile(own, 0.01) if own.size else least[language, max(0, j - 1)]
    return least


def train(counts: np.ndarray, languages: list[str], starts: list[bytes]) -> LanguageModel:
    """Learn from the texts' counts; ``starts`` has the first bytes of each."""
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    points, names = vectors(counts, idf), np.array(languages)
    known = sorted(set(languages))
    found = [cluster(points[names == x], CENTROIDS) for x in known]
    centroids = np.concatenate(found).astype(np.float32)
    model = LanguageModel(known, idf, centroids, np.repeat(np.arange(len(known)), [len(x) for x in found]), np.zeros(0))
    model.least = _least_cosines(model, starts)
    return model


def fit_languages(docs: DataFrame, learnable: Column, lang: str = "lang", key: str = "doc_id", text: str = "text") -> LanguageModel | None:
    """Learn from at most TRAINING_DOCS documents of each language, picked by a hash of their key."""
    narrow = docs.where(learnable & F.col(lang).isNotNull()).select(F.col(key).alias("_key"), F.col(lang).alias("_lang"))
    picked = narrow.withColumn("_part", F.pmod(F.xxhash64("_key"), F.lit(LANGUAGE_PARTS)))
    for group in (["_lang", "_part"], ["_lang"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("_key"), "_key"))
        picked = picked.withColumn("_n", first).where(F.col("_n") <= TRAINING_DOCS).drop("_n")
    picked = picked.drop("_part")
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(picked), "_key")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names, counts, starts = [], [], [], []
        for batch in batches:
            data, edges = text_bytes(batch.column("_text"))
            for i, j in _blocks(edges):
                own = edges[i : j + 1]
                counts.append(np.minimum(count_ngrams(data[own[0] : own[-1]], own - own[0]), 65504).astype(np.float16))
            starts += [data[a : min(b, a + int(LENGTHS[-1]))].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            keys += batch.column("_key").to_pylist()
            names += batch.column("_lang").to_pylist()
        if keys:
            table = np.concatenate(counts)
            there = np.flatnonzero(table.any(1))
            order = sorted(there.tolist(), key=lambda i: (names[i], hash((keys[i], 1))))
            if order:
                model = train(table[order].astype(np.float32), [names[i] for i in order], [starts[i] for i in order])
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(model))], pa.binary())], names=["model"])

    found = rows.repartition(1).mapInArrow(learn, "model binary").first()
    return LanguageModel(**pickle.loads(bytes(found["model"]))) if found else None


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                       out: tuple[str, str, str] = ("lang_pred", "score", "accepted")) -> DataFrame:
    """Add the language of each whole text, its cosine and whether that is near enough.

    Columns of ``docs`` with the names of ``out`` are replaced. Without a model every text is
    of an unknown language and none is accepted.
    """
    docs = docs.drop(*out)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    position = docs.columns.index(text)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            column = batch.column(position)
            data, edges = text_bytes(column)
            names, scores, least = [], [], []
            for i, j in _blocks(edges):
                own = edges[i : j + 1]
                block = data[own[0] : own[-1]]
                ascii_letters = np.concatenate([[0], np.cumsum(LETTERS[block] - np.uint8(0x61) < 26)])[own - own[0]]
                lettered = np.diff(ascii_letters) > 0
                for k in np.flatnonzero(~lettered).tolist():
                    lettered[k] = has_letter(column[i + k].as_py())
                if m is None:
                    best, cosine = np.zeros(len(own) - 1, int), np.zeros(len(own) - 1)
                    least += cosine.tolist()
                else:
                    likeness = vectors(count_ngrams(block, own - own[0]), m.idf) @ m.centroids.T
                    best, cosine = m.owners[np.argmax(likeness, 1)], np.clip(likeness.max(1), 0, 1)
                    least += m.least[best, np.maximum(np.searchsorted(LENGTHS, np.diff(own), "right") - 1, 0)].tolist()
                names += [m.languages[b] if ok and m else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
                scores += np.where(lettered, cosine, 0.0).astype(float).tolist()
            accepted = [n != UNKNOWN and s >= low for n, s, low in zip(names, scores, least, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=[*batch.schema.names, *out])

    schema = docs.select("*").schema.add(out[0], "string").add(out[1], "double").add(out[2], "boolean")
    return docs.mapInArrow(identify, schema)
