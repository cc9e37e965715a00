"""Short codes for vectors: each part of a vector becomes the number of a codebook's entry.

Every part position has a codebook, which some rounds of assigning parts to their nearest
entry and averaging them improve, all in integers. The distances of a part to a few fixed
pivots are worked out once. In each round those of the entries to the same pivots follow, and
by the triangle inequality the difference between the two is a lower bound on the distance
of part and entry (LAESA). A part is compared with the entries in the order of these bounds,
until the next bound is beyond the nearest entry so far. Only those comparisons are made in
full, and they are exact.

Each task adds up its parts by entry, so a round sends a few numbers for each task, and the
driver holds nothing but the codebooks.

Defined results: vectors that are null or hold null, NaN or infinite components are left out;
a vector shorter than others, or a width that the parts don't divide, is filled up with zeros;
repeated rows count and return as often as they occur; with fewer vectors than entries the
codebooks are shorter; an empty table gives no codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from skillpulse.llm.integer_vectors import is_usable, matrix, rounded_down, widest

PIVOTS = 4
#: The share of two distances by which their difference may be off from rounding.
SLACK = 1e-12


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every part to every point."""
    return np.sqrt(((parts[:, None, :] - points[None]) ** 2).sum(axis=2).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entries_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry, ties to the lower one, its squared distance, and the comparisons made."""
    a, b = to_pivots[:, None, :], entries_to_pivots[None]
    bounds = np.maximum(np.abs(a - b) - SLACK * (a + b), 0).max(axis=2, initial=0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    left, compared = np.arange(len(parts)), 0
    for step in range(len(entries)):
        entry = order[left, step]
        open_ = bounds[left, entry] <= best[left]
        left, entry = left[open_], entry[open_]
        if not left.size:
            break
        compared += left.size
        squares = ((parts[left] - entries[entry]) ** 2).sum(axis=1)
        better = (squares < best[left]) | (squares == best[left]) & (entry < found[left])
        best[left[better]], found[left[better]] = squares[better], entry[better]
    return found, best, compared


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, key: str = "vec_id",
             vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, ``id, label, code array<int>, error``, and the codebooks.

    A codebook starts as that part of the vectors with the smallest keys; an entry that no part
    is nearest to stays. Components are multiplied by ``scale`` and rounded down first. The
    codebooks are an array of parts, entries and components.
    """
    points = vectors.where(is_usable(F.col(vector))).select(
        F.col(key).alias("id"), F.col(label).alias("label"), rounded_down(F.col(vector), scale).alias("v"))
    size = max(1, math.ceil(widest(points, "v") / parts))
    first = points.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()
    books = matrix(first["v"], parts * size).reshape(-1, parts, size).transpose(1, 0, 2).copy()
    pivots = books[:, :PIVOTS].copy()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(2), parts * size).reshape(-1, parts, size)
            far = np.stack([distances(own[:, p], pivots[p]) for p in range(parts)], axis=1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x[0].size).cast(pa.list_(t)) if len(x) else pa.array([], pa.list_(t))
                     for x, t in ((own, pa.int64()), (far, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["id", "label", "v", "far"])

    measured = points.mapInArrow(measure, StructType([*points.schema.fields, StructField("far", ArrayType(DoubleType()))])).checkpoint()

    def assign(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch.column(batch.schema.get_field_index("v")), parts * size).reshape(-1, parts, size)
        far = matrix(batch.column(batch.schema.get_field_index("far")), parts * pivots.shape[1]).reshape(-1, parts, pivots.shape[1])
        found = [nearest(own[:, p], far[:, p], books[p], distances(books[p], pivots[p])) for p in range(parts)]
        return own, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    for _ in range(rounds if len(first) else 0):
        current = books.copy()

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = current) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                own, found, _ = assign(batch, books)
                for p in range(parts):
                    np.add.at(sums[p], found[:, p], own[:, p])
                    np.add.at(counts[p], found[:, p], 1)
            part, entry, place = (x.ravel() for x in np.indices(books.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part, entry, place, sums.ravel(), np.repeat(counts.ravel(), size))], names=["part", "entry", "place", "total", "n"])

        sums = measured.select("v", "far").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, squares = assign(batch, books)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.astype(np.int32).tolist(), pa.list_(pa.int32())), pa.array(squares.sum(axis=1))],
                names=["id", "label", "code", "error"])

    schema = measured.select("id", "label").schema.add("code", ArrayType(IntegerType())).add("error", "long")
    return measured.mapInArrow(encode, schema), books
