"""Vector search and vector codes against plain versions of their rules, on invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from skillpulse.llm import vector_codes, vector_search

# rows that take no part: null, with a null, with a NaN, with an infinite component
UNUSABLE = [(900, None, 1), (950, [1.0, None], 1), (1000, [float("nan")] * 8, None), (1050, [float("inf")] * 8, 2)]
SCHEMA = "vec_id long, embedding array<double>, label int, id string, v int, score double"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 0.0) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    some = [(i, (random.standard_normal(8) / 3).tolist(), i % 3 if i % 7 else None) for i in range(400)]
    equal = [(400 + i, some[5][1], 1) for i in range(150)]  # a large group of copies, so scores tie
    return some + equal + [(700, [0.5, -0.25], 1), (750, [0.0] * 8, 0)]


def integers(rows, scale, width=8):
    return np.array([np.floor(scale * np.array(r[1] + [0.0] * (width - len(r[1])))) for r in rows]).astype(np.int64)


def test_search_equals_all_scores(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "FIRST_ROWS", 16)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    repeated = [*rows, rows[50], *UNUSABLE]
    found = vector_search.search(table(spark, repeated), F.col("vec_id") % 50 == 0, k=5).collect()
    ids, x = np.array([r[0] for r in rows]), integers(rows, 256)
    want = set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want |= {(int(ids[i]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(order)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_search_reads_few_postings_in_full(rows):
    random = np.random.default_rng(4)
    x = random.standard_normal((2000, 64))
    x = np.floor(256 * x / np.linalg.norm(x, axis=1, keepdims=True))
    block = vector_search.Block(np.arange(2000), np.ascontiguousarray(x.T))
    scores = x @ x[0]
    least = np.sort(scores)[-6]
    _, rest = vector_search.score_bounds(x[0], block)
    assert np.argmax(rest < least) < 48  # of 64 lists
    found, got = vector_search.search_block(x[0], block, least)
    assert sorted(found.tolist()) == np.flatnonzero(scores >= least).tolist() and (got == scores[found]).all()


def test_search_of_few_or_no_rows(spark):
    one = [(0, [1.0, 2.0], 1), (50, [3.0, 0.0], 1)]
    assert {tuple(r) for r in vector_search.search(table(spark, one), F.lit(True)).collect()} == {(0, 1, 50, 3 * 65536), (50, 1, 0, 3 * 65536)}
    assert vector_search.search(table(spark, one).limit(0), F.lit(True)).count() == 0
    assert vector_search.search(table(spark, UNUSABLE), F.lit(True)).count() == 0
    assert vector_search.search(table(spark, [(1, [], 1), (2, [], 1)]), F.lit(True)).count() == 2


def test_codes_equal_full_comparisons(spark, rows):
    found, books = vector_codes.compress(table(spark, rows + UNUSABLE), parts=4, entries=6, rounds=3, scale=100)
    x = integers(rows, 100).reshape(-1, 4, 2)
    want = x[:6].transpose(1, 0, 2).copy()
    for _ in range(3):
        nearest = ((x[:, :, None] - want[None]) ** 2).sum(3).argmin(2)
        for p in range(4):
            for e in range(6):
                if (nearest[:, p] == e).any():
                    own = x[nearest[:, p] == e, p]
                    want[p, e] = own.sum(0) // len(own)
    squares = ((x[:, :, None] - want[None]) ** 2).sum(3)
    assert (books == want).all()
    got = {r["id"]: (r["label"], r["code"], r["error"]) for r in found.collect()}
    assert got == {r[0]: (r[2], c, e) for r, c, e in zip(rows, squares.argmin(2).tolist(), squares.min(2).sum(1).tolist(), strict=True)}


def test_pivot_bounds_save_comparisons():
    random = np.random.default_rng(5)
    entries = random.integers(-1000, 1000, (16, 8))
    parts = entries[random.integers(0, 16, 500)] + random.integers(-50, 50, (500, 8))
    pivots = entries[:4]
    found, squares, compared = vector_codes.nearest(parts, vector_codes.distances(parts, pivots), entries, vector_codes.distances(entries, pivots))
    every = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (squares == every.min(1)).all()
    assert compared < every.size / 4


def test_codes_of_few_or_no_vectors(spark):
    found, books = vector_codes.compress(table(spark, [(7, [1.0] * 8, None)] * 2))
    assert books.shape == (8, 2, 1) and [(r["id"], r["code"], r["error"]) for r in found.collect()] == [(7, [0] * 8, 0)] * 2
    assert vector_codes.compress(table(spark, UNUSABLE))[0].count() == 0
