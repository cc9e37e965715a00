"""Exact top-k search by inner product over integer vectors, with score bounds (MaxScore).

A query's terms are its components, and a shard keeps a posting list for each of them: the
value that every row of the shard has there. A bound on what a set of terms can add to any
row's score divides them. The non-essential terms, taken together, can't lift a row over the
query's current k-th best score, so only the lists of the essential ones are read from end to
end. Rows that are still competitive then are probed in the other lists, a few terms at a
time, and dropped once they can't reach that score any more. The shards' best rows are merged
in the end.

Shards hold a bounded number of rows, and queries pass through them in batches, so memory
doesn't grow with the table. Every query meets every shard; the rows sent for that are the
queries times the shards.

Defined results: vectors that are null or hold null, NaN or infinite components, and rows
without an id, take no part; a vector shorter than others ends in zeros; an id that occurs
more than once counts once, with its smallest vector; fewer than k other rows give a shorter
list; an empty table gives none. Scores must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.integer_vectors import is_usable, matrix, rounded_down, widest

#: Most rows of a shard, of a block of its posting lists, and of the block that is read first.
SHARD_ROWS, BLOCK_ROWS, FIRST_ROWS = 1 << 17, 1 << 13, 1 << 10
#: Terms that are probed between two looks at what is still competitive.
PROBED_TERMS = 8


@dataclass
class Block:
    """Posting lists of some rows: a line for each component, with its highest and lowest value."""

    ids: np.ndarray
    postings: np.ndarray
    high: np.ndarray = field(init=False)
    low: np.ndarray = field(init=False)
    longest: float = field(init=False)

    def __post_init__(self) -> None:
        self.high, self.low = self.postings.max(axis=1), self.postings.min(axis=1)
        self.longest = float(np.sqrt((self.postings.astype(np.float64) ** 2).sum(axis=0).max(initial=0)))


def score_bounds(query: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The terms by falling bound, and the most that the terms from each place on can add.

    That is the sum of their bounds or, where it is less, the length of the query's rest times
    that of the longest row.
    """
    bounds = np.maximum(np.maximum(query * block.high, query * block.low), 0)
    order = np.argsort(-bounds, kind="stable")
    squares = query[order].astype(np.float64) ** 2
    rest = np.zeros((2, query.size + 1))
    rest[0, :-1] = np.cumsum(bounds[order][::-1])[::-1]
    rest[1, :-1] = np.sqrt(np.cumsum(squares[::-1])[::-1]) * block.longest
    return order, rest.min(axis=0) * (1 + 1e-9)


def search_block(query: np.ndarray, block: Block, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a block that score at least ``least``, and their scores."""
    order, rest = score_bounds(query, block)
    essential = int(np.argmax(rest < least)) if rest[-1] < least else query.size
    terms, weights = order[:essential], query[order]
    scores = weights[:essential] @ block.postings[terms]
    rows = np.flatnonzero(scores + rest[essential] >= least)
    scores = scores[rows]
    for at in range(essential, query.size, PROBED_TERMS):
        terms = order[at : at + PROBED_TERMS]
        scores = scores + weights[at : at + PROBED_TERMS] @ block.postings[np.ix_(terms, rows)]
        competitive = scores + rest[at + terms.size] >= least
        rows, scores = rows[competitive], scores[competitive]
    return rows, scores


def search_shard(blocks: list[Block], own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of a query's k best rows in a shard, without its own; ties to smaller ids."""
    ids, best = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    for block in blocks:
        rows, scores = search_block(query, block, best[-1] if best.size == k else -np.inf)
        others = block.ids[rows] != own
        ids, best = np.concatenate([ids, block.ids[rows[others]]]), np.concatenate([best, scores[others]])
        order = np.lexsort((ids, -best))[:k]
        ids, best = ids[order], best[order]
    return ids, best


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows of the highest inner product with each query: ``query_id, rank, key, score``.

    Queries are the rows for which ``is_query`` holds, and all rows but a query's own are
    candidates. Components are multiplied by ``scale`` and rounded down first.
    """
    spark = vectors.sparkSession
    points = (
        vectors.where(is_usable(F.col(vector)) & F.col(key).isNotNull())
        .select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), rounded_down(F.col(vector), scale).alias("v"))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).checkpoint()
    )
    width = widest(points, "v")
    count, largest = points.agg(F.count("*"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))).first()
    exact = np.float64 if width * (largest or 0) ** 2 < 2**53 else np.int64
    shards = max(spark.sparkContext.defaultParallelism, -(-count // SHARD_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, blocks = None, [], []
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                ids, rows = batch.column(2)[a:b].to_numpy(), matrix(batch.column(3)[a:b], width).astype(exact)
                if numbers[a] != shard:
                    shard, waiting, blocks = numbers[a], [], []
                if not asks[a]:
                    waiting.append((ids, rows))
                    continue
                if waiting:
                    all_ids, all_rows = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    cuts = [0, *range(FIRST_ROWS, all_ids.size, BLOCK_ROWS), all_ids.size]
                    blocks = [Block(all_ids[i:j], np.ascontiguousarray(all_rows[i:j].T)) for i, j in zip(cuts, cuts[1:], strict=False)]
                    waiting = []
                found = [search_shard(blocks, own, query, k) for own, query in zip(ids.tolist(), rows, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [x.size for x, _ in found])),
                    pa.array(np.concatenate([x for x, _ in found])),
                    pa.array(np.concatenate([s for _, s in found]).astype(np.int64)),
                ], names=["query_id", "id", "score"])

    candidates = points.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "v")
    queries = points.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "v")
    found = (
        candidates.unionByName(queries).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
        .mapInArrow(run, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
