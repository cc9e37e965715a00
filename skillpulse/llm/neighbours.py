"""Near-duplicate vectors by descent over a graph of nearest neighbours.

Equal vectors are one point with a count. The graph starts from points that sort next to each
other by the signs of random projections. Each round then brings together what shares a
neighbour and compares it, as a neighbour's neighbours are likely to be near. Whatever a
comparison finds within the threshold joins its groups, so no link that was seen is lost; every
point keeps the best it has met in its own group and, apart from them, the best outside, so that
a dense group doesn't hide what lies around it. The groups are compared in full, in double
precision and in blocks, which gives exact counts of links however dense a group is.

A sample of points with no, few and many links is compared with all others to audit the recall.
While that is too low, the descent goes on, with new projections; if it stays too low, the job
fails.

Vectors link only within a label. Defined results: null labels, and vectors that are null,
empty, zero or hold a null or non-finite component, link with nothing; so do null ids and
vectors of different lengths; repeated rows with one id are one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.groups import connected_components, sorted_runs
from skillpulse.sources.tables import broadcast_if_small

#: Neighbours in a list; orders that the graph starts from; vectors compared at a time there.
LIST, TABLES, LEAF = 10, 6, 256
BLOCK_ROWS = 1024
#: Rounds before the first audit, and in all.
ROUNDS, MOST_ROUNDS = 2, 12
#: Vectors of each kind compared with all others in an audit, and the share of its links that one has to reach on average.
AUDITED, LEAST_RECALL = 256, 0.995
#: What single precision may take from a cosine.
SLACK = 1e-5
#: Centers with many vectors around them that are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000
FOUND = "a long, b long, cosine double, outside boolean"


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Vectors of one length as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id, v, twin`` of the vectors that can link; equal vectors of a label have equal twins, by 128 bits."""
    v = F.col("v")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.xxhash64(label, F.size(vector)).alias("space"))
    rows = rows.where(F.col("id").isNotNull() & F.col(label).isNotNull() & F.exists(v, lambda x: x != 0) & ~F.exists(
        v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return rows.select("id", "v", F.struct("space", F.xxhash64(v).alias("one"), F.xxhash64(F.reverse(v)).alias("two")).alias("twin"))


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """``id, copies, space, small, exact`` from ``id, v, copies, space``; equal spaces can be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = [v / np.abs(v).max() for v in (x.values.to_numpy() for x in batch["v"])]
            unit = [v / np.linalg.norm(v) for v in scaled]
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["copies"], batch["space"],
                pa.array([v.astype(np.float32).tobytes() for v in unit], pa.binary()), pa.array([v.tobytes() for v in unit], pa.binary())],
                names=["id", "copies", "space", "small", "exact"])

    return rows.select("id", "v", "copies", "space").mapInArrow(run, "id long, copies long, space long, small binary, exact binary")


def _lowest(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the lowest row that they lead to."""
    labels, before = np.arange(len(near)), None
    while before is None or (labels != before).any():
        before = labels
        labels = np.minimum(labels, np.where(near, labels, len(near)).min(1))
        labels = labels[labels]
    return labels


def _compare(ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray, count: int, threshold: float) -> list[tuple[np.ndarray, ...]]:
    """What a block of vectors shows, as columns of FOUND.

    For each vector the nearest others of its group and the nearest outside; and, without a
    cosine, the pairs of groups that links within the block join.
    """
    likeness = vectors @ vectors.T
    same = groups[:, None] == groups
    near = likeness >= threshold - SLACK
    found = []
    if (near & ~same).any():
        labels = _lowest(near | same)
        same = labels[:, None] == labels
        joined = np.unique(np.stack([groups, groups[labels]], 1)[groups != groups[labels]], axis=0)
        found.append((joined.max(1), joined.min(1), np.full(len(joined), np.nan), np.zeros(len(joined), bool)))
    np.fill_diagonal(likeness, -2)
    count = min(count, len(ids) - 1)
    for outside in (False, True) if count > 0 else ():
        own = np.where(same != outside, likeness, -2)
        best = np.argpartition(-own, count - 1, axis=1)[:, :count]
        cosine = np.take_along_axis(own, best, 1)
        row, place = np.nonzero(cosine > -2)
        found.append((ids[row], ids[best[row, place]], cosine[row, place], np.full(len(row), outside)))
    return found


def _as_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, cosine, outside = (np.concatenate(x) if x else np.zeros(0) for x in (list(zip(*found, strict=True)) or [[]] * 4))
    return pa.RecordBatch.from_arrays(
        [pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), pa.array(cosine.astype(np.float64), from_pandas=True), pa.array(outside.astype(bool))],
        names=["a", "b", "cosine", "outside"])


def _meet_in_order(points: DataFrame, parts: int, threshold: float, seed: int) -> DataFrame:
    """Compare the vectors that sort next to each other by random projections."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.array([len(x.as_py()) for x in batch["small"]])
            for w in np.unique(width).tolist():
                own = batch.take(pa.array(np.flatnonzero(width == w)))
                planes = np.random.default_rng([w, seed]).standard_normal((w // 4, TABLES * 32)).astype(np.float32)
                signs = (_matrix(own["small"], np.float32) @ planes > 0).reshape(len(own), TABLES, 32)
                codes = np.packbits(signs, axis=2).view(">u4")[:, :, 0].astype(np.int64)
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), t)), own["space"], pa.array(codes[:, t]), own["id"], own["group"], own["small"]],
                        names=["t", "space", "code", "id", "group", "small"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t, space, ids, groups = (batch[c].to_numpy() for c in ("t", "space", "id", "group"))
            edges = np.concatenate([[0], np.flatnonzero((t[1:] != t[:-1]) | (space[1:] != space[:-1])) + 1, [len(batch)]])
            yield _as_batch([
                found for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) for i in range(a, b, LEAF)
                for found in _compare(ids[i : min(i + LEAF, b)], groups[i : min(i + LEAF, b)], _matrix(batch["small"].slice(i, min(LEAF, b - i)), np.float32), LIST, threshold)])

    order = ["t", "space", "code", "id"]
    signed = points.select("id", "group", "space", "small").mapInArrow(sign, "t long, space long, code long, id long, group long, small binary")
    return signed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(compare, FOUND)


def _keep_best(found: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours so far, in its group and outside, and all joined groups."""
    order = Window.partitionBy("a", "outside").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    joined = F.col("cosine").isNull()
    once = found.groupBy("a", "b", joined.alias("_joined")).agg(F.max("cosine").alias("cosine"), F.min("outside").alias("outside"))
    return once.withColumn("_n", F.row_number().over(order)).where((F.col("_n") <= LIST) | joined).select("a", "b", "cosine", "outside")


def _regroup(graph: DataFrame, groups: DataFrame) -> DataFrame:
    """The graph's neighbours, with ``outside`` by the groups of now."""
    of = lambda side: groups.select(F.col("id").alias(side), F.col("group").alias(f"_{side}"))
    rows = graph.where(F.col("cosine").isNotNull()).join(of("a"), "a", "left").join(of("b"), "b", "left")
    return rows.select("a", "b", "cosine", (F.coalesce("_a", "a") != F.coalesce("_b", "b")).alias("outside"))


def _descend(graph: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors that share a neighbour; where they are many, in parts."""
    around = graph.select(F.col("b").alias("center"), F.col("a").alias("id")).unionByName(
        graph.select(F.col("a").alias("center"), F.col("b").alias("id"))).unionByName(
        points.select(F.col("id").alias("center"), "id")).distinct()
    crowded = around.groupBy("center").agg(F.ceil(F.count("*") / LEAF).alias("_n")).where("_n > 1")
    part = F.pmod(F.xxhash64("id", "center"), F.coalesce("_n", F.lit(1))).alias("part")
    dealt = around.join(broadcast_if_small(crowded, MAX_BROADCAST_ROWS), "center", "left").select("center", part, "id")
    rows = dealt.join(points.select("id", "group", "small"), "id").repartition("center", "part").sortWithinPartitions("center", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["center", "part"]):
            ids, groups = table["id"].to_numpy(), table["group"].to_numpy()
            yield _as_batch([
                found for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if b - a > 1
                for found in _compare(ids[a:b], groups[a:b], _matrix(table["small"].slice(a, b - a), np.float32), LIST // 2, threshold)])

    return rows.select("center", "part", "id", "group", "small").mapInArrow(compare, FOUND)


def _count_links(groups: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """All links between the points of a group: ``id, n, low``, with the number of vectors linked and the lowest id that the block's links lead to."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_n"))
    place = F.pmod(F.xxhash64("id"), F.col("_n")).cast("int")
    dealt = groups.join(blocks, "group").withColumn("place", place).withColumn("block", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.least(i, F.col("place")) * F.col("_n") + F.greatest(i, F.col("place")))))
    rows = dealt.join(points.select("id", "copies", "exact"), "id").repartition("group", "block").sortWithinPartitions("group", "block", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["group", "block"]):
            ids, places, copies = (table[c].to_numpy() for c in ("id", "place", "copies"))
            counts, low = np.zeros(len(ids), np.int64), ids.copy()
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                v, own = _matrix(table["exact"].slice(a, b - a), np.float64), places[a:b]
                near = v @ v.T >= threshold
                np.fill_diagonal(near, False)
                if own.min() < own.max():  # two blocks meet: their own pairs are counted elsewhere
                    near &= own[:, None] != own
                counts[a:b] = near @ copies[a:b]
                low[a:b] = ids[a:b][_lowest(near)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(low)], names=["id", "n", "low"])

    return rows.select("group", "block", "id", "place", "copies", "exact").mapInArrow(compare, "id long, n long, low long")


def _sample(points: DataFrame, counts: DataFrame) -> DataFrame:
    """Points to audit: some without links so far, some with few and some with many."""
    known = points.select("id", "space", "exact").join(counts, "id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    pick = lambda kind: known.where(kind).orderBy(F.xxhash64("id"), "id").limit(AUDITED)
    n: Column = F.col("n")
    return pick(n == 0).unionByName(pick((n > 0) & (n <= LIST))).unionByName(pick(n > LIST))


def _recall(points: DataFrame, counts: DataFrame, threshold: float) -> float | None:
    """The share of its true links that a sampled point has, on average; null if none has any."""
    sample = {r["id"]: r for r in _sample(points, counts).collect()}
    spaces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for space in {r["space"] for r in sample.values()}:
        asked = [r for r in sample.values() if r["space"] == space]
        spaces[space] = np.array([r["id"] for r in asked]), np.frombuffer(b"".join(bytes(r["exact"]) for r in asked)).reshape(len(asked), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, space, copies = (batch[c].to_numpy() for c in ("id", "space", "copies"))
            asked, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for s, (names, exact) in spaces.items():
                own = np.flatnonzero(space == s)
                if own.size:
                    near = exact @ _matrix(batch["exact"].take(pa.array(own)), np.float64).T >= threshold
                    asked.append(names)
                    totals.append((near & (names[:, None] != ids[own])) @ copies[own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(asked)), pa.array(np.concatenate(totals))], names=["id", "n"])

    true = points.select("id", "space", "copies", "exact").mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).where("n > 0").collect()
    return float(np.mean([min(1.0, sample[r["id"]]["n"] / r["n"]) for r in true])) if true else None


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Every vector's number of links and component: ``key, n_links, component_id, kept``.

    Vectors of one label link when their cosine is at least ``threshold``. A component is named
    by its smallest id, which is the one that is kept.
    """
    parts = max(8, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    usable = _usable(vectors, key, vector, label)
    named = usable.groupBy("id").agg(F.min("twin").alias("twin")).checkpoint()
    twins = named.groupBy("twin").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    points = _unit_vectors(usable.join(twins, ["id", "twin"]).dropDuplicates(["id"]).select("id", "v", "copies", "twin.space")).checkpoint()
    grouped = points.withColumn("group", F.col("id"))
    graph = _keep_best(_meet_in_order(grouped, parts, threshold, 0)).checkpoint()
    groups = points.select("id", F.col("id").alias("group")).limit(0)
    recall = None
    for step in range(1, MOST_ROUNDS + 1):
        joined = graph.where(F.col("cosine").isNull()).select("a", "b")
        quiet = joined.isEmpty()
        if not quiet:
            groups = connected_components(joined.unionByName(groups.select(F.col("id").alias("a"), F.col("group").alias("b")))).withColumnRenamed("component", "group").checkpoint()
        grouped = points.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
        if step > ROUNDS:
            links = _count_links(groups, points, threshold).checkpoint()
            counts = links.groupBy("id").agg(F.sum("n").alias("n"))
            recall = _recall(points, counts, threshold)
            if quiet if recall is None else recall >= LEAST_RECALL:
                break
        near = _regroup(graph, groups)
        found = _descend(near, grouped, threshold)
        if step > ROUNDS:
            found = found.unionByName(_meet_in_order(grouped, parts, threshold, step))
        graph = _keep_best(near.unionByName(found)).checkpoint()
    else:
        raise RuntimeError(f"near vectors: after {MOST_ROUNDS} rounds a sampled vector has {recall} of its links on average, fewer than {LEAST_RECALL}")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = twins.join(counts, "id", "left").join(components, "id", "left").select(
        "twin", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    ids = vectors.select(F.col(key))
    component = F.coalesce("component", F.col(key))
    return ids.join(named.join(found, "twin").drop("twin"), F.col(key) == F.col("id"), "left").select(
        key, F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))
