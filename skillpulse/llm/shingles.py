"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams are one from the start. The others meet in buckets:
min-hashes over the whole set are joined into bands, and two documents whose similarity
reaches the threshold share a band but for one pair in some millions at the threshold itself,
and fewer above it. Within a bucket a signature tree finds the pairs: its leaves hold a bitmap
of each document's n-grams and its size, its inner nodes the united bitmaps and size ranges,
and a traversal of the tree against itself drops every pair of nodes that can't overlap
enough. What is left is compared n-gram by n-gram.

A first pass tests as many pairs of a bucket as connect it; a second one all pairs that the
first left in different components, so that copies by the thousand never become all pairs.

Defined results: null and empty texts, and texts without words, have no n-grams and link with
nothing; a text shorter than an n-gram counts as one; repeated rows with one key are one
document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.groups import connected_components, sorted_runs
from skillpulse.llm.text_arrays import row_blocks, splitter, text_bytes

WORDS = 5
BANDS, BAND_ROWS = 28, 3
#: Bits of a document's bitmap.
BITS = 2048
#: Documents of a bucket that are compared in one go, and members of a tree node.
BLOCK_ROWS, FANOUT = 512, 16

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of each text, one text after the other, and their edges."""
    rows = edges.size - 1
    text = LOWER[data]
    letter = ~BLANK[data]
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    end = letter.copy()
    end[:-1] &= ~letter[1:]
    filled = edges[:-1][edges[1:] > edges[:-1]]
    start[filled] = letter[filled]
    end[filled[1:] - 1] = letter[filled[1:] - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    if not starts.size:
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    words = mixed(splitter().word_hashes(text, starts, ends))
    row = np.searchsorted(edges, starts, side="right") - 1
    counts = np.bincount(row, minlength=rows)
    first = np.cumsum(counts) - counts
    full = max(0, words.size - WORDS + 1)
    grams = np.zeros(full, np.uint64)
    for i in range(WORDS):
        grams = grams * MIX + words[i : i + full]
    whole = row[:full] == row[WORDS - 1 :] if full else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    few = np.zeros(short.size, np.uint64)
    for i in range(WORDS - 1):
        there = counts[short] > i
        few[there] = few[there] * MIX + words[first[short[there]] + i] + np.uint64(i + 1)
    values = mixed(np.concatenate([grams[whole], few]))
    owner = np.concatenate([row[:full][whole], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(values.size, bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=rows))])


def bitmaps(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A row of bits for each set."""
    out = np.zeros((edges.size - 1, BITS), bool)
    out[np.repeat(np.arange(edges.size - 1), np.diff(edges)), (values >> np.uint64(50)).astype(np.int64) % BITS] = True
    return np.packbits(out, axis=1)


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n, low, high, bands, bits`` of every document; low and high tell sets apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * MIX) | np.uint64(1)
        for batch in batches:
            data, edges = text_bytes(batch.column(1))
            for i, j in row_blocks(edges):
                values, at = shingle_sets(data[edges[i] : edges[j]], edges[i : j + 1] - edges[i])
                n = np.diff(at)
                some = np.flatnonzero(n)
                low, high, bands = np.zeros(j - i, np.uint64), np.zeros(j - i, np.uint64), np.zeros((j - i, BANDS), np.uint64)
                if some.size:
                    heads = at[:-1][some]
                    low[some], high[some] = np.add.reduceat(values, heads), np.add.reduceat(mixed(values + MIX), heads)
                    for b in range(BANDS):
                        for r in range(BAND_ROWS):
                            lowest = np.minimum.reduceat((values ^ (values >> np.uint64(32))) * salts[b * BAND_ROWS + r], heads)
                            bands[some, b] = mixed(bands[some, b] + lowest + np.uint64(b + 1))
                bits = bitmaps(values, at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array(n), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel())),
                    pa.array([x.tobytes() for x in bits], pa.binary()),
                ], names=["id", "n", "low", "high", "bands", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text))
    return rows.mapInArrow(run, "id long, n long, low long, high long, bands array<long>, bits binary")


class SignatureTree:
    """Bitmaps and sizes of documents in order of size, with nodes that unite FANOUT members."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.levels = [(bits, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64), sizes)]
        while len(sizes) > FANOUT:
            cut = np.arange(0, len(sizes), FANOUT)
            _, _, excess, most = self.levels[-1]
            bits, sizes = np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(sizes, cut)
            self.levels.append((bits, sizes, np.maximum.reduceat(excess, cut), np.maximum.reduceat(most, cut)))

    def pairs(self, percent: int) -> np.ndarray:
        """Pairs of members whose overlap can reach the threshold, by a traversal from the top."""
        top = len(self.levels[-1][1])
        i, j = np.triu_indices(top)
        for level in range(len(self.levels) - 1, -1, -1):
            bits, least, excess, most = self.levels[level]
            if level == 0:
                i, j = i[i < j], j[i < j]
            kept = []
            for a, b in ((i[x : x + 8192], j[x : x + 8192]) for x in range(0, i.size, 8192)):
                # each shared n-gram shows as a shared bit, but for those that fall on one bit
                overlap = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype=np.int64) + np.minimum(excess[a], excess[b])
                overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
                kept.append((100 + percent) * overlap >= percent * (least[a] + least[b]))
            keep = np.concatenate(kept) if kept else np.zeros(0, bool)
            i, j = i[keep], j[keep]
            if level:
                below = len(self.levels[level - 1][1])
                x, y = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
                i, j = (i[:, None] * FANOUT + x).ravel(), (j[:, None] * FANOUT + y).ravel()
                inside = (i < below) & (j < below) & (i <= j)
                i, j = i[inside], j[inside]
        return np.stack([i, j], 1)


def spanning(pairs: np.ndarray, n: int) -> np.ndarray:
    """As many of the pairs as connect what all of them connect."""
    parent, kept = list(range(n)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(k)
    return pairs[kept]


def _bucket_pairs(members: DataFrame, sets: DataFrame, percent: int, connect: bool) -> DataFrame:
    """Pairs worth comparing among the members (bucket, block, id, label) of each bucket."""
    rows = members.join(sets.select("id", "n", "bits"), "id").repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["bucket", "block"]):
            ids, labels, sizes = (table[c].to_numpy() for c in ("id", "label", "n"))
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            found = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                order = a + np.argsort(sizes[a:b], kind="stable")
                pairs = order[SignatureTree(sizes[order], bits[order]).pairs(percent)]
                pairs = pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]
                if connect and len(pairs):  # those with the lowest ids first, so that buckets agree
                    pairs = np.sort(pairs, 1)
                    pairs = spanning(pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))] - a, b - a) + a
                found.append(np.sort(ids[pairs], 1))
            both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            both = np.unique(both, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    return rows.select("bucket", "block", "id", "label", "n", "bits").mapInArrow(run, "a long, b long").distinct()


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, compared in full."""
    pairs = pairs.checkpoint()
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_n"))
    dealt = pairs.join(blocks, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("_n")))
    second = dealt.select("a", "part", F.col("b").alias("id"), F.lit(1).alias("side"))
    first = dealt.select("a", "part", F.col("a").alias("id"), F.lit(0).alias("side")).distinct()
    rows = first.unionByName(second).join(docs, "id").repartition("a", "part").sortWithinPartitions("a", "part", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["a", "part"]):
            data, at = text_bytes(table["text"])
            ids, links = table["id"].to_numpy(), []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own, _ = shingle_sets(data[at[a] : at[a + 1]], np.array([0, at[a + 1] - at[a]]))
                for i, j in row_blocks(at[a + 1 : b + 1]):
                    i, j = i + a + 1, j + a + 1
                    values, cut = shingle_sets(data[at[i] : at[j]], at[i : j + 1] - at[i])
                    where = np.minimum(np.searchsorted(own, values), own.size - 1)
                    shared = np.diff(np.concatenate([[0], np.cumsum(own[where] == values)])[cut])
                    near = 100 * shared >= percent * (np.diff(cut) + own.size - shared)
                    links += [(ids[a], x) for x in ids[i:j][near].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], names=["a", "b"])

    return rows.select("a", "part", "id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's number of n-grams and component of near duplicates.

    Two documents link when their sets' intersection is at least ``percent`` hundredths of
    their union. Returns ``key, n_shingles, component_id``, where a component is named by its
    smallest key. Keys are whole numbers; documents with a null key link with nothing.
    """
    sets = describe(docs, key, text).checkpoint()
    same = ["n", "low", "high"]
    first = sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    copies = sets.where("n > 0 and id is not null").select("id", *same).join(first, same).select("id", "first").checkpoint()
    single = sets.join(copies.where("id = first").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    keyed = single.select("id", F.explode("bands").alias("bucket"))
    counts = keyed.groupBy("bucket").agg(F.count("*").alias("_n"), F.min("id").alias("_leader")).where("_n > 1")
    # large buckets are dealt into blocks, which the lowest id joins together
    blocks = F.ceil(F.col("_n") / BLOCK_ROWS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
    shared = keyed.join(counts, "bucket").withColumn("_blocks", blocks).checkpoint()
    members = shared.select("bucket", "id", F.col("id").alias("label"), F.explode(
        F.when(F.col("id") == F.col("_leader"), F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block"))
    links = _confirm(_bucket_pairs(members, single, percent, connect=True), texts, percent).checkpoint()
    # what a bucket still holds in different components is compared in full, block against block
    found = connected_components(links)
    labelled = shared.join(found, "id", "left").select("bucket", "id", "_blocks", F.coalesce("component", "id").alias("label"))
    mixed_buckets = labelled.groupBy("bucket").agg(F.min("label").alias("_l"), F.max("label").alias("_h")).where("_l < _h").select("bucket")
    place = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    against = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: F.least(i, place) * F.col("_blocks") + F.greatest(i, place))
    rest = labelled.join(mixed_buckets, "bucket").select("bucket", "id", "label", F.explode(against).alias("block"))
    more = _bucket_pairs(rest, single, percent, connect=False)
    late = _confirm(more, texts, percent)
    components = connected_components(links.unionByName(late))
    joined = copies.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component_id")).distinct()
    return sets.join(joined, "id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
