"""Byte-level BPE encoding and decoding over Arrow batches.

Texts are cut into pre-tokens with array operations on their UTF-8 bytes, and every distinct
pre-token is merged once per Python worker. Merging uses a rank queue: one bucket per merge
rank holds positions of a linked list of tokens, a hierarchical bitmap tells the lowest
bucket in use, and entries whose pair has changed meanwhile are skipped. One queue serves all
new pre-tokens of a batch, and its cost grows with the merges made, so a pre-token of a
million characters is no special case.

Defined results: a null text encodes like an empty one, to no tokens. Special tokens are
never produced; their strings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.llm.text_arrays import Splitter, ragged, row_blocks, text_bytes

NO_RANK = np.int32(2**31 - 1)
#: Distinct pre-tokens that a worker remembers before it starts afresh.
CACHE_WORDS = 500_000


class HashTable:
    """64-bit keys to row numbers, with open addressing and vectorized probing."""

    def __init__(self, capacity: int):
        bits = max(10, (2 * capacity).bit_length())
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros(1 << bits, np.int32)
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, -1 where it is missing."""
        slot = self._slots(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.rows[slot], np.int32(-1))
        left = np.flatnonzero((there != keys) & (there != 0))
        while left.size:
            slot[left] = (slot[left] + 1) & self.mask
            there = self.keys[slot[left]]
            hit = there == keys[left]
            out[left[hit]] = self.rows[slot[left[hit]]]
            left = left[~hit & (there != 0)]
        return out

    def add(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Insert distinct keys that are not in the table."""
        slot = self._slots(keys)
        left = np.arange(keys.size)
        while left.size:
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            won = free[self.keys[slot[free]] == keys[free]]
            self.rows[slot[won]] = rows[won]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & self.mask


class RankQueue:
    """Buckets of positions by merge rank, with a three-level bitmap of the buckets in use."""

    def __init__(self) -> None:
        self.top = 0
        self.middle: dict[int, int] = {}
        self.low: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
        else:
            self.open(rank, [position])

    def open(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        self.low[rank >> 6] = self.low.get(rank >> 6, 0) | 1 << (rank & 63)
        self.middle[rank >> 12] = self.middle.get(rank >> 12, 0) | 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class Encoder(Splitter):
    """Encodes batches of texts with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.words = sorted(ranks, key=ranks.get)
        self.word_ids = np.array([ranks[x] for x in self.words], np.int32)
        lengths = np.array([len(x) for x in self.words])
        self.token_bytes = np.frombuffer(b"".join(self.words), np.uint8)
        self.token_length = np.zeros(self.size, np.int64)
        self.token_start = np.zeros(self.size, np.int64)
        self.token_length[self.word_ids] = lengths
        self.token_start[self.word_ids] = np.cumsum(lengths) - lengths
        pairs = {}
        for word, rank in ranks.items():
            for i in range(1, len(word)):
                left, right = ranks.get(word[:i]), ranks.get(word[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right + 1] = rank
        self.pairs = HashTable(len(pairs))
        self.pairs.add(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.forget()

    def forget(self) -> None:
        """Start a new memory of pre-tokens that holds the vocabulary itself."""
        self.table = HashTable(CACHE_WORDS * 5 // 4)
        self.ids = self.word_ids.copy()
        self.used = self.ids.size
        self.start = np.arange(self.used)
        self.length = np.ones(self.used, np.int64)
        ends = np.cumsum([len(x) for x in self.words])
        keys = self.word_hashes(self.token_bytes, np.concatenate([[0], ends[:-1]]), ends)
        self.table.add(keys, np.arange(self.used, dtype=np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.find(left.astype(np.uint64) << np.uint64(32) | (right + 1).astype(np.uint64))
        return np.where(found < 0, NO_RANK, found)

    def merge(self, data: np.ndarray, lengths: np.ndarray, strict: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Merge pre-tokens given one after the other: all their ids, and how many each has."""
        n, ends = data.size, np.cumsum(lengths)
        token, alive = self.byte_ids[data], np.ones(n, bool)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1], before[ends - lengths] = -1, -1
        current = np.full(n, NO_RANK, np.int32)
        inner = np.flatnonzero(after >= 0)
        current[inner] = self.rank(token[inner], token[inner + 1])
        queue, early = RankQueue(), []
        order = inner[np.argsort(current[inner], kind="stable")]
        ranks, at = np.unique(current[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, at[1:]), strict=False):
            if rank != NO_RANK:
                queue.open(rank, positions.tolist())
        while queue.top:
            rank, positions = queue.pop()
            p = np.array(positions)
            p = p[current[p] == rank]
            if p.size > 1:
                p = np.unique(p)
                if strict:
                    queue.open(rank, p[1:].tolist())
                    p = p[:1]
                elif (after[p[:-1]] == p[1:]).any():  # in a run such as aaa, the left pair wins
                    keep, taken = [], -1
                    for x, y in zip(p.tolist(), after[p].tolist(), strict=True):
                        if x != taken:
                            keep.append(x)
                            taken = y
                    p = np.array(keep)
            if not p.size:
                continue
            right = after[p]
            beyond = after[right]
            token[p], after[p], current[right], alive[right] = rank, beyond, NO_RANK, False
            linked = beyond >= 0
            before[beyond[linked]] = p[linked]
            current[p[~linked]] = NO_RANK
            left = before[p]
            changed = np.concatenate([p[linked], left[left >= 0]])
            if changed.size:
                new = self.rank(token[changed], token[after[changed]])
                current[changed] = new
                for x, y in zip(new.tolist(), changed.tolist(), strict=True):
                    if x != NO_RANK:
                        queue.push(x, y)
                        if x <= rank:
                            early.append(y)
        ids, counts = token[alive], np.add.reduceat(alive, ends - lengths, dtype=np.int64)
        if early and not strict:  # a merge made a pair of a lower rank: take these words one merge at a time
            words, parts = np.unique(np.searchsorted(ends, early, side="right")), np.split(ids, np.cumsum(counts)[:-1])
            for w in words.tolist():
                parts[w], _ = self.merge(data[ends[w] - lengths[w] : ends[w]], lengths[w : w + 1], strict=True)
                counts[w] = parts[w].size
            ids = np.concatenate(parts)
        return ids, counts

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts between neighbouring edges of data.

        Returns all ids, and the edges of each text's ids in them.
        """
        if self.start.size > CACHE_WORDS:
            self.forget()
        edges = edges.astype(np.int64)
        words, spans, new = [], [], []
        known = self.start.size
        for row, end in row_blocks(edges):
            block, own = data[edges[row] : edges[end]], edges[row : end + 1] - edges[row]
            filled = own[:-1][own[1:] > own[:-1]]
            starts = self.split(block, filled) if filled.size else np.zeros(0, np.int64)
            bounds = np.append(starts, block.size)
            keys = self.word_hashes(block, bounds[:-1], bounds[1:])
            found = self.table.find(keys)
            missing = np.flatnonzero(found < 0)
            if missing.size:
                fresh, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
                rows = np.arange(known, known + fresh.size, dtype=np.int32)
                if known + fresh.size > self.table.keys.size * 3 // 4:
                    larger = HashTable(2 * (known + fresh.size))
                    used = np.flatnonzero(self.table.keys)
                    larger.add(self.table.keys[used], self.table.rows[used])
                    self.table = larger
                self.table.add(fresh, rows)
                found[missing] = rows[back]
                known += fresh.size
                at = missing[first]
                length = bounds[at + 1] - bounds[at]
                new.append((block[ragged(bounds[at], length)], length))
            words.append(found)
            spans.append(np.searchsorted(starts, own[1:]) - np.searchsorted(starts, own[:-1]))
        if new:
            ids, counts = self.merge(np.concatenate([x for x, _ in new]), np.concatenate([x for _, x in new]))
            if self.used + ids.size > self.ids.size:
                self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * ids.size, np.int32)])
            self.ids[self.used : self.used + ids.size] = ids
            self.start = np.concatenate([self.start, self.used + np.cumsum(counts) - counts])
            self.length = np.concatenate([self.length, counts])
            self.used += ids.size
        if not words:
            return np.zeros(0, np.int32), np.zeros(edges.size, np.int64)
        parts, sizes = [], []
        for found, span in zip(words, spans, strict=True):
            length = self.length[found]
            parts.append(self.ids[ragged(self.start[found], length)])
            upto = np.concatenate([[0], np.cumsum(length)])
            last = np.cumsum(span)
            sizes.append(upto[last] - upto[last - span])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self.token_bytes[ragged(self.token_start[ids], self.token_length[ids])]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks in a .tiktoken file: a base64 token and its rank on each line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, io.BytesIO(content)) if a}


@lru_cache(2)
def encoder_for(name: str) -> Encoder:
    """This worker's encoder for a rank file that the session has distributed."""
    with open(SparkFiles.get(name), "rb") as f:
        return Encoder(read_ranks(f.read()))


def distribute(spark: SparkSession, path: str) -> str:
    """Send a rank file to all executors; returns the name that they know it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``key, ids array<int>, decoded binary``."""
    name = distribute(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(name)
        for batch in batches:
            data, edges = text_bytes(batch.column(1))
            ids, at = encoder.encode(data, edges)
            decoded = [encoder.decode(own).tobytes() for own in np.split(ids, at[1:-1])] if len(batch) else []
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                pa.array(decoded, pa.binary()),
            ], names=[key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded binary")


def digest_tokens(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of every text's ids and of what they decode to.

    Returns ``key, n_tokens, ids_sha256, decoded_sha256``; the ids are hashed as little-endian
    unsigned 32-bit integers. Only digests leave the Python workers.
    """
    name = distribute(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(name)
        for batch in batches:
            data, edges = text_bytes(batch.column(1))
            ids, at = encoder.encode(data, edges)
            packed = memoryview(ids.astype("<u4")).cast("B")
            starts = (at * 4).tolist()
            id_digests = [hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(starts, starts[1:], strict=False)]
            text_digests = []
            for i, j in row_blocks(edges):
                own = ids[at[i] : at[j]]
                decoded = memoryview(encoder.decode(own))
                cuts = np.concatenate([[0], np.cumsum(encoder.token_length[own])])[at[i : j + 1] - at[i]].tolist()
                text_digests += [hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
