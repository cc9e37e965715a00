"""Packing documents into training sequences of balanced attention cost.

A document's cost is estimated as a linear plus a quadratic term of its tokens. Within a
pool of documents the longest comes first, and each goes to the sequence of the lowest cost
so far that still has room for it. A document that fits nowhere whole is cut over the
sequences with room, so a pool leaves less than one sequence of padding in all. Documents
longer than a sequence fill sequences of their own with all but their last part.

Defined results: a null or empty text is a document of its end token alone; repeated rows are
packed each on their own; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.bpe import Encoder, distribute
from skillpulse.llm.text_arrays import text_bytes

#: Tokens that are gathered before they are packed together.
POOL_TOKENS = 1 << 20
#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a byte-level tokenizer's JSON file, which spells bytes as printable characters."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in json.loads(content).get("added_tokens", [])}
    vocab = json.loads(content)["model"]["vocab"]
    return {bytes(spelled[c] for c in token): i for token, i in vocab.items() if token not in special}


class LibraryEncoder(Encoder):
    """An encoder that leaves the merging of new pre-tokens to the tokenizer library."""

    def __init__(self, ranks: dict[bytes, int]):
        self.library = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__(ranks)

    def merge(self, data: np.ndarray, lengths: np.ndarray, strict: bool = False) -> tuple[np.ndarray, np.ndarray]:
        edges, content = np.concatenate([[0], np.cumsum(lengths)]).tolist(), data.tobytes()
        encode = self.library.encode_ordinary
        ids = [encode(content[a:b].decode()) for a, b in zip(edges, edges[1:], strict=False)]
        return np.array([i for word in ids for i in word], np.int32), np.array([len(word) for word in ids], np.int64)


def fill_sequences(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Pack documents into the fewest sequences: (document, start, length, sequence) per piece."""
    count = -(-int(lengths.sum()) // capacity)
    cost, room, pieces = np.zeros(count), np.full(count, capacity), []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= left
            best = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            take = min(left, int(room[best]))
            pieces.append((doc, start, take, best))
            room[best] -= take
            cost[best] += linear * take + quadratic * take * take
            start, left = start + take, left - take
    return pieces


@lru_cache(2)
def encoder_for(name: str) -> LibraryEncoder:
    """This worker's encoder for a tokenizer file that the session has distributed."""
    with open(SparkFiles.get(name), "rb") as f:
        return LibraryEncoder(vocabulary_ranks(f.read()))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, linear: float = 1.0,
                   quadratic: float = 1 / 4096, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack it into sequences.

    Returns one row per piece: ``key, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` and, if asked for, the piece's ``ids``. Pieces of a sequence follow each other
    from offset 0. Every task packs what it reads, so no text or token is shuffled.
    """
    name = distribute(docs.sparkSession, tokenizer_path)
    kind = docs.schema[key].dataType
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence = encoder_for(name), TaskContext.get().partitionId() << 36
        pool: list[tuple] = []  # key, ids of the last part, where that starts, tokens of the document
        pooled, rows, arrow_key = 0, [], pa.string()

        def add(k, ids, start, tokens, sequence, offset):
            rows.append((k, start, ids.size, zlib.crc32(ids), tokens, sequence, offset, *([ids] if with_ids else [])))

        def empty_pool():
            nonlocal next_sequence, pooled
            if not pool:
                return
            pieces = fill_sequences(np.array([x[1].size for x in pool]), capacity, linear, quadratic)
            offsets: dict[int, int] = {}
            for doc, start, length, sequence in pieces:
                k, ids, before, tokens = pool[doc]
                at = offsets.get(sequence, 0)
                add(k, ids[start : start + length], before + start, tokens, next_sequence + sequence, at)
                offsets[sequence] = at + length
            next_sequence += len(offsets)
            pool.clear()
            pooled = 0

        def flush():
            columns = list(zip(*rows, strict=True))
            types = [arrow_key, *[pa.int64()] * 6, *([pa.list_(pa.int32())] if with_ids else [])]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names + ["ids"] * with_ids)

        for batch in batches:
            arrow_key = batch.schema.field(0).type
            data, edges = text_bytes(batch.column(1))
            ids, at = encoder.encode(data, edges)
            at = at.tolist()
            for i, k in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[at[i] : at[i + 1]], end_id).astype("<u4")
                whole = own.size - own.size % capacity
                for start in range(0, whole, capacity):
                    add(k, own[start : start + capacity], start, own.size, next_sequence, 0)
                    next_sequence += 1
                if whole < own.size:
                    pool.append((k, own[whole:], whole, own.size))
                    pooled += own.size - whole
                if pooled >= POOL_TOKENS:
                    empty_pool()
            if rows:
                yield flush()
        empty_pool()
        if rows:
            yield flush()

    schema = f"`{key}` {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema + ", ids array<int>" * with_ids)
