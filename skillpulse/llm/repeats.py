"""Removing byte strings that repeat from earlier documents.

A string of LENGTH bytes is a repeat if it also starts in a document with a smaller key. Equal
strings contain equal anchors: in every string the lowest-hashed of its short grams is one. So
only the surroundings of anchors that occur in several documents need to be compared, and they
meet where their anchor's hash sends them.

There the suffixes of all surroundings are sorted by building their Burrows-Wheeler transform
column by column: each round puts one more symbol in front of every document's suffix and
re-sorts by that symbol alone, since the order behind it is known. Neighbours in the order
with a common prefix of LENGTH bytes are equal strings. Surroundings are aligned at their
anchors, so a round is one pass over them, and Spark's sorted shuffle files are what is read
and written in sequence between the steps.

Texts are compared as whole UTF-8. Defined results: null texts are empty; documents with a
null key keep everything; repeated rows with one key are one document; ties don't occur, as
only smaller keys count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.groups import sorted_runs
from skillpulse.llm.shingles import mixed
from skillpulse.llm.text_arrays import row_blocks, splitter, text_bytes

#: Bytes of a string that counts as a repeat.
LENGTH = 50
#: Bytes of an anchor, and the number of places it can have in a string.
GRAM = 24
PLACES = LENGTH - GRAM + 1
#: Bytes around an anchor that hold every string with it.
WIDTH = LENGTH + PLACES - 1
#: Columns of notes on texts: where they go, the notes and their number.
NOTES, NOTES_SCHEMA = ["_home", "_notes", "_count"], "_home long, _notes binary, _count long"


def home_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part where an id's text and the notes on it meet."""
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(parts)).view(np.int64)


def compress(texts: DataFrame, text: str, parts: int) -> DataFrame:
    """Replace the text by its compressed bytes ``_z`` and their number ``_bytes``, for lighter shuffles.

    ``_home`` is the part of the text's ``_id``; rows without one are dealt out evenly.
    """
    position = texts.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = text_bytes(batch.column(position))
            cut = edges.tolist()
            packed = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) if b > a else b"" for a, b in zip(cut, cut[1:], strict=False)]
            ids = batch["_id"]
            home = np.where(ids.is_null().to_numpy(zero_copy_only=False), np.arange(len(ids)) % parts, home_of(ids.fill_null(0).to_numpy(), parts))
            rest = [i for i in range(batch.num_columns) if i != position]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), pa.array(packed, pa.binary()), pa.array(np.diff(edges)), pa.array(home)],
                names=[*(batch.schema.names[i] for i in rest), "_z", "_bytes", "_home"])

    return texts.mapInArrow(run, texts.drop(F.col(text)).schema.add("_z", "binary").add("_bytes", "long").add("_home", "long"))


def note_rows(notes: np.ndarray, parts: int) -> list[tuple[int, bytes, int]]:
    """Notes on texts, one a column with the id on top, as a compressed row for each part."""
    return [(home, pa.compress(notes[:, x].tobytes(), "zstd", asbytes=True), x.size) for home, x in _split_by(home_of(notes[0], parts))]


def with_notes(texts: DataFrame, notes: DataFrame, parts: int) -> DataFrame:
    """Packed texts and notes in one table, where every task gets the notes on its texts first."""
    return notes.unionByName(texts, allowMissingColumns=True).repartitionById(parts, F.col("_home").cast("int")).sortWithinPartitions(F.col("_notes").isNull())


def noted_texts(batches: Iterator[pa.RecordBatch], figures: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A task's texts in batches, each with the notes on all of the task's texts in order of id."""
    found, notes = [np.zeros((1 + figures, 0), np.int64)], None
    for batch in batches:
        for z, n in zip(batch["_notes"].to_pylist(), batch["_count"].to_pylist(), strict=True):
            if z is not None:
                found.append(np.frombuffer(pa.decompress(z, 8 * n * (1 + figures), "zstd", asbytes=True), np.int64).reshape(-1, n))
        texts = batch.filter(batch["_notes"].is_null())
        if len(texts):
            if notes is None:
                notes = np.concatenate(found, axis=1)
                notes, found = notes[:, np.argsort(notes[0], kind="stable")], []
            yield texts, notes


def unpack(packed: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = sizes.to_numpy(zero_copy_only=False)
    texts = [pa.decompress(z, n, "zstd", asbytes=True) if n else b"" for z, n in zip(packed.to_pylist(), lengths.tolist(), strict=True)]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def anchors(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of texts start, and their hashes."""
    count = data.size - GRAM + 1
    if count < PLACES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    s = splitter()
    s.hashes(data[:1], np.array([0, 1])) if s.power.size > data.size else s.hashes(data, np.array([0, data.size]))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * s.power[: data.size], out=sums[1:])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * s.inverse[:count])
    lowest, span = grams, 1
    while 2 * span <= PLACES:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    lowest = np.minimum(lowest[: count - PLACES + 1], lowest[PLACES - span :]).copy()
    # strings that reach into the next text are none
    ends = edges[1:-1]
    broken = np.zeros(lowest.size + LENGTH + 1, np.int32)
    np.add.at(broken, np.minimum(np.maximum(ends - LENGTH + 1, 0), lowest.size), 1)
    np.add.at(broken, np.minimum(ends, lowest.size), -1)
    lowest[np.cumsum(broken[: lowest.size]) > 0] = 0
    highest = np.zeros(count, np.uint64)
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint64), lowest, np.zeros(PLACES - 1, np.uint64)])
    span, best = 1, padded
    while 2 * span <= PLACES:
        best, span = np.maximum(best[:-span], best[span:]), 2 * span
    highest = np.maximum(best[:count], best[PLACES - span :][:count])
    at = np.flatnonzero((highest == grams) & (highest > 0))
    return at, grams[at]


def repeated_strings(table: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings of aligned surroundings also start in a smaller id, as a bit per place.

    ``table`` has a row of symbols for each column; a surrounding's strings start at the places
    from ``first`` to ``last``.
    """
    out = np.zeros(ids.size, np.int64)
    order = np.arange(ids.size)
    for column in range(WIDTH - 1, -1, -1):
        order = order[np.argsort(table[column][order], kind="stable")]  # the transform's next column
        if column >= PLACES:
            continue
        there = order[(first[order] <= column) & (last[order] >= column)]
        if there.size < 2:
            continue
        same = np.ones(there.size - 1, bool)
        for c in range(column, column + LENGTH):
            symbols = table[c][there]
            same &= symbols[1:] == symbols[:-1]
        heads = np.concatenate([[0], np.flatnonzero(~same) + 1])
        lowest = np.repeat(np.minimum.reduceat(ids[there], heads), np.diff(np.append(heads, there.size)))
        out[there[ids[there] > lowest]] |= 1 << column
    return out


def _split_by(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value and where it stands."""
    if not parts.size:
        return
    order = np.argsort(parts, kind="stable")
    values, at = np.unique(parts[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, at[1:]), strict=True)


def short_codes(grams: np.ndarray, parts: int) -> np.ndarray:
    """Anchors' hashes cut to their part and 32 bits more, which is enough to leave most texts out."""
    return (grams % np.uint64(parts)) << np.uint64(32) | grams >> np.uint64(32)


def _shared_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """Notes on texts: codes of each document's anchors that other documents have too.

    Anchors that several documents of a batch share are known to be; elsewhere only the batch's
    first document with an anchor has to meet others, in the part that the code names.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = text_bytes(batch.column(1))
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for i, j in row_blocks(edges):
                own = edges[i : j + 1] - edges[i]
                at, grams = anchors(data[edges[i] : edges[j]], own)
                found.append((short_codes(grams, parts), ids[i:j][np.searchsorted(own, at, side="right") - 1]))
            codes, owners = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            order = np.lexsort((owners, codes))
            codes, owners = codes[order], owners[order]
            fresh = np.ones(codes.size, bool)
            fresh[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
            codes, owners = codes[fresh], owners[fresh]
            head = np.ones(codes.size, bool)
            head[1:] = codes[1:] != codes[:-1]
            several = ~head
            several[:-1] |= ~head[1:]
            rows, (c, o) = [], (codes[several], owners[several])
            for home, notes, n in note_rows(np.stack([o, c.view(np.int64)]), parts):
                rows.append((-1 - home, notes, b"", n))
            order = np.argsort(owners[head], kind="stable")  # ids in a row take little room
            c, o = codes[head][order], owners[head][order]
            for k, x in _split_by((c >> np.uint64(32)).view(np.int64)):
                rows.append((k, c[x].astype(np.uint32).tobytes(), pa.compress(o[x].tobytes(), "zstd", asbytes=True), x.size))
            yield _batch(rows, ["k", "grams", "ids", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["k"]):
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own = table.slice(a, b - a)
                part = own["k"][0].as_py()
                if part < 0:
                    yield _batch([(-1 - part, z, n) for z, n in zip(own["grams"].to_pylist(), own["size"].to_pylist(), strict=True)], NOTES)
                    continue
                codes = np.frombuffer(b"".join(own["grams"].to_pylist()), np.uint32)
                ids = np.frombuffer(b"".join(pa.decompress(x, 8 * n, "zstd", asbytes=True) for x, n in zip(
                    own["ids"].to_pylist(), own["size"].to_pylist(), strict=True)), np.int64)
                order = np.argsort(codes, kind="stable")
                codes, ids = codes[order], ids[order]
                again = np.zeros(codes.size, bool)
                again[1:] = codes[1:] == codes[:-1]
                again[:-1] |= again[1:].copy()
                codes, ids = codes[again].astype(np.uint64) | np.uint64(part << 32), ids[again]
                yield _batch(note_rows(np.stack([ids, codes.view(np.int64)]), parts), NOTES)

    found = texts.mapInArrow(gather, "k long, grams binary, ids binary, size long")
    return found.repartitionById(parts, F.col("k").cast("int")).sortWithinPartitions("k").mapInArrow(meet, NOTES_SCHEMA)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of whole numbers and bytes as a batch."""
    binary = {"grams", "ids", "content", "_notes"}
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n in binary else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)


def _surroundings(texts: DataFrame, parts: int) -> DataFrame:
    """Compressed surroundings of shared anchors for each part, and strings already known as repeats.

    Takes packed texts with notes on their shared anchors. Of equal surroundings in a block only those of the
    lowest id go on; all strings of the others are repeats of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, notes in noted_texts(batches, 1):
            batch = batch.filter(pa.array(np.isin(batch["_id"].to_numpy(), notes[0])))
            data, edges = unpack(batch["_z"], batch["_bytes"])
            ids, rows = batch["_id"].to_numpy(), []
            owners, codes = notes.view(np.uint64)
            wanted = mixed(codes ^ mixed(owners))
            for i, j in row_blocks(edges):
                block, own = data[edges[i] : edges[j]], edges[i : j + 1] - edges[i]
                at, grams = anchors(block, own)
                doc = np.searchsorted(own, at, side="right") - 1
                keep = np.isin(mixed(short_codes(grams, parts) ^ mixed(ids[i:j].view(np.uint64))[doc]), wanted)
                at, grams, doc = at[keep], grams[keep], doc[keep]
                if not at.size:
                    continue
                start = at - PLACES + 1
                first = np.maximum(own[doc] - start, 0)
                last = np.minimum(own[doc + 1] - LENGTH - start, PLACES - 1)
                padded = np.concatenate([np.zeros(PLACES, np.uint8), block, np.zeros(WIDTH + 8, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, -(-WIDTH // 8) * 8)[start + PLACES].copy()
                columns = np.arange(around.shape[1])
                around[(columns < first[:, None]) | (columns >= (last + LENGTH)[:, None])] = 0
                digest = mixed((first * 64 + last).astype(np.uint64))
                for word in around.view("<u8").T:
                    digest = mixed(digest ^ word)
                around = around[:, :WIDTH]
                key = ids[i:j][doc]
                order = np.lexsort((key, digest))
                head = np.ones(order.size, bool)
                head[1:] = digest[order][1:] != digest[order][:-1]
                group = np.cumsum(head) - 1
                lowest = key[order][head][group]
                known = order[key[order] > lowest]
                places = ((1 << (last + 1)) - 1) & ~((1 << first) - 1)
                position = start - own[doc]
                for home, marks, n in note_rows(np.stack([key[known], position[known], places[known]]), parts):
                    rows.append((-1 - home, marks, n))
                sent = order[key[order] == lowest]  # an id can have several equal ones
                for k, x in _split_by((grams[sent] % np.uint64(parts)).view(np.int64)):
                    x = sent[x]
                    content = np.stack([key[x], position[x], first[x], last[x]]).astype("<i8").tobytes() + around[x].tobytes()
                    rows.append((k, pa.compress(content, "zstd", asbytes=True), x.size))
            yield _batch(rows, ["k", "content", "size"])

    return texts.mapInArrow(run, "k long, content binary, size long")


def _sort_suffixes(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Repeats among the surroundings of each part, as notes of position and places."""
    for table, edges in sorted_runs(batches, ["k"]):
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = table.slice(a, b - a)
            part = own["k"][0].as_py()
            if part < 0:  # known already
                yield _batch([(-1 - part, z, n) for z, n in zip(own["content"].to_pylist(), own["size"].to_pylist(), strict=True)], NOTES)
                continue
            numbers, symbols = [], []
            for content, n in zip(own["content"].to_pylist(), own["size"].to_pylist(), strict=True):
                content = pa.decompress(content, n * (32 + WIDTH), "zstd", asbytes=True)
                numbers.append(np.frombuffer(content, "<i8", 4 * n).reshape(4, n))
                symbols.append(np.frombuffer(content, np.uint8, offset=32 * n).reshape(n, WIDTH))
            ids, position, first, last = np.concatenate(numbers, 1)
            places = repeated_strings(np.ascontiguousarray(np.concatenate(symbols).T), ids, first, last)
            some = np.flatnonzero(places)
            yield _batch(note_rows(np.stack([ids[some], position[some], places[some]]), parts), NOTES)


def covered(size: int, marks: np.ndarray) -> np.ndarray:
    """Which of a text's bytes lie in a repeated string, from rows of (position, places)."""
    steps = np.zeros(size + 1, np.int64)
    for place in range(PLACES):
        starts = marks[(marks[:, 1] >> place & 1) > 0, 0] + place
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + LENGTH, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from every text the bytes of strings that a document with a smaller key has too.

    Keeps the columns of ``docs``, with the text replaced by what is left of it, and adds
    ``n_bytes, n_removed, n_spans, kept_sha256``. A character that loses some of its bytes is
    left out of the text, but not of the digest. Columns of ``docs`` with the added names are
    replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    spark = docs.sparkSession
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    number = F.col(key).cast("long").alias("_id")
    keyed = docs.where(F.col(key).isNotNull()).select(number, F.col(text).alias("text"))
    around = _surroundings(with_notes(compress(keyed, "text", parts), _shared_anchors(keyed, parts), parts), parts)
    repeats = around.repartitionById(parts, F.col("k").cast("int")).sortWithinPartitions("k").mapInArrow(lambda batches: _sort_suffixes(batches, parts), NOTES_SCHEMA)
    names = [c for c in docs.columns if c != text]
    rows = with_notes(compress(docs.select("*", number), text, parts), repeats, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, notes in noted_texts(batches, 2):
            out, ids = [], batch["_id"].fill_null(0).to_numpy()
            first = np.searchsorted(notes[0], ids)
            last = np.where(batch["_id"].is_null().to_numpy(zero_copy_only=False), first, np.searchsorted(notes[0], ids, side="right"))
            for z, n, a, b in zip(batch["_z"].to_pylist(), batch["_bytes"].to_pylist(), first.tolist(), last.tolist(), strict=True):
                data = np.frombuffer(pa.decompress(z, n, "zstd", asbytes=True) if n else b"", np.uint8)
                gone = covered(n, notes[1:, a:b].T) if b > a else np.zeros(n, bool)
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((kept.decode("utf-8", "ignore"), n, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[*names, text, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = docs.drop(F.col(text)).schema.add(text, "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return rows.mapInArrow(cut, schema)
