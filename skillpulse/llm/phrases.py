"""Frequent phrases whose words belong together, by Rabin-Karp fingerprints.

Numpy prefix polynomials over the words of a block of text give the fingerprint of every
phrase at once, and a shuffle adds up how often each fingerprint occurs. Phrases are counted
by growing length: one that holds a rare word or a rare pair can't be frequent, so it isn't
sent. What is frequent so far is known to the tasks as a table of bits of a fixed size, in
which a chance hit costs a row but no result.

In the end the tasks go through the texts again to spell what is frequent. Each phrase has a
home among the texts that hold it, and only there it becomes text, however many tasks meet it.
A second table of bits tells the tasks which phrases are at home in their texts.

Counts are those of fingerprints of 64 bits and, for phrases of several words, 6 to 16 more from
a second polynomial. Different phrases that share all of them would be counted as one; among ten
billion phrases of which ten million are frequent, the odds that this touches any frequent one
are about one in a thousand.

Defined results: a null text is empty, and a null language is ``und``; texts without words add
nothing; repeated rows count as often as they occur; an empty table gives no phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.groups import sorted_runs
from skillpulse.llm.text_arrays import BASE, ragged, row_blocks, splitter, text_bytes
from skillpulse.sources.tables import broadcast_if_small

BLOCK_BYTES = 4 << 20
#: The table of frequent fingerprints has 2 ** MARK_BITS bits, 16 MB.
MARK_BITS = 27
#: Tables of frequent phrases up to this size go whole to every task; longer ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000
#: Texts are dealt into so many homes by their content.
HOMES = 1 << 16
#: The base of the second polynomial.
OTHER_BASE = 0xBF58476D1CE4E5B9
#: Parts of a language that are ranked on their own before its best phrases are.
RANKED_PARTS = 64

WORD, BLANK, END = range(3)
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\x0b\x0c\r")] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """The words of a block of texts: where they are, and the text, piece and language of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    hashes: np.ndarray

    def fingerprints(self, size: int, base: int = BASE) -> np.ndarray:
        """The fingerprint of the phrase of ``size`` words from each word on, across pieces too."""
        n, back = self.starts.size, pow(base, -1, 2**64)
        total = max(0, n + 1 - size)
        power = np.cumprod(np.full(n + 1, base, np.uint64)) * np.uint64(back)
        inverse = np.cumprod(np.full(n + 1, back, np.uint64)) * np.uint64(base)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power[:n])])
        prints = (sums[size:] - sums[:total]) * inverse[:total]
        prints = (prints ^ prints >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        return prints ^ prints >> np.uint64(29)

    def equal_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words are equal, byte by byte."""
        length = self.ends[a] - self.starts[a]
        same = length == self.ends[b] - self.starts[b]
        x, y = np.flatnonzero(same), length[same]
        if x.size:
            differs = self.data[ragged(self.starts[a[x]], y)] != self.data[ragged(self.starts[b[x]], y)]
            same[x] = np.add.reduceat(differs, np.cumsum(y) - y, dtype=np.int64) == 0
        return same


def first_equals(keys: np.ndarray, equal: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each item the first one that it equals, among those with its key."""
    first, left = np.arange(keys.size), np.arange(keys.size)
    while left.size:
        _, at, back = np.unique(keys[left], return_index=True, return_inverse=True)
        leader = left[at][back]
        same = equal(left, leader)
        first[left[same]] = leader[same]
        left = left[~same]
    return first


def _blocks(data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: their bytes, where texts start in them, and which ones; long texts are cut where a piece ends."""
    for row, end in row_blocks(edges, BLOCK_BYTES):
        at, last = int(edges[row]), int(edges[end])
        if end > row + 1 or last - at <= BLOCK_BYTES:
            yield data[at:last], edges[row:end] - at, np.arange(row, end)
            continue
        while at < last:
            stop = min(last, at + BLOCK_BYTES)
            while stop < last:
                ends = np.flatnonzero(KIND[data[stop : stop + BLOCK_BYTES]] == END)
                stop = min(last, stop + (int(ends[0]) if ends.size else BLOCK_BYTES))
                if ends.size:
                    break
            yield data[at:stop], np.zeros(1, np.int64), np.array([row])
            at = stop


def split_words(data: np.ndarray, heads: np.ndarray, language: np.ndarray, salts: np.ndarray) -> Words:
    """The words of texts that start at ``heads``; ``salts`` tell the languages' fingerprints apart."""
    data = LOWER[data]
    is_word = KIND[data] == WORD
    before = np.concatenate([[False], is_word[:-1]])
    filled = heads < data.size
    before[heads[filled]] = False
    starts = np.flatnonzero(is_word & ~before)
    after = np.concatenate([is_word[1:] & before[1:], [False]])
    ends = np.flatnonzero(is_word & ~after) + 1
    text = np.searchsorted(heads, starts, side="right") - 1
    piece = np.cumsum(KIND[data] == END, dtype=np.int64)[starts] + text
    own = language[text]
    return Words(data, starts, ends, text, piece, own, splitter().word_hashes(data, starts, ends) * salts[own] if starts.size else np.zeros(0, np.uint64))


def _marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = prints >> np.uint64(64 - MARK_BITS)
    return (marks[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _home_spots(prints: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """Numbers that tell where a phrase with its home is marked: by their first bits, and by those that follow."""
    spots = (prints ^ homes.astype(np.uint64) * np.uint64(OTHER_BASE)) * np.uint64(BASE)
    return (spots ^ spots >> np.uint64(32)) * np.uint64(OTHER_BASE)


def _with_slots(marks: np.ndarray, slots: DataFrame) -> np.ndarray:
    """The table of bits with those of the column ``slot`` added."""
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    lines = slots.groupBy(F.shiftright("slot", 6).alias("line")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = marks.copy()
    out.view(np.uint64)[lines["line"].to_numpy()] |= lines["bits"].to_numpy().view(np.uint64)
    return out


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str], np.ndarray]]:
    """The words of the texts block by block, with the languages' names and the home of each word's text."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        names = languages.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") | 1 for x in names], np.uint64)
        data, edges = text_bytes(batch.column(1))
        of_text, homes = languages.indices.to_numpy(), batch.column(2).to_numpy()
        for block, heads, rows in _blocks(data, edges):
            words = split_words(block, heads, of_text[rows], salts)
            if words.starts.size:
                yield words, names, homes[rows][words.text]


def _within(words: Words, size: int) -> np.ndarray:
    """Whether the phrase of ``size`` words from each word on ends in the same piece."""
    return words.piece[size - 1 :] == words.piece[: max(0, words.piece.size - size + 1)]


def _all_marked(parts: np.ndarray, count: int, total: int) -> np.ndarray:
    """Whether ``count`` neighbouring parts are all marked, for the first ``total`` places."""
    out = np.ones(max(0, total), bool)
    for i in range(count):
        out &= parts[i : i + out.size]
    return out


def _packed(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Values sorted by bucket as one row for each bucket, with the bytes of each column's values."""
    cuts = np.concatenate([np.flatnonzero(np.diff(buckets, prepend=-1)), [buckets.size]])
    packed = [pa.BinaryArray.from_buffers(pa.binary(), cuts.size - 1, [None, pa.py_buffer((c.itemsize * cuts).astype(np.int32)), pa.py_buffer(c)])
              for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(buckets[cuts[:-1]]), *packed], names=["bucket", *columns])


def _frequent(texts: DataFrame, sizes: range, marks: np.ndarray, least: int, bucket_bits: int) -> DataFrame:
    """The frequent phrases of these sizes: ``bucket, print, n, spot``.

    Fingerprints travel in buckets of some bytes for each. The bucket is a part of the
    fingerprint, from a polynomial of its own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, homes in _word_batches(batches):
            n, found = words.starts.size, []
            if sizes[0] > 1:
                part = min(2, sizes[0] - 1)
                known = _marked(shared.value, words.fingerprints(part)) & _within(words, part)
            for size in sizes:
                at = np.arange(n) if size == 1 else np.flatnonzero(_all_marked(known, size - part + 1, n - size + 1) & _within(words, size))
                buckets = words.fingerprints(size, OTHER_BASE)[at] >> np.uint64(64 - bucket_bits)
                found.append((words.fingerprints(size)[at], buckets.astype(np.uint16), homes[at].astype("<u2")))
            prints, buckets, homes = (np.concatenate(c) for c in zip(*found, strict=True))
            if not prints.size:
                continue
            order = np.argsort(prints)
            first = np.flatnonzero(np.concatenate([[True], np.diff(prints[order]) != 0]))
            counts, order = np.diff(first, append=prints.size).astype("<u4"), order[first]
            by_bucket = np.argsort(buckets[order], kind="stable")
            order = order[by_bucket]
            yield _packed(buckets[order].astype(np.int64), prints=prints[order], counts=counts[by_bucket], homes=homes[order])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, ["bucket"]):
            for a, b in zip(edges, edges[1:], strict=False):
                prints, counts, homes = (np.frombuffer(b"".join(table[c][a:b].to_pylist()), t)
                                         for c, t in (("prints", "<u8"), ("counts", "<u4"), ("homes", "<u2")))
                order = np.argsort(prints)
                prints = prints[order]
                first = np.flatnonzero(np.concatenate([[True], np.diff(prints) != 0]))
                total = np.add.reduceat(counts[order], first, dtype=np.int64)
                often = total >= least
                prints, home = prints[first][often], np.minimum.reduceat(homes[order], first)[often]
                columns = [np.full(prints.size, table["bucket"][int(a)].as_py()), prints.view(np.int64), total[often], _home_spots(prints, home).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "print", "n", "spot"])

    found = (
        texts.mapInArrow(count, "bucket long, prints binary, counts binary, homes binary").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(add_up, "bucket long, print long, n long, spot long").checkpoint()
    )
    shared.destroy()
    return found


def _spell(texts: DataFrame, marks: np.ndarray, at_home: np.ndarray, longest: int, bucket_bits: int) -> DataFrame:
    """The marked phrases as text, each from its home: ``lang, phrase, size, bucket, print, words``.

    Rows of size 0 carry the number of words in a block; the others have none.
    """
    shared = texts.sparkSession.sparkContext.broadcast((marks, at_home))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names_of = ["lang", "phrase", "size", "bucket", "print", "words"]
        for words, names, homes in _word_batches(batches):
            marks, at_home = shared.value
            totals = np.bincount(words.language, minlength=len(names))
            own = np.flatnonzero(totals)
            none = pa.nulls(own.size, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in own], pa.string()), pa.array([""] * own.size, pa.string()),
                                              pa.array(np.zeros(own.size, np.int32)), none, none, pa.array(totals[own])], names=names_of)
            for size in range(1, longest + 1):
                prints = words.fingerprints(size)
                at = np.flatnonzero(_marked(marks, prints) & _within(words, size))
                spots = _home_spots(prints[at], homes[at])
                at = at[_marked(at_home, spots) & _marked(at_home, spots << np.uint64(MARK_BITS))]
                if not at.size:
                    continue

                def equal(a: np.ndarray, b: np.ndarray, at: np.ndarray = at, size: int = size) -> np.ndarray:
                    out = words.language[at[a]] == words.language[at[b]]
                    for i in range(size):
                        out &= words.equal_words(at[a] + i, at[b] + i)
                    return out

                first = at[np.unique(first_equals(prints[at], equal))]
                buckets = words.fingerprints(size, OTHER_BASE)[first] >> np.uint64(64 - bucket_bits)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.string()).take(pa.array(words.language[first])), _spelled(words, first, size), pa.array(np.full(first.size, size, np.int32)),
                    pa.array(buckets.astype(np.int64)), pa.array(prints[first].view(np.int64)), pa.nulls(first.size, pa.int64())], names=names_of)

    return texts.mapInArrow(spell, "lang string, phrase string, size int, bucket long, print long, words long")


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each frequent phrase occurs: ``lang, phrase, size, n``.

    Phrases have 1 to ``longest`` words, joined by single spaces, and occur at least ``least``
    times within pieces of texts of one language. The row of size 0 counts all its words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), body.alias("text"), F.pmod(F.xxhash64(body), F.lit(HOMES)).alias("home"))
    # the number of buckets follows that of the input's partitions
    bucket_bits = min(16, max(6, (4 * texts.rdd.getNumPartitions()).bit_length()))
    none = np.zeros(1 << MARK_BITS - 3, np.uint8)
    marks, found = none, []
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if sizes and sizes[-1] <= longest:
            found.append(_frequent(texts, sizes, marks, least, bucket_bits))
            marks = _with_slots(marks, found[-1].select(F.shiftrightunsigned("print", 64 - MARK_BITS).alias("slot")))
    known = reduce(DataFrame.unionByName, found)
    spots = F.array("spot", F.shiftleft("spot", MARK_BITS))
    at_home = _with_slots(none, known.select(F.explode(spots).alias("spot")).select(F.shiftrightunsigned("spot", 64 - MARK_BITS).alias("slot")))
    return (
        _spell(texts, marks, at_home, longest, bucket_bits).join(known.select("bucket", "print", "n"), ["bucket", "print"], "left")
        .groupBy("lang", "phrase", "size").agg(F.coalesce(F.sum("words"), F.max("n")).alias("n")).where("n is not null")
    )


def _spelled(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The phrases that start at these words, their words joined by single spaces."""
    each = (first[:, None] + np.arange(size)).ravel()
    length = (words.ends - words.starts)[each]
    room = length + 1
    room[size - 1 :: size] -= 1
    ends = np.cumsum(room)
    out = np.full(int(ends[-1]), 0x20, np.uint8)
    out[ragged(ends - room, length)] = words.data[ragged(words.starts[each], length)]
    edges = np.concatenate([[0], ends[size - 1 :: size]]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(first.size, pa.py_buffer(edges), pa.py_buffer(out)).cast(pa.string())


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(counts: DataFrame, most: int = 2000, covered: int = 100) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    ``counts`` has the phrases' counts, as :func:`count_phrases` gives them. A phrase of count a
    is cut in two where that speaks least for it: with l and r the counts of the parts and n that
    of all words, the lowest floor(1000 * a * n / (l * r)), of equal ones the first. Phrases of
    which a longer one covers at least ``covered`` percent are left out.
    """
    counts = counts.checkpoint()
    words = F.split("phrase", " ")
    totals = broadcast_if_small(counts.where("size = 0").select("lang", F.col("n").alias("total")), MAX_BROADCAST_ROWS)
    known = broadcast_if_small(counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times")), MAX_BROADCAST_ROWS)
    phrases = counts.where("size > 1")

    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _part(words, i, k))))
    inside = phrases.where("size > 2").select("lang", F.explode(F.array_distinct(parts)).alias("phrase"), F.col("n").alias("longer"), F.lit(None).cast("long").alias("n"))
    open_ = (
        inside.unionByName(phrases.select("lang", "phrase", F.lit(None).cast("long").alias("longer"), "n"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("a"), F.max("longer").alias("longer"))
        .where(F.col("a").isNotNull() & (F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))
    )
    cuts = open_.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", _part(words, F.lit(1), F.col("k")).alias("left"), _part(words, F.col("k") + 1, F.size(words)).alias("right"))
    wide = {c: f"cast({c} as decimal(38, 0))" for c in ("a", "total", "l", "r")}
    scored = (
        cuts.join(known.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
        .join(known.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]).join(totals, "lang")
        .withColumn("score", F.expr(f"(1000 * {wide['a']} * {wide['total']}) div ({wide['l']} * {wide['r']})"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = scored.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
