"""Array operations on the UTF-8 bytes of many texts at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
#: The characters that the split pattern's \s matches.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Bytes of text that are worked on at a time.
BLOCK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
#: The largest primes below 2**31, and the base of the polynomials over them.
PRIMES, WORD_BASE = (2147483647, 2147483629), 1_000_003_109


def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))[0]
        if kind == "L":
            kinds[i] = LETTER
        elif kind == "N":
            kinds[i] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many slices, one slice after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if ends.size else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def row_blocks(edges: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes each; a longer text is a range of its own."""
    row = 0
    while row < edges.size - 1:
        end = max(row + 1, int(np.searchsorted(edges, edges[row] + most, side="right")) - 1)
        yield row, end
        row = end


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    """The first powers of base modulo a prime below 2**31."""
    out = np.ones(count, np.uint32)
    done, step = 1, base
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more].astype(np.uint64) * np.uint64(step) % np.uint64(prime)
        done, step = done + more, step * step % prime
    return out


class Splitter:
    """Cuts texts into words, numbers, runs of signs and white space, and hashes the pieces."""

    def __init__(self) -> None:
        self.kinds = character_classes()
        self.power = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)
        self.residues = [(prime, np.ones(1, np.uint32), np.ones(1, np.uint32)) for prime in PRIMES]

    def word_hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 62-bit hash, never 0, of each non-empty slice of data, whatever its length.

        Polynomials modulo two primes. Modulo a power of two, as in :meth:`hashes`, some long
        words of two letters are known to collide.
        """
        if self.residues[0][1].size <= data.size:
            size = max(data.size + 1, BLOCK_BYTES)
            self.residues = [(p, _powers(WORD_BASE, size, p), _powers(pow(WORD_BASE, -1, p), size, p)) for p in PRIMES]
        out = np.zeros(starts.size, np.uint64)
        sums = np.zeros(data.size + 1, np.uint64)
        for prime, power, inverse in self.residues:
            terms = (data + np.uint64(1)) * power[: data.size]
            if data.size >= 1 << 24:  # the sum would pass 64 bits
                terms %= np.uint64(prime)
            np.cumsum(terms, out=sums[1:])
            out = out << np.uint64(31) | (sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime)
        out = (out ^ out >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(27)
        return np.where(out == 0, np.uint64(1), out)

    def hashes(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each slice of data between neighbouring edges."""
        if self.power.size <= data.size:
            with np.errstate(over="ignore"):
                self.power = np.cumprod(np.full(data.size + 1, BASE, np.uint64)) * np.uint64(INVERSE)
                self.inverse = np.cumprod(np.full(data.size + 1, INVERSE, np.uint64)) * np.uint64(BASE)
        sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.power[: data.size], out=sums[1:])
        at = sums[edges]
        out = (at[1:] - at[:-1]) * self.inverse[edges[:-1]]
        return np.where(out == 0, np.uint64(1), out)

    def split(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where pre-tokens start in the bytes of texts, whose first bytes are at ``first``."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        char = data[at]
        kind = self.kinds[char]
        wide = np.flatnonzero(char >= 0x80)
        if wide.size:
            a = char[wide].astype(np.int32)
            b, c, d = (data[np.minimum(at[wide] + i, data.size - 1)].astype(np.int32) & 0x3F for i in (1, 2, 3))
            two, three = (a & 0x1F) << 6 | b, (a & 0x0F) << 12 | b << 6 | c
            kind[wide] = self.kinds[np.where(a < 0xE0, two, np.where(a < 0xF0, three, ((a & 7) << 18 | b << 12 | c << 6 | d) % 0x110000))]
        heads = np.searchsorted(at, first)
        before, after, blank = np.full_like(kind, EDGE), np.full_like(kind, EDGE), np.zeros(kind.size, bool)
        before[1:], after[:-1], blank[1:] = kind[:-1], kind[1:], char[:-1] == 0x20
        before[heads], after[heads[1:] - 1], blank[heads] = EDGE, EDGE, False
        start = (kind != before) & ~(blank & (kind != SPACE))
        start |= (kind == SPACE) & (before == SPACE) & (after < SPACE)
        # the contractions 's 't 'm 'd 're 've 'll, where a match begins at the apostrophe
        quote = np.flatnonzero((char == 0x27) & start & (after == LETTER))
        if quote.size:
            next1 = char[quote + 1]
            next2 = np.where(after[quote + 1] == LETTER, char[np.minimum(quote + 2, char.size - 1)], 0)
            short = np.isin(next1, list(b"stmd"))
            long = ((next2 == ord("e")) & np.isin(next1, list(b"rv"))) | ((next1 == ord("l")) & (next2 == ord("l")))
            start[quote[short | long] + 1] = False
            ends = np.concatenate([quote[short] + 2, quote[long] + 3])
            start[ends[ends < start.size]] = True
        return at[start]


@lru_cache(1)
def splitter() -> Splitter:
    """This process's splitter."""
    return Splitter()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the edges of its texts, without a copy where it can be."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data is not None and edges[-1] > edges[0] else np.zeros(0, np.uint8)
    return data, edges - edges[0]
