"""Vectorised word tables over batches of texts, for code that runs inside tasks.

A word is a longest run of characters other than the space and the control
characters tab to carriage return.  Those separators are single bytes in UTF-8,
so words are found and hashed on the raw bytes of an Arrow column without
building a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 500_000

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (xor-shift and multiply)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Keeps the first 0 to 8 bytes of a little-endian 64-bit load.
_KEEP = np.array([2**(8 * n) - 1 for n in range(9)], dtype=np.uint64)
_FACTOR = np.uint64(0x9FB21C651E98DF25)


@dataclass
class WordTable:
    """The words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]``.

    ``first`` holds the index of each text's first word and, at the end, the
    number of words, so text ``d`` owns words ``first[d]:first[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.n_words)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, read eight at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        loads = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        length = self.end - self.start
        out = (loads[self.start] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _FACTOR
        out = mix64(out)
        longer = np.flatnonzero(length > 8)
        done = 8
        while len(longer):
            left = length[longer] - done
            part = loads[self.start[longer] + done] & _KEEP[np.minimum(left, 8)]
            out[longer] = mix64(out[longer] * _FACTOR + part)
            longer = longer[left > 8]
            done += 8
        return out

    def words(self) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start.tolist(), self.end.tolist(), strict=True)]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.

    Yields the first row, the run's bytes and the texts' offsets in them.  A
    null is an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_table(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> WordTable:
    """Find the words of the texts that lie at ``offsets`` in ``data``; ``lower`` maps A-Z to a-z."""
    inside = ~_SEPARATOR[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | begins[1:-1]
    closes = inside
    closes[:-1] &= ~inside[1:] | begins[1:-1]
    start = np.flatnonzero(opens)
    return WordTable(_LOWER[data] if lower else data, offsets, start, np.flatnonzero(closes) + 1,
                     np.searchsorted(start, offsets))


def word_tables(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, WordTable]]:
    """The words of a string column, in slices: the slice's first row and its words."""
    for row, data, offsets in text_slices(column):
        yield row, word_table(data, offsets, lower)


_BASE = 0x9E3779B97F4A7C15


class RunHashes:
    """Hashes of runs of consecutive codes, each in constant time, from prefix sums of a polynomial."""

    def __init__(self, codes: np.ndarray, base: int = _BASE):
        n = len(codes)
        powers = np.full(n + 1, base, dtype=np.uint64)
        self.back = np.full(n + 1, pow(base, -1, 2**64), dtype=np.uint64)
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64((self.sums[stop] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """The run of ``length`` codes from each start that has one."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix64((self.sums[length:] - self.sums[:n]) * self.back[:n])


def runs_inside(table: WordTable, length: int) -> np.ndarray:
    """For each start with ``length`` words from it: whether they lie in one text."""
    n = len(table.start) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    last = np.repeat(table.first[1:], table.n_words)[:n]
    return np.arange(n) + length <= last
