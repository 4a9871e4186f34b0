"""Word shingles and their MinHash signatures, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from affectlake.llm.words import RunHashes, mix64, runs_inside, word_tables

SIGNATURE = 128
ROWS = 4
_FACTORS = mix64(np.arange(1, SIGNATURE + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


@dataclass
class Shingles:
    """Distinct shingle codes of consecutive texts; text ``d`` owns ``codes[first[d]:first[d + 1]]``."""

    codes: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(column: pa.Array, length: int) -> Iterator[tuple[int, Shingles]]:
    """Distinct runs of ``length`` lower-cased words of each text, in slices of the column.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    for row, table in word_tables(column, lower=True):
        runs, n = RunHashes(table.hashes()), table.n_words
        full = np.flatnonzero(runs_inside(table, length))
        short = np.flatnonzero((n > 0) & (n < length))
        codes = np.append(runs.of(full, full + length), runs.of(table.first[short], table.first[short + 1]))
        text = np.append(np.searchsorted(table.first, full, side="right") - 1, short)
        order = np.lexsort((codes, text)) if len(short) else None
        if order is None:  # texts are in order already; sort codes within them
            spread = np.argsort(codes, kind="stable")
            order = spread[np.argsort(text[spread], kind="stable")]
        codes, text = codes[order], text[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (text[1:] != text[:-1]))[:len(codes)]
        yield row, Shingles(codes[new], np.searchsorted(text[new], np.arange(len(n) + 1)))


def signatures(sets: Shingles) -> np.ndarray:
    """SIGNATURE smallest values for each text that has shingles, as 32-bit numbers."""
    filled = sets.first[:-1][sets.sizes > 0]
    x, y = sets.codes.astype(np.uint32), (sets.codes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(filled), SIGNATURE), dtype=np.uint32)
    if len(filled):
        for k in range(SIGNATURE):
            out[:, k] = np.minimum.reduceat(x * _FACTORS[k] + y, filled)
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each run of ROWS values of a signature; keys of different bands differ."""
    n = signature.shape[1] // ROWS
    key = np.zeros((len(signature), n), dtype=np.uint64) + mix64(np.arange(1, n + 1, dtype=np.uint64))
    for k in range(ROWS):
        key = mix64(key ^ signature[:, k::ROWS].astype(np.uint64))
    return key.view(np.int64)
