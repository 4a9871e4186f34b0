"""Token ids of many texts from those of their distinct units, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from affectlake.llm.words import WordTable


class UnitCache:
    """Encodes each distinct unit once and copies its ids wherever the unit occurs.

    ``encode`` turns a list of units into one array of ids, and where each
    unit's ids start in it and how many they are.  At most about ``most`` units
    are remembered, then the cache starts afresh, so a worker's memory stays
    bounded.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], last: list[int],
                 most: int = 1_500_000):
        self.encode, self.last, self.most = encode, last, most
        self._clear()

    def _clear(self) -> None:
        self.codes, self.unit = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # known units, sorted by code
        self.ids = np.array(self.last, dtype=np.int32)
        self.start, self.size = np.zeros(1, np.int64), np.array([len(self.last)], np.int32)  # unit 0 ends every text

    def tokens(self, table: WordTable, codes: np.ndarray, text_of: Callable[[int], bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the table in one array, and where each text's ids begin and end.

        ``codes`` are hashes of the units; ``text_of`` gives the bytes of one.
        """
        if len(self.codes) > self.most:
            self._clear()
        distinct, example, which = np.unique(codes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.codes, distinct)
        found = np.append(self.codes, np.uint64(0))[place] == distinct
        found &= place < len(self.codes)
        at = np.zeros(len(distinct), np.int32)
        at[found] = self.unit[place[found]]
        new = np.flatnonzero(~found)
        if len(new):
            ids, start, size = self.encode([text_of(i) for i in example[new].tolist()])
            at[new] = len(self.size) + np.arange(len(new))
            self.codes = np.insert(self.codes, place[new], distinct[new])
            self.unit = np.insert(self.unit, place[new], at[new])
            self.start = np.append(self.start, len(self.ids) + start)
            self.size = np.append(self.size, size.astype(np.int32))
            self.ids = np.append(self.ids, ids.astype(np.int32))
        units = np.insert(at[which], table.first[1:], 0)
        sizes = self.size[units].astype(np.int64)
        ends = np.cumsum(sizes)
        out = self.ids[np.repeat(self.start[units] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = ends[table.first[1:] + np.arange(len(table.first) - 1)]
        return out, np.append(0, text_ends)
