"""SentencePiece encoding by matching every piece against a suffix array of the texts.

The distinct units of a batch of texts (a word with the spaces before it) are
laid end to end and indexed by a suffix array.  Each vocabulary piece is looked
up by binary search, which gives the range of all places where it occurs.  The
occurrences, sorted by position, are the edges along which symbols may merge.
Relaxing them takes the best-scored merge of each unit, leftmost first, until
none is left: the segmentation of the SentencePiece library for BPE models.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectlake.llm.tables import batch, given_id, in_tasks, read_table, whole_id
from affectlake.llm.token_lists import UnitCache
from affectlake.llm.words import WordTable, mix64, text_slices

SPACE = "▁"
#: Characters indexed at once, which bounds a task's memory.
_INDEX_CHARS = 500_000
_LONG_UNIT = 64


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)


class PieceMatcher:
    """Encodes units with the pieces of a BPE model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in every]
        self.pieces = [i for i in every if not special[i]]
        texts = [model.id_to_piece(i) for i in self.pieces]
        if any(SPACE in t.lstrip(SPACE) for t in texts):
            raise ValueError("pieces that reach over a word's end are not supported")
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.score = np.array([model.get_score(i) for i in every])
        self.length = np.array([len(t) for t in texts])
        self.longest = int(self.length.max())
        self.text = _codes("".join(texts))
        self.at = np.cumsum(self.length) - self.length
        self.bytes_of = [b"" if s else model.id_to_piece(i).replace(SPACE, " ").encode() for i, s in enumerate(special)]
        for b, i in enumerate(self.of_byte.tolist()):
            self.bytes_of[i] = bytes([b])

    def _edges(self, text: np.ndarray) -> np.ndarray:
        """For each length and position, the piece that lies there, or -1."""
        n = len(text)
        both = np.concatenate([text, [0], self.text, np.zeros(2 * self.longest, np.int64)])
        ranks = [np.unique(both, return_inverse=True)[1]]  # of runs of 1, 2, 4... characters
        while 2 ** len(ranks) <= self.longest:
            step = 2 ** (len(ranks) - 1)
            pair = ranks[-1] * (len(both) + 1)
            pair[:-step] += ranks[-1][step:] + 1
            ranks.append(np.unique(pair, return_inverse=True)[1])
        suffixes = np.argsort(ranks[-1][:n], kind="stable")
        found = np.full((self.longest + 1, n + 1), -1, dtype=np.int32)
        for size in np.unique(self.length).tolist():
            rank, k = ranks[size.bit_length() - 1], 2 ** (size.bit_length() - 1)

            def key(at, rank=rank, shift=size - k):
                return rank[at] * len(both) + rank[at + shift]

            own = np.flatnonzero(self.length == size)
            sought, index = key(n + 1 + self.at[own]), key(suffixes)
            low, high = np.searchsorted(index, sought, "left"), np.searchsorted(index, sought, "right")
            hits = high - low
            place = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
            found[size, suffixes[place]] = np.repeat(np.array(self.pieces)[own], hits)
        return found

    def _relax_long(self, found: np.ndarray, low: int, high: int, end: np.ndarray) -> None:
        """Merge the symbols of one long unit, the best first, by a heap."""
        before = {i: i - 1 for i in range(low, high)}
        waiting: list[tuple[float, int, int, int]] = []

        def offer(a: int) -> None:
            b = end[a]
            if low <= a and b < high and end[b] - a <= self.longest and (p := found[end[b] - a, a]) >= 0:
                heapq.heappush(waiting, (-self.score[p], a, b, end[b]))

        for i in range(low, high - 1):
            offer(i)
        while waiting:
            _, a, b, c = heapq.heappop(waiting)
            if end[a] == b and end[b] == c:
                end[a], end[b] = c, -1
                if c < high:
                    before[c] = a
                offer(a)
                if before[a] >= low:
                    offer(before[a])

    def _relax(self, found: np.ndarray, first: np.ndarray, stop: np.ndarray, n: int) -> np.ndarray:
        """The positions where the symbols of all units begin after all merges."""
        end = np.arange(1, n + 2)
        size = stop - first
        for u in np.flatnonzero(size > _LONG_UNIT).tolist():
            self._relax_long(found, int(first[u]), int(stop[u]), end)
        short = np.flatnonzero(size <= _LONG_UNIT)
        unit = np.repeat(short, size[short])
        at = np.repeat(first[short], size[short]) + np.arange(len(unit)) - np.repeat(np.cumsum(size[short]) - size[short], size[short])
        while len(at):
            pair = np.flatnonzero(unit[1:] == unit[:-1])
            width = end[at[pair + 1]] - at[pair]
            pair, width = pair[width <= self.longest], width[width <= self.longest]
            piece = found[width, at[pair]]
            pair, piece = pair[piece >= 0], piece[piece >= 0]
            order = np.lexsort((pair, -self.score[piece], unit[pair]))
            best = pair[order][np.append(True, np.diff(unit[pair][order]) != 0)[:len(pair)]]
            end[at[best]], end[at[best + 1]] = end[at[best + 1]], -1
            active = np.zeros(len(first), bool)
            active[unit[best]] = True
            stay = active[unit]
            stay[best + 1] = False
            unit, at = unit[stay], at[stay]
        return end

    def encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the units, and where each unit's start and how many it has."""
        ids, sizes, texts, held = [], [], [], 0
        for unit in units:
            texts.append(unit.decode().replace(" ", SPACE))
            held += len(texts[-1]) + 1
            if held >= _INDEX_CHARS:
                self._encode(texts, ids, sizes)
                texts, held = [], 0
        if texts:
            self._encode(texts, ids, sizes)
        size = np.concatenate([np.zeros(0, np.int64), *sizes])
        return np.concatenate([np.zeros(0, np.int64), *ids]), np.cumsum(size) - size, size

    def _encode(self, texts: list[str], ids: list, sizes: list) -> None:
        size = np.array([len(t) for t in texts])
        joined = "\0".join(texts) + "\0"
        text = _codes(joined)
        first = np.cumsum(size + 1) - size - 1
        gaps = first + size
        text[gaps] = -1  # no piece holds it
        found = self._edges(text)
        end = self._relax(found, first, gaps, len(text))
        begin = np.flatnonzero((end[:len(text)] > 0) & (text >= 0))
        piece = found[end[begin] - begin, begin].astype(np.int64)
        unit = np.searchsorted(first, begin, side="right") - 1
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):  # characters outside the vocabulary become their bytes
            raw = [joined[i].encode() for i in begin[unknown].tolist()]
            many = np.ones(len(piece), np.int64)
            many[unknown] = [len(r) for r in raw]
            piece, unit = np.repeat(piece, many), np.repeat(unit, many)
            piece[piece < 0] = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        ids.append(piece)
        sizes.append(np.bincount(unit, minlength=len(texts)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one document's ids, without the space that encoding puts before it."""
        return b"".join([self.bytes_of[i] for i in ids.tolist()])[1:]


@lru_cache(maxsize=2)
def _cached_matcher(path: str) -> tuple[PieceMatcher, UnitCache]:
    matcher = PieceMatcher(path)
    return matcher, UnitCache(matcher.encode, [])


def encode_pieces(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of each text, in slices: first row, all ids, and each text's place in them."""
    _, cache = _cached_matcher(path)
    for row, data, offsets in text_slices(column):
        space = data == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))  # SPACE in the text itself
        filled = offsets[:-1][np.diff(offsets) > 0]
        opens[filled] = True
        start = np.flatnonzero(opens)
        table = WordTable(data, offsets, start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets))
        codes = table.hashes()
        lead = np.searchsorted(start, filled)
        codes[lead] = mix64(~codes[lead])  # the first unit of a text has one more space
        leads, raw = set(lead.tolist()), data.tobytes()
        yield row, *cache.tokens(table, codes, lambda i, t=table, r=raw, f=leads: b" " * (i in f) + r[t.start[i]:t.end[i]])


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row for each input row: the id, ``pieces`` (ids as the
    SentencePiece library gives them), ``n_pieces``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers) and ``restored``, whether decoding gives
    the text back.  A null or empty text has no pieces.  A text that holds
    U+2581 itself is restored with spaces in its place, which counts.  Null and
    repeated ids are kept as they are; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, _ = _cached_matcher(model_file)
        for b in batches:
            texts = b.column("text")
            for row, ids, place in encode_pieces(texts, model_file):
                n = len(place) - 1
                raw = memoryview(ids.astype("<u4").tobytes())
                own = [(place[k], place[k + 1]) for k in range(n)]
                back = [matcher.decode(ids[a:z]) == (texts[row + k].as_py() or "").replace(SPACE, " ").encode()
                        for k, (a, z) in enumerate(own)]
                yield batch(id=b.column("id").slice(row, n), n_pieces=np.diff(place),
                            ids_crc32=pa.array([crc32(raw[4 * a:4 * z]) for a, z in own], pa.int64()), restored=back,
                            pieces=pa.ListArray.from_arrays(pa.array(place.astype(np.int32)), pa.array(ids)))

    texts = docs.select(whole_id(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = in_tasks(texts, run, "id long, n_pieces long, ids_crc32 long, restored boolean, pieces array<int>")
    return found.select(given_id("id").alias(id_col), "pieces", "n_pieces", "ids_crc32", "restored")


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digest(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and whether they decode to its text."""
    return encode_documents(read_table(spark, folder, "documents"), model_path(tokenizer_dir)).drop("pieces")
