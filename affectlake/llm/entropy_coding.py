"""Static range asymmetric numeral coding of token ids, vectorised over interleaved lanes.

Token ``i`` of a block belongs to lane ``i mod lanes``.  All lanes share one
stream of 32-bit words and one frequency table.  Every ``CHECKPOINT`` steps the
block records the lanes' states and the place in the stream, so its segments can
be decoded independently, or all at once.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BITS = 20
CHECKPOINT = 256
_LOW = np.uint64(2**31)
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"TOK1"


class DamagedBlock(ValueError):
    """A block whose checksum or layout does not fit its bytes."""


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to a sum of 2^BITS with at least 1 for every token."""
    total = 2**BITS
    if len(counts) > total // 2:
        raise ValueError("the vocabulary is too large for the table")
    room = total - len(counts)
    freq = 1 + np.floor(counts * (room / max(1, counts.sum()))).astype(np.int64)
    freq[int(np.argmax(freq))] += total - int(freq.sum())
    return freq.astype(np.uint32)


def encode_block(tokens: np.ndarray, freq: np.ndarray) -> bytes:
    n = len(tokens)
    lanes = int(min(512, max(1, n // 16)))
    steps = -(-n // lanes)
    below = np.cumsum(freq, dtype=np.uint64) - freq
    wide = freq.astype(np.uint64)
    state = np.full(lanes, _LOW, dtype=np.uint64)
    words, states, marks, sent = [], [], [], 0
    for t in range(steps - 1, -1, -1):
        part = tokens[t * lanes:(t + 1) * lanes]
        f, x = wide[part], state[:len(part)]
        full = x >= f << np.uint64(63 - BITS)
        if full.any():
            words.append(x[full].astype(np.uint32)[::-1])
            sent += len(words[-1])
            x = np.where(full, x >> np.uint64(32), x)
        q = x // f
        state[:len(part)] = (q << np.uint64(BITS)) + (x - q * f) + below[part]
        if t % CHECKPOINT == 0:
            states.append(state.copy())
            marks.append(sent)
    stream = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
    body = b"".join([np.array([sent - m for m in marks[::-1]], "<u4").tobytes(),
                     *(s.astype("<u8").tobytes() for s in states[::-1]), stream.astype("<u4").tobytes()])
    return _HEAD.pack(_MAGIC, n, lanes, len(marks), crc32(body)) + body


def decode_block(block: bytes, freq: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
    """The tokens of a block; all its segments advance together."""
    if len(block) < _HEAD.size:
        raise DamagedBlock("the block is too short")
    magic, n, lanes, segments, check = _HEAD.unpack_from(block)
    body = memoryview(block)[_HEAD.size:]
    if magic != _MAGIC or crc32(body) != check:
        raise DamagedBlock("the block's checksum does not match")
    place = np.frombuffer(body, "<u4", segments).astype(np.int64)
    states = np.frombuffer(body, "<u8", segments * lanes, 4 * segments).reshape(segments, lanes).astype(np.uint64)
    stream = np.frombuffer(body, "<u4", offset=4 * segments + 8 * segments * lanes).astype(np.uint64)
    symbols = symbol_table(freq) if symbols is None else symbols
    below = np.cumsum(freq, dtype=np.uint64) - freq
    wide = freq.astype(np.uint64)
    mask = np.uint64(2**BITS - 1)
    out = np.zeros(segments * CHECKPOINT * lanes, dtype=np.int64).reshape(segments, CHECKPOINT, lanes)
    for t in range(min(CHECKPOINT, -(-n // lanes))):
        begin = (np.arange(segments) * CHECKPOINT + t) * lanes
        live = int((begin < n).sum())
        x = states[:live]
        slot = x & mask
        token = symbols[slot]
        x = wide[token] * (x >> np.uint64(BITS)) + slot - below[token]
        width = n - begin[live - 1]
        idle = np.zeros(x.shape, bool)
        if width < lanes:
            idle[-1, width:] = True
            x = np.where(idle, states[:live], x)
        need = (x < _LOW) & ~idle
        order = np.cumsum(need, axis=1)
        at = place[:live, None] + order - 1
        x[need] = (x[need] << np.uint64(32)) | stream[at[need]]
        place[:live] += order[:, -1]
        states[:live] = x
        out[:live, t] = token
    return out.reshape(-1)[:n]


def symbol_table(freq: np.ndarray) -> np.ndarray:
    """The token that owns each of the 2^BITS slots."""
    return np.repeat(np.arange(len(freq), dtype=np.int32), freq)
