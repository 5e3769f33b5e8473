"""Words, lines and shingles of whole Arrow text columns, as numpy arrays.

A word is a run of bytes outside space and ``\\x09-\\x0D``. Texts are read in
slices of a bounded number of bytes, so memory does not depend on the number
of rows; a single text longer than that forms a slice of its own.
Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
STRETCH = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES[FOLD]


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Slice:
    """The bytes of consecutive texts and where their words lie.

    ``starts`` and ``ends`` are byte positions of the words, ``bounds[i]`` to
    ``bounds[i + 1]`` the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, gaps: np.ndarray = IS_SPACE):
        self.data, self.offsets, self.first, self.rows = data, offsets, first, len(offsets) - 1
        word = ~gaps[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~word[:-1]
        edge[offsets] = True
        self.starts = np.flatnonzero(word & edge[:-1])
        edge[:-1] = ~word
        edge[offsets] = True
        self.ends = np.flatnonzero(word & edge[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, folded: bool = False) -> np.ndarray:
        """A hash of each byte range; ``folded`` reads A-Z as a-z. Starts and ends ascend.
        A hash does not depend on where its range lies, so a stretch of bytes is read at
        a time, in little memory."""
        values, out, first = FOLDED_VALUES if folded else BYTE_VALUES, np.empty(len(starts), np.uint64), 0
        while first < len(out):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + STRETCH, "right")))
            begin = starts[first]
            from_, to = starts[first:last] - begin, ends[first:last] - begin
            up, down = powers(1 << max(STRETCH.bit_length(), int(to[-1]).bit_length()))
            total = np.zeros(to[-1] + 1, np.uint64)
            np.cumsum(values[self.data[begin:begin + to[-1]]] * up[:to[-1]], out=total[1:])
            out[first:last] = mix((total[to] - total[from_]) * down[from_])
            first = last
        return out

    def word_hashes(self, folded: bool = False) -> np.ndarray:
        """A hash of each word."""
        return self.hashes(self.starts, self.ends, folded)


def slices(texts: pa.Array, limit: int = SLICE_BYTES, gaps: np.ndarray = IS_SPACE) -> Iterator[Slice]:
    """Slices of a text column; NULL reads as the empty text. ``gaps`` marks
    the byte values that part words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(where, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first:last + 1]
        yield Slice(raw[own[0]:own[-1]], own - own[0], first, gaps)
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + hashes[k:k + count]) * BASE
    return mix(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of one text's words, sorted; with fewer words
    than ``size`` the whole sequence is one shingle, without words none."""
    if len(hashes) == 0:
        return hashes
    return np.unique(windows(hashes, min(size, len(hashes))))
