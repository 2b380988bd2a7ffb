"""Words of whole text columns as numpy arrays, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of those are single bytes in UTF-8 and
part of no other character, so words are found and hashed on the raw bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes hashed at a time; bounds the working memory whatever the texts' length.
SLICE_BYTES = 1 << 20
# Odd multipliers of the polynomial hashes (of bytes in a word, of words in a window).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; a null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_batches(batches, column: str, size: int = 1 << 23):
    """The same rows in batches whose texts take ``size`` bytes or less, or hold one text."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of all words, and the index of each text's first word."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start = ~blank
    start[1:] &= blank[:-1]
    start[edges] = ~blank[edges]
    end = ~blank
    end[:-1] &= blank[1:]
    end[edges - 1] = ~blank[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


class WordHasher:
    """64-bit hashes of words and of windows of words; equal words hash equally everywhere."""

    def __init__(self) -> None:
        self.letter = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up = _powers(BYTE_BASE, SLICE_BYTES)
        self.down = _powers(pow(BYTE_BASE, -1, 1 << 64), SLICE_BYTES)

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right"))
            if j <= i:  # one word longer than a slice
                out[i] = self._long_word(data[starts[i] : ends[i]])
                i += 1
                continue
            base = starts[i]
            piece = data[base : ends[j - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self.letter[piece] * self.up[: len(piece)], out=sums[1:])
            s, e = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[e] - sums[s]) * self.down[s]
            i = j
        return _mixed(out)

    def _long_word(self, word: np.ndarray) -> np.uint64:
        total, scale = 0, 1
        for at in range(0, len(word), SLICE_BYTES):
            piece = word[at : at + SLICE_BYTES]
            total += scale * int(np.sum(self.letter[piece] * self.up[: len(piece)], dtype=np.uint64))
            scale = scale * pow(BYTE_BASE, SLICE_BYTES, 1 << 64) & MASK
        return np.uint64(total & MASK)

    def windows(self, words: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
        """Hash of ``words[i : i + size]`` for each i where that many words follow, texts ignored.

        Another odd ``base`` gives an independent hash.
        """
        if len(words) < size:
            return np.zeros(0, np.uint64)
        out = np.zeros(len(words) - size + 1, np.uint64)
        power = 1
        for k in range(size):
            out += words[k : len(words) - size + 1 + k] * np.uint64(power)
            power = power * base & MASK
        return _mixed(out)
