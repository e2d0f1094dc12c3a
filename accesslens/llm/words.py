"""Words of many texts at once, as 64-bit hashes over Arrow's UTF-8 buffers.

Spark hands a task its texts as Arrow batches. ``text_blocks`` cuts these into blocks of a few
megabytes, and ``find_words`` returns all words of a block as flat arrays: where each word
starts and ends, which text it belongs to, and its hash. Equal words have equal hashes in every
task and run, so counts, shingles and joins can use them in place of the strings. A null text
counts as an empty one, and a text is never cut: one longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 1 << 21
BLOCK_TEXTS = 1 << 15
_MASK = (1 << 64) - 1
_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result is usable as a hash."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


#: A value for each byte; in ``FOLDED`` A-Z have those of a-z.
EXACT = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

#: Which bytes belong to a word. Every byte of a non-ASCII character does.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS_DIGITS = np.zeros(256, dtype=bool)
for _from, _to in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTERS_DIGITS[_from:_to] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _SEGMENT)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


class Texts(NamedTuple):
    """A block of texts: their bytes, and where each starts (one more entry for the end)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a block in order; ``first[i]:first[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows, without copying."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    if at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The rows of ``batches`` in blocks of about ``max_bytes`` of text, whole texts each."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(column))
        i, n = 0, batch.num_rows
        while i < n:
            j = int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1
            j = min(max(j, i + 1), n, i + BLOCK_TEXTS)
            yield Texts(batch.slice(i, j - i), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            i = j


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """The hashes of the byte spans ``start:end``, which must be in order and not overlap."""
    out = np.empty(len(start), dtype=U64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = max(int(np.searchsorted(end, base + _SEGMENT, "right")), i + 1)
        length = int(end[j - 1]) - base
        up, down = (_UP, _DOWN) if length <= _SEGMENT else (_powers(_BASE, length), _DOWN)
        sums = np.zeros(length + 1, dtype=U64)
        np.cumsum(values[data[base : base + length]] * up[:length], out=sums[1:])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE, fold: bool = True) -> Words:
    """All words of a block. ``kind`` says which bytes are in words; ``fold`` lower-cases A-Z."""
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, text, first, span_hashes(data, start, end, FOLDED if fold else EXACT))


def join_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` consecutive words from each position ``at``."""
    out = np.full(len(at), n, dtype=U64)
    for k in range(n):
        out = mix(out * U64(_BASE) + hashes[at + k])
    return out


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``n`` words; a text with fewer words is one shingle."""
    counts = words.counts
    whole = np.flatnonzero(np.arange(len(words.hash)) + n <= words.first[1:][words.text])
    text, hashes = [words.text[whole]], [join_hashes(words.hash, whole, n)]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        text.append(short)
        hashes.append(join_hashes(words.hash, words.first[short], k))
    return np.concatenate(text), np.concatenate(hashes)


def sorted_sets(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where those of each text start."""
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(n_texts + 1))
