"""Rules that reject documents which repeat themselves, from a suffix array of their words.

Words are runs of non-space characters, compared exactly. The suffix array orders the positions of a
text by what follows them, so the longest common prefix of neighbours gives, for each position, the
longest passage from there that the text holds again. The union of these passages is what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.words import EXACT, Words, find_words, join_hashes, mix, span_hashes, text_blocks

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_copied_words", "longest_repeat"]


def repeated_lengths(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of ``keys`` from there that occurs elsewhere.

    Runs end before ``last[i]``. Keys of different texts must differ. The suffix array is built by
    doubling the compared length; positions whose order is settled take no further part.
    """
    n = len(keys)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length, open_ = [rank.copy()], 1, order[~(new & np.append(new[1:], True))]
    while len(open_):
        ahead = open_ + length
        follows = np.where(ahead < last[open_], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = (rank[open_] << 32) | follows
        by = np.argsort(key, kind="stable")
        open_, key = open_[by], key[by]
        at, group = np.arange(len(key)), key >> 32
        first_of_group = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), at, 0))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[open_] = group + np.maximum.accumulate(np.where(new, at, 0)) - first_of_group
        open_ = open_[~(new & np.append(new[1:], True))]
        levels.append(rank.copy())
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    alike = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[alike], b[alike]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        common += (inside & (x < last[a]) & (y < last[b]) & (levels[k][x] == levels[k][y])).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _covered(start: np.ndarray, length: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans."""
    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """For each text, how many lines with a word are equal to an earlier one."""
    if len(data) == 0:
        return np.zeros(len(offsets) - 1, np.int64)
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = np.where((ends > starts) & (data[ends - 1] == 10), ends - 1, ends)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, "right") - 1
    keys = mix(span_hashes(data, starts, ends, EXACT) + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(text[again], minlength=len(offsets) - 1)


def repetition_counts(docs: DataFrame, text: str = "text", min_repeat: int = 10) -> DataFrame:
    """``docs`` with, for each whole text (null: no words), these counts:

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that are equal to an earlier line; ``n_repeat_words``, words in
    three-word windows that the text holds twice or more; ``n_copied_words``, words in passages of
    ``min_repeat`` words or more that the text holds again; ``longest_repeat``, the words of the longest
    passage that it holds again. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop(*_COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            data, offsets = block.data, block.offsets
            words = find_words(data, offsets, fold=False)
            n, first = len(words.hash), words.first
            last = first[1:][words.text]
            own = mix(words.text.astype(np.uint64) + np.uint64(1))
            whole = np.flatnonzero(np.arange(n) + 3 <= last)
            _, which, times = np.unique(mix(join_hashes(words.hash, whole, 3) + own[whole]), return_inverse=True, return_counts=True)
            longest = repeated_lengths(mix(words.hash + own), last)
            long = np.flatnonzero(longest >= min_repeat)
            most = np.zeros(len(offsets) - 1, np.int64)
            np.maximum.at(most, words.text, longest)
            counts = [
                words.counts,
                _per_text(((data & 0xC0) != 0x80) & ~np.isin(data, [9, 10, 11, 12, 13, 32]), offsets),
                _per_text(SYMBOLS[data], offsets),
                _repeated_lines(data, offsets, words),
                _per_text(_covered(whole[times[which] > 1], 3, n), first),
                _per_text(_covered(long, longest[long], n), first),
                most,
            ]
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, *(pa.array(c, pa.int64()) for c in counts)], [*block.rows.schema.names, *_COUNTS]
            )

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{c} long" for c in _COUNTS)]
    return docs.mapInArrow(run, ", ".join(columns))


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_repeat: int = 10,
    max_copied_percent: int = 30,
    max_repeat: int = 500,
) -> DataFrame:
    """``docs`` with the counts of ``repetition_counts``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated three-word windows. It is kept if it passes them,
    passages of ``min_repeat`` words or more that it repeats cover at most ``max_copied_percent`` of its
    words, and none has more than ``max_repeat`` words. Null and blank texts fail.
    """
    few = F.col("n_words") < min_words
    base_failed = few | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    varied = (100 * F.col("n_copied_words") <= max_copied_percent * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    counted = repetition_counts(docs.drop("base_failed", "kept"), text, min_repeat)
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & varied)
