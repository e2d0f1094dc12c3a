"""Benchmark passages in documents, by a prefix-filtered join of word windows.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A benchmark item
is cut into windows of consecutive words, each a set of three-word shingles that a document must hold
in full to contain the window. So one shingle of each window is enough to look up, and the rarest one
in the documents leads to the fewest candidates. Its place in the window fixes where the window would
start in the text; candidates that would cross the text's ends are dropped, and the others are
compared word by word.

The benchmark is joined in blocks of at most ``BLOCK_WINDOWS`` distinct windows, about 50 MB each,
so that its size doesn't bound what a worker must hold at once; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored
from accesslens.llm.words import LETTERS_DIGITS, find_words, join_hashes, text_blocks

BLOCK_WINDOWS = 1 << 18
SHINGLE = 3


def benchmark_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """Distinct windows: ``words`` (their hashes) and the ``items`` that hold them.

    An item of fewer than ``width`` words is one window; one without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = find_words(block.data, block.offsets, LETTERS_DIGITS)
            ids, rows = block.rows.column("item_id").to_pylist(), []
            for item, a, b in zip(ids, words.first, words.first[1:]):
                rows += [(item, words.hash[i : min(i + width, b)].view(np.int64)) for i in range(a, max(b - width, a) + 1) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], block.rows.schema.field("item_id").type), pa.array([x for _, x in rows], pa.list_(pa.int64()))], ["item_id", "words"])

    texts = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    found = texts.mapInArrow(run, "item_id long, words array<long>")
    return found.groupBy("words").agg(F.collect_set("item_id").alias("items"))


class _Table:
    """Sorted hashes to look up; a table of their low bits answers most misses at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.zeros(1 << 20, bool)
        self.bits[keys & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are in the table, and the first place of each there."""
        maybe = np.flatnonzero(self.bits[hashes & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.keys, hashes[maybe])
        same = self.keys[np.minimum(at, len(self.keys) - 1)] == hashes[maybe] if len(self.keys) else np.zeros(len(maybe), bool)
        return maybe[same], at[same]


def _window_shingles(words: np.ndarray) -> np.ndarray:
    n = min(SHINGLE, len(words))
    return join_hashes(words, np.arange(len(words) - n + 1), n)


def _shingle_counts(docs: DataFrame, text: str, shingles: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each of the sorted ``shingles`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(_Table(shingles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        counts = np.zeros(len(table.keys), np.int64)
        for block in text_blocks(batches, text):
            words = find_words(block.data, block.offsets, LETTERS_DIGITS)
            for n in sizes:
                _, at = table.find(_runs(words, n)[1])
                np.add.at(counts, at, 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["shingle", "n"])

    return docs.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _runs(words, n: int) -> tuple[np.ndarray, np.ndarray]:
    whole = np.flatnonzero(np.arange(len(words.hash)) + n <= words.first[1:][words.text])
    return whole, join_hashes(words.hash, whole, n)


class _Windows:
    """The windows of a block under their rarest shingle."""

    def __init__(self, words: list[np.ndarray], items: list[np.ndarray], counts: dict[int, int]):
        keys, place = [], []
        for w in words:
            shingles = _window_shingles(w)
            k = min(range(len(shingles)), key=lambda i: (counts.get(int(shingles[i]), 0), int(shingles[i])))
            keys.append(shingles[k])
            place.append(k)
        keys = np.array(keys, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.size = np.array([len(w) for w in words], np.int64)[order]
        self.place = np.array(place, np.int64)[order]
        self.words = np.zeros((len(words), max(map(len, words))), np.uint64)
        for i, k in enumerate(order):
            self.words[i, : len(words[k])] = words[k]
        self.items = [items[k] for k in order]
        self.table = _Table(keys[order])
        self.count = np.searchsorted(keys[order], keys[order], "right") - np.arange(len(keys))
        self.shingles = sorted({min(SHINGLE, int(n)) for n in self.size})

    def matches(self, words) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in a block's words: their first word and the window."""
        starts, windows = [], []
        for n in self.shingles:
            at, hashes = _runs(words, n)
            found, row = self.table.find(hashes)
            times = self.count[row]
            row = np.repeat(row, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at[found], times)
            start, text = at - self.place[row], words.text[at]
            fits = (np.minimum(self.size[row], SHINGLE) == n) & (start >= words.first[text]) & (start + self.size[row] <= words.first[1:][text])
            start, row = start[fits], row[fits]
            for k in range(self.words.shape[1]):
                same = (k >= self.size[row]) | (words.hash[np.minimum(start + k, len(words.hash) - 1)] == self.words[row, k])
                start, row = start[same], row[same]
            starts.append(start)
            windows.append(row)
        return np.concatenate(starts), np.concatenate(windows)


def _marker(shared, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one block of windows to those found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: _Windows | None = shared and shared.value
        for block in text_blocks(batches, text):
            words = find_words(block.data, block.offsets, LETTERS_DIGITS)
            n_texts, n = len(block.offsets) - 1, len(words.hash)
            spans = block.rows.column("spans").to_pylist()
            items = [set(x) for x in block.rows.column("items").to_pylist()]
            if windows:
                start, row = windows.matches(words)
                for s, r, t in zip(start.tolist(), row.tolist(), words.text[start].tolist()):
                    items[t].update(windows.items[r])
                edges = np.bincount(start, minlength=n + 1) - np.bincount(start + windows.size[row], minlength=n + 1)
                hit = np.cumsum(edges)[:n] > 0
            else:
                hit = np.zeros(n, bool)
            for t, old in enumerate(spans):
                for a, b in zip(old[::2], old[1::2]):
                    hit[words.first[t] + a : words.first[t] + b] = True
            sums = np.concatenate([[0], np.cumsum(hit)])
            n_hit = sums[words.first[1:]] - sums[words.first[:-1]]
            spans = [[] for _ in range(n_texts)]
            for t in np.flatnonzero(n_hit):
                own = np.concatenate([[False], hit[words.first[t] : words.first[t + 1]], [False]])
                spans[t] = np.flatnonzero(own[1:] != own[:-1])
            found = {"n_words": pa.array(words.counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())), "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([found.get(f.name, block.rows.column(f.name)) for f in block.rows.schema], block.rows.schema.names)

    return run


def mark_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 13
) -> DataFrame:
    """``docs`` with the benchmark passages that each whole text holds.

    New columns: ``n_words``; ``n_hit``, words inside any occurrence of a window of ``width`` words of an
    item; ``spans``, the first word and the one after the last of each hit passage, one after the other;
    and ``items``, the item_ids with occurring windows, ascending. Columns of ``docs`` with these names
    are replaced. A null text has no words; null item texts have no windows, and null item_ids aren't listed.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(items, item_id, item_text, width)
    windows = stored(windows, "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    plain = docs.drop("n_words", "n_hit", "spans", "items")
    none = F.array().cast("array<bigint>")
    marked = plain.withColumns({"n_words": F.lit(None).cast("long"), "n_hit": F.lit(None).cast("long"), "spans": none, "items": none})
    for i in range(blocks):
        rows = windows.where(block == i).select("words", "items").collect()
        shared = None
        if rows:
            words = [np.array(r.words, np.int64).view(np.uint64) for r in rows]
            shingles = np.unique(np.concatenate([_window_shingles(w) for w in words]))
            counted = _shingle_counts(plain, text, shingles, sorted({min(SHINGLE, len(w)) for w in words})).collect()
            counts = {int(shingles[r.shingle]): r.n for r in counted}
            shared = spark.sparkContext.broadcast(_Windows(words, [r.items for r in rows], counts))
        marked = marked.mapInArrow(_marker(shared, text), marked.schema)
    return marked


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
