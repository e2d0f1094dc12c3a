"""Packs token ids of documents into sequences of one length for training.

``cut_documents`` encodes whole texts and cuts those longer than a sequence; ``pack_pieces`` deals the
pieces to sequences. Both work on a stream of rows in constant memory and shuffle nothing. Packing is
best-fit over a fixed number of open sequences: a bit set holds which amounts of free space some open
sequence has, so the one that a piece fills best is the lowest set bit at or above the piece's length. If
none has room and no more may be opened, the fullest is closed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm.bpe import byte_characters, read_tokenizer
from accesslens.llm.words import text_blocks

#: How byte-level tokenizers split a text before merging: contractions, letters, digits, signs, spaces.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that are put in order, longest first, before they are dealt.
TAKEN_TOGETHER = 1024


class ByteEncoder:
    """Ids by a byte-level tokenizer file of the ``tokenizers`` library, whose content is ``spec``.

    ``tiktoken`` gives the same ids in a fifth of the time, as the file numbers its tokens in the order of
    their merges. Where its pattern matcher gives up (a million spaces in a row), the library itself encodes.
    """

    def __init__(self, spec: str):
        file = json.loads(spec)
        if file["pre_tokenizer"]["type"] != "ByteLevel" or file["pre_tokenizer"]["add_prefix_space"] or file["normalizer"]:
            raise ValueError("not a plain byte-level tokenizer file")
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.spec = spec

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids, np.uint32)


_ENCODERS: dict[int, ByteEncoder] = {}


def _encoder(spec: str) -> ByteEncoder:
    """A worker's encoder, kept for its next tasks."""
    if hash(spec) not in _ENCODERS:
        _ENCODERS[hash(spec)] = ByteEncoder(spec)
    return _ENCODERS[hash(spec)]


def cut_documents(docs: DataFrame, tokenizer: str, limit: int = 1024, end: int = 2, text: str = "text") -> DataFrame:
    """The token ids of every whole text, followed by the id ``end``, in pieces of at most ``limit`` ids.

    Only longer texts are cut; their first piece takes what is over, and the others are full. Gives the
    columns of ``docs`` without the text, then ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length`` and ``ids`` (binary: little-endian unsigned 32-bit numbers); columns of these names are
    replaced. A null or empty text is the id ``end`` alone. ``tokenizer`` is the path of a byte-level
    tokenizer file, which the caller reads and broadcasts (a vocabulary, a few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    added = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
    kept = [f for f in docs.schema if f.name != text and f.name not in added]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for block in text_blocks(batches, text):
            row, piece, start, ids = [], [], [], []
            for i, t in enumerate(block.rows.column(text).to_pylist()):
                found = np.append(encoder.encode(t or ""), end).astype("<u4")
                cuts = [0, *range(len(found) % limit or limit, len(found), limit), len(found)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), ids.append(found[a:b].tobytes())
            rows = block.rows.select(names).take(pa.array(row, pa.int64()))
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), lengths, pa.array(ids, pa.binary())], [*names, *added]
            )

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{name} {kind}" for name, kind in added.items())]
    return docs.select(*(F.col(f"`{n}`") for n in [*names, text])).mapInArrow(run, ", ".join(columns))


class OpenSequences:
    """At most ``most`` sequences of ``limit`` tokens that still have room, found by their free space."""

    def __init__(self, limit: int, most: int, first: int = 0):
        self.limit, self.most, self.next, self.open = limit, most, first, 0
        self.by_free: list[list[int]] = [[] for _ in range(limit + 1)]
        self.free = 0  # bit f is set if an open sequence has f tokens free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens and the piece's place in it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.limit, self.next
            self.next += 1
            if length < self.limit and self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        if left := free - length:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.limit - free


def pack_pieces(pieces: DataFrame, limit: int = 1024, open_sequences: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each is packed into and its ``offset`` there, without gaps.

    Every piece has 1 to ``limit`` tokens by its column ``length``; any other length is an error. Each task
    packs the rows it has, so a table cut into very small partitions wastes room: at most ``open_sequences``
    sequences of each task stay partly filled. Columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(limit, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, TAKEN_TOGETHER):
                rows = batch.slice(start, TAKEN_TOGETHER)
                lengths = np.array(rows.column(length).to_pylist(), dtype=float)
                if not ((lengths >= 1) & (lengths <= limit)).all():
                    raise ValueError(f"pieces must have 1 to {limit} tokens")
                placed = np.empty((rows.num_rows, 2), np.int64)
                for i in np.argsort(-lengths, kind="stable"):
                    placed[i] = sequences.place(int(lengths[i]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])], [*names, "sequence_id", "offset"])

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id bigint", "offset bigint"]
    return pieces.mapInArrow(run, ", ".join(columns))
