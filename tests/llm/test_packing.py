"""Pieces against the ids of the ``tokenizers`` library, and the laws of packing."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from accesslens.llm.packing import OpenSequences, cut_documents, pack_pieces
from accesslens.llm.queries import byte_tokenizer

SCHEMA = "doc_id long, text string, ids string, length string, offset string"


def packed(spark, texts, limit):
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)
    return pack_pieces(cut_documents(docs, byte_tokenizer(), limit), limit).collect()


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", "  ", "don't <|endoftext|> stop", "é́語🙂\x00\x85", " " * 1_500_000, "x" * 5000, *(" ".join(["word", "12", "?!"] * n) for n in draw.integers(0, 90, 300))]
    rows = packed(spark, texts, 64)
    library = Tokenizer.from_file(byte_tokenizer())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert [r.piece for r in own] == list(range(len(own))) and [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:]) and 1 <= own[0].length <= 64
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_few_sequences_stay_partly_filled():
    draw, limit = np.random.default_rng(4), 1024
    lengths = draw.integers(1, limit + 1, 20_000)
    open_sequences, used = OpenSequences(limit, 1024), {}
    for i in range(0, len(lengths), 1024):
        for length in sorted(lengths[i : i + 1024].tolist(), reverse=True):
            sequence, offset = open_sequences.place(length)
            assert used.get(sequence, 0) == offset and offset + length <= limit
            used[sequence] = offset + length
            assert open_sequences.open <= 1024
    assert len(used) <= 1.01 * lengths.sum() / limit


def test_the_fullest_sequence_closes_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert sequences.place(3) == (0, 6) and sequences.place(2) == (2, 8)
    assert sequences.place(10) == (3, 0) and sequences.open == 1


def test_empty_tables_and_wrong_lengths(spark):
    assert packed(spark, [], 64) == []
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(spark.createDataFrame([(9,)], "length int"), 8).collect()
