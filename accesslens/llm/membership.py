"""A filter of hashes with a fixed size limit, to drop most rows that a later join would drop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.words import mix

#: The filter has pieces of 64 KB, at most 512 of them, and 16 bits for each hash as long as that suffices.
PIECE_BITS, MOST_PIECES, BITS_EACH = 1 << 19, 512, 16
_U = np.uint64


class Membership(NamedTuple):
    """One bit for each hash. It has all hashes it was made of, and some others."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        piece = (hashes >> _U(1)) % _U(len(self.bits) * 8 // PIECE_BITS)
        at = piece * _U(PIECE_BITS) + (mix(hashes) >> _U(40)) % _U(PIECE_BITS)
        return (self.bits[at >> _U(3)] >> (at & _U(7)).astype(np.uint8) & 1).astype(bool)


def membership(hashes: DataFrame) -> Membership:
    """The filter of the first column of ``hashes``, longs whose low bits are well spread; its pieces are made by tasks."""
    name = hashes.columns[0]
    pieces = int(min(max(1, -(-hashes.count() * BITS_EACH // PIECE_BITS)), MOST_PIECES))

    def fill(table: pa.Table) -> pa.Table:
        values, bits = table[name].to_numpy().view(_U), np.zeros(PIECE_BITS, bool)
        bits[(mix(values) >> _U(40)) % _U(PIECE_BITS)] = True
        return pa.table({"piece": pa.array([int((values[0] >> _U(1)) % _U(pieces))]), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    piece = F.shiftrightunsigned(name, 1) % pieces
    packed = np.zeros((pieces, PIECE_BITS // 8), np.uint8)
    for r in hashes.select(name).withColumn("piece", piece).groupBy("piece").applyInArrow(fill, "piece long, bits binary").collect():
        packed[r.piece] = np.frombuffer(r.bits, np.uint8)
    return Membership(packed.ravel())
