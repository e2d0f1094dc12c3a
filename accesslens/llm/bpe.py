"""Byte-pair encoding and decoding of whole texts in constant memory.

``Encoder`` reads a tokenizer file in the JSON format of the ``tokenizers`` library and gives the ids
that library gives, for files that lower-case the text, pick pieces by a pattern and mark word ends.
A piece of any length is encoded as a stream. Merges act on neighbours, so what follows a token can
change it only through a chain of merges, each later in the list than the one before. The longest such
chain bounds how far ahead any token depends on the text: once that much has been read, the tokens
before it are final and are emitted.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.words import text_blocks

#: Words whose ids a worker remembers.
REMEMBERED = 400_000
#: Ids whose bytes are decoded together.
AT_ONCE = 4096
_SPLIT_BY_PYTHON_ONLY = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Encoder:
    """Ids of texts by the tokenizer file whose content is ``spec``."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model = file["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {self.vocab[a] << 32 | self.vocab[b]: i for i, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        self.sizes = {i: len(t.removesuffix(self.end)) for t, i in self.vocab.items()}
        split = next(x for x in file["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        characters = byte_characters()
        self.bytes = [self.vocab[c] for c in characters]
        self.last_bytes = {self.vocab[c]: self.vocab[c + self.end] for c in characters}
        self.lookahead = self._sufficient_lookahead(pairs)
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, bytes] = {}

    def _sufficient_lookahead(self, pairs: list[tuple[str, str]]) -> int:
        """Characters after a token that can still change it.

        A merge takes its left part, or makes its result, before a later merge of the list that wants
        either as its right part. So effects travel to the left only along such merges.
        """
        reach: dict[str, int] = {}
        longest = 1
        for left, right in pairs:
            far = len(left) + len(right) + reach.get(right, 0)
            longest = max(longest, far)
            for token in (left, left + right):
                reach[token] = max(reach.get(token, 0), far)
        return longest

    def _merge(self, tokens: list[int]) -> list[int]:
        """Merge the pair that comes first in the list of merges, the leftmost of equals, until none does."""
        rank, never = self.ranks.get, len(self.ranks)
        found = [rank(a << 32 | b, never) for a, b in zip(tokens, tokens[1:])]
        while found and (best := min(found)) < never:
            i = found.index(best)
            token = tokens[i] = self.merged[best]
            del tokens[i + 1], found[i]
            if i:
                found[i - 1] = rank(tokens[i - 1] << 32 | token, never)
            if i < len(found):
                found[i] = rank(token << 32 | tokens[i + 1], never)
        return tokens

    def stream(self, piece: bytes) -> Iterator[int]:
        """The tokens of a piece, each as soon as it is stable; works on a few lookaheads at a time."""
        start, step, single = 0, 4 * self.lookahead, self.bytes
        while len(piece) - start > step:
            final = start + step - self.lookahead
            for token in self._merge([single[b] for b in piece[start : start + step]]):
                if start + self.sizes[token] > final:
                    break
                start += self.sizes[token]
                yield token
        rest = [single[b] for b in piece[start:]]
        rest[-1] = self.last_bytes[rest[-1]]
        yield from self._merge(rest)

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = tuple(self.stream(piece.encode()))
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            if len(piece) <= 64:
                self.pieces[piece] = ids
        return ids

    def _plain(self, text: str) -> list[int]:
        # Letters change one by one: a sigma at the end of a word is not a case of its own.
        text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [i for piece in self.pattern.findall(text) for i in self._piece(piece)]

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.specials.split(word) if self.specials and "<" in word else [word]:
            ids += [self.special[part]] if part in self.special else self._plain(part)
        packed = array("i", ids).tobytes()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(word) <= 64:
            self.words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit numbers. White space separates pieces and has no ids."""
        known, word = self.words.get, self._word
        words = _SPACE.split(text) if _SPLIT_BY_PYTHON_ONLY.search(text) else text.split()
        return b"".join([known(w) or word(w) for w in words])


class Decoder:
    """Text of ids, piece by piece, by a state machine over the tokens' bytes."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        self.end = file["model"].get("end_of_word_suffix") or ""
        self.special = {x["id"]: x["content"] for x in file["added_tokens"]}
        self.forms = {i: t for t, i in file["model"]["vocab"].items()} | self.special
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.bytes = {i: self._bytes(i, t, to_byte) for i, t in self.forms.items()}
        #: Whether the file names no decoder; its tokens are then shown as they are, with spaces between.
        self.as_tokens = file.get("decoder") is None

    def _bytes(self, i: int, token: str, to_byte: dict[str, int]) -> bytes:
        if i in self.special:
            return token.encode()
        ends = bool(self.end) and token.endswith(self.end)
        token = token.removesuffix(self.end) if ends else token
        return bytes(to_byte[c] for c in token) + b" " * ends

    def stream(self, ids: Iterator[int]) -> Iterator[str]:
        """The normalised text, each character once its last byte is there; word ends become spaces."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, AT_ONCE):
            yield state.decode(b"".join([self.bytes[i] for i in some]))
        yield state.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        """The text as the ``tokenizers`` library gives it for this file, special tokens included."""
        return " ".join([self.forms[i] for i in ids]) if self.as_tokens else "".join(self.stream(iter(ids)))


_LOADED: dict[tuple[type, int], Encoder | Decoder] = {}


def _loaded(kind: type, shared) -> Encoder | Decoder:
    """A worker's coder for a broadcast file; tasks of one worker share what it remembers."""
    spec = shared.value
    key = (kind, hash(spec))
    if key not in _LOADED:
        _LOADED[key] = kind(spec)
    return _LOADED[key]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ``ids`` (array<int>) of each whole text in place of the text.

    ``tokenizer`` is the path of the tokenizer file, read once by the caller and broadcast (a vocabulary,
    a few MB). A null or blank text has no ids. A column named like ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    kept = [f for f in docs.schema if f.name not in (text, ids)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(Encoder, shared)
        for block in text_blocks(batches, text):
            packed = [encoder.encode(t or "") for t in block.rows.column(text).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([*(block.rows.column(n) for n in names), pa.ListArray.from_arrays(pa.array(offsets), values)], [*names, ids])

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{ids}` array<int>"]
    return docs.select(*(F.col(f"`{n}`") for n in [*names, text])).mapInArrow(run, ", ".join(columns))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded", plain: str = "plain") -> DataFrame:
    """``docs`` with the decoded ``text`` of its ``ids``, as the tokenizer's library gives it, and the ``plain`` text
    that their bytes spell. Null ids give empty texts; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    docs = docs.drop(text, plain)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _loaded(Decoder, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                listed = [x.values.to_numpy().tolist() if x.is_valid else [] for x in rows.column(ids)]
                texts = pa.array([decoder.decode(x) for x in listed], pa.string())
                spelled = pa.array(["".join(decoder.stream(iter(x))) for x in listed], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts, spelled], [*names, text, plain])

    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{text}` string", f"`{plain}` string"]))
