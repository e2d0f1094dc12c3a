"""Log probabilities of texts under a model of word triples that spells words it doesn't know.

A text is its words in lower case and an end. Each is judged by the two words before it: its share of what
followed them in training, mixed with its share of what followed the last one, and that with its chance
on its own. This is its share of all training tokens, mixed with the probability of its spelling (each byte
given up to four before it) and with its share of the text so far, as texts keep to their language and subject.

Counts of word pairs and triples and of spellings are held in a log-frequency Bloom filter: a count is
rounded down to one of ``COUNTS``, and the filter holds the hash once for each of these up to it, so that
membership probes find the count again. The filter is spread by hash over as many pieces as the texts need.
Hashes are sent to their pieces, which fill themselves, answer, and are dropped: no task holds the whole filter.

Words are counted exactly, and their counts never meet in one place: documents lie in blocks of
some MB, and each block gets the counts of just the words it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored
from accesslens.llm.words import FOLDED, Texts, Words, find_words, mix, text_blocks

#: Text of a block of documents that is scored together.
BLOCK = 12 << 20
#: Words that are spelled together.
WORDS = 50000
ORDER = 5
#: The counts that the filter tells apart, 0 and about four for each doubling.
COUNTS = np.unique([0, *(int(np.ceil(2 ** (k / 4))) for k in range(240))]).astype(float)
PROBES, BITS_EACH = 4, 16
#: Text for each piece of the filter, and the least number of pieces.
PIECE, LEAST_PIECES = 4 << 20, 64
#: Ranges in which the hashes of a block are sorted one after another.
RANGES = 16
#: How many observations the next shorter context counts for, in spellings and in words.
SMOOTHING = 2.0
PAIRS, TRIPLES = 100.0, 30.0
#: Weight of the text so far, which half applies after ``WARM`` words.
RECENT, WARM = 0.3, 20
_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_LEVELS = np.arange(len(COUNTS), dtype=_U) * _U(0xC2B2AE3D27D4EB4F)
_START, _END = mix(np.array([1001, 1002], _U))


class Spellings(NamedTuple):
    """Words as one row of symbols, each after a start and before an end; ``place`` counts from the start."""

    symbols: np.ndarray
    word: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spellings:
        size = end - start + 2
        first = np.cumsum(size) - size
        word = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(word)) - first[word]
        at = np.clip(start[word] + place - 1, 0, max(len(data) - 1, 0))
        symbols = FOLDED[data[at]] if len(data) else np.zeros(len(word), _U)
        symbols[place == 0] = _START
        symbols[place == size[word] - 1] = _END
        return cls(symbols, word, place)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to ``ORDER``: where runs of symbols end, and their hashes."""
        for n in range(1, ORDER + 1):
            at = np.flatnonzero(self.place >= n - 1)
            hashes = np.full(len(at), n, _U)
            for k in range(n - 1, -1, -1):
                hashes = (hashes + self.symbols[at - k]) * _ODD
            yield at, mix(hashes)


def earlier_counts(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word, given by number, how often its text held it before."""
    order = np.lexsort((word, text))
    new = np.ones(len(word), bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (word[order][1:] != word[order][:-1])
    at = np.arange(len(word))
    before = np.empty(len(word), np.int64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return before


def most(counts: np.ndarray) -> np.ndarray:
    """The greatest count that is rounded down to each of ``counts``.

    What follows a context is rounded down; with the context taken this way, all that follows it adds up to 1 at most.
    """
    return COUNTS[np.minimum(np.searchsorted(COUNTS, counts, "right"), len(COUNTS) - 1)] - 1


class CountFilter(NamedTuple):
    """A piece of the Bloom filter of rounded counts; its size follows from what it holds."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> CountFilter:
        """The filter of distinct hashes with counts of at least one."""
        levels = np.searchsorted(COUNTS, counts, "right") - 1
        made = cls(np.zeros(1 << int(levels.sum() * BITS_EACH).bit_length(), bool))
        for level in range(1, levels.max(initial=0) + 1):
            hashes, levels = hashes[levels >= level], levels[levels >= level]
            for place in made._places(hashes, level):
                made.bits[place] = True
        return made

    def _places(self, hashes: np.ndarray, level: int) -> Iterator[np.ndarray]:
        value = mix(hashes + _LEVELS[level])
        step = value >> _U(32) | _U(1)
        for k in range(PROBES):
            yield (value + step * _U(k)) & _U(len(self.bits) - 1)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, the place of its count in ``COUNTS``: the last level up to which it has all."""
        found, at = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for level in range(1, len(COUNTS)):
            has = np.ones(len(at), bool)
            for place in self._places(hashes[at], level):
                has &= self.bits[place]
            at = at[has]
            if not len(at):
                break
            found[at] = level
        return found


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, lowest bytes first, without the high bytes that none needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view("<u8").ravel()


def _keys(hashes: np.ndarray) -> np.ndarray:
    """What is sent of hashes: 44 bits, by which they are sorted and dealt to pieces."""
    return hashes >> _U(20)


def _piece(keys: np.ndarray, pieces: int) -> np.ndarray:
    """The piece of the filter for each key; they ascend with the keys."""
    return ((keys >> _U(12)) * _U(pieces) >> _U(32)).astype(np.int32)


def _in_ranges(keys: np.ndarray, pieces: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ascending ranges of keys, whole pieces each: where its keys are, the distinct ones, and which of these each is.

    So only a small part of the keys is sorted at a time, which takes several times their memory.
    """
    ranges = (_piece(keys, pieces) * RANGES // pieces).astype(np.uint8)
    for k in range(RANGES):
        at = np.flatnonzero(ranges == k)
        yield at, *np.unique(keys[at], return_inverse=True)


def _to_pieces(block: int, hashes: np.ndarray, times: np.ndarray, pieces: int) -> pa.RecordBatch:
    """A row for each piece of the filter, with the block's distinct hashes there and their counts in training."""
    rows: list[tuple[int, bytes, bytes]] = []
    for at, keys, own in _in_ranges(_keys(hashes), pieces):
        counts = np.bincount(own, times[at], len(keys)).astype(_U)
        piece = _piece(keys, pieces)
        first = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
        rows += [(piece[a], _packed(np.diff(keys[a:b], prepend=_U(0))), _packed(counts[a:b])) for a, b in zip(first, [*first[1:], len(keys)])]
    piece, steps, counts = zip(*rows) if rows else ((), (), ())
    columns = [pa.array([block] * len(rows), pa.int64()), pa.array(piece, pa.int64()), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "piece", "steps", "counts"])


_SENT = "block long, piece long, steps binary, counts binary"


def _answers(sent: DataFrame) -> DataFrame:
    """For each block and piece, the ``levels`` of the block's distinct hashes there, in order."""

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x), dtype=_U) for x in table["steps"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_unpacked(x) for x in table["counts"].to_pylist()]), len(distinct))
        levels = CountFilter.of(distinct[counts > 0], counts[counts > 0]).levels(distinct)
        rows: dict[int, list[np.ndarray]] = {}
        for block, own in zip(table["block"].to_pylist(), np.split(at, np.cumsum([len(k) for k in keys])[:-1])):
            rows.setdefault(block, []).append(own)
        # A block that several tasks read has several rows.
        found = [levels[own[0] if len(own) == 1 else np.unique(np.concatenate(own))].tobytes() for own in rows.values()]
        return pa.table({"block": pa.array(list(rows), pa.int64()), "piece": pa.array([table["piece"][0].as_py()] * len(rows), pa.int64()), "levels": pa.array(found, pa.binary())})

    return sent.groupBy("piece").applyInArrow(answer, "block long, piece long, levels binary")


def _levels_of(hashes: np.ndarray, pieces: list[int], levels: list[bytes]) -> np.ndarray:
    """The places in ``COUNTS`` of all hashes of a block, from the answers of the pieces."""
    answers, found, used = np.frombuffer(b"".join(x for _, x in sorted(zip(pieces, levels))), np.uint8), np.empty(len(hashes), np.uint8), 0
    for at, keys, own in _in_ranges(_keys(hashes), LEAST_PIECES):
        found[at] = answers[used : used + len(keys)][own]
        used += len(keys)
    return found


def _counts(hashes: np.ndarray, pieces: list[int], levels: list[bytes]) -> np.ndarray:
    """The rounded counts of all hashes of a block, from the answers of the pieces."""
    return COUNTS[_levels_of(hashes, pieces, levels)]


def spelling_scores(spellings: Spellings, counts: np.ndarray, symbols: float) -> np.ndarray:
    """The log10 probability of each word's spelling, from the counts of all its runs.

    ``symbols`` is the number counted in training.
    """
    chance = np.full(len(spellings.symbols), 1 / 257)
    context, used = np.zeros(0), 0
    for n, (at, _) in enumerate(spellings.runs(), 1):
        found = np.zeros(len(chance))
        found[at] = counts[used : used + len(at)]
        used += len(at)
        own = at[spellings.place[at] > 0]
        before = np.full(len(own), symbols) if n == 1 else np.maximum(most(context[own - 1]), found[own])
        chance[own] = (found[own] + SMOOTHING * chance[own]) / (before + SMOOTHING)
        context = found
    chance[spellings.place == 0] = 1
    return np.bincount(spellings.word, np.log10(chance))


class Tokens(NamedTuple):
    """The words and ends of a block of texts in a row; ``first`` has the place of each text's first."""

    text: np.ndarray
    first: np.ndarray
    is_word: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        """``pairs`` and ``triples`` are hashes of each token with the one or two before it."""
        n = len(words.counts)
        text, first = np.repeat(np.arange(n), words.counts + 1), words.first[:-1] + np.arange(n)
        is_word = np.zeros(len(text), bool)
        is_word[np.arange(len(words.hash)) + words.text] = True
        token = np.full(len(text), _END)
        token[is_word] = words.hash
        last = cls.before(token, first, _START)
        pairs = mix(last * _ODD + token)
        return cls(text, first, is_word, pairs, mix(cls.before(last, first, _START) * _ODD + pairs))

    @staticmethod
    def before(values: np.ndarray, first: np.ndarray, start: float) -> np.ndarray:
        """The value of the token before each, with ``start`` before a text's first."""
        moved = np.roll(values, 1)
        moved[first] = start
        return moved


def _found_in_blocks(batches: Iterator[pa.RecordBatch], find: Callable[[Texts], tuple]) -> Iterator[tuple[int, list]]:
    """For each block what ``find`` returns for its texts, a few at a time; of a block with very long texts, in several goes."""
    block, found, size = None, [], 0
    for texts in text_blocks(batches, "text"):
        which, offsets = texts.rows.column("block").to_numpy(), texts.offsets
        edges = [0, *(np.flatnonzero(np.diff(which)) + 1).tolist(), len(which)]
        for a, b in zip(edges, edges[1:]):
            if found and (which[a] != block or size >= 2 * BLOCK):
                yield block, found
                found, size = [], 0
            block = int(which[a])
            found.append(find(Texts(texts.rows.slice(a, b - a), texts.data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])))
            size += int(offsets[b] - offsets[a])
    if found:
        yield block, found


def _followers(rows: DataFrame, pieces: int) -> DataFrame:
    """The pairs and triples of words of each block, for the pieces of the filter."""

    def find(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens.of(find_words(texts.data, texts.offsets))
        train = texts.rows.column("train").to_numpy(zero_copy_only=False)[tokens.text]
        return np.concatenate([tokens.pairs, tokens.triples]), np.tile(train, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _found_in_blocks(batches, find):
            yield _to_pieces(block, *(np.concatenate(x) for x in zip(*found)), pieces)

    return rows.select("block", "train", "text").mapInArrow(run, _SENT)


def _placed(is_word: np.ndarray, of_words: np.ndarray, of_ends: float) -> np.ndarray:
    """One value for each word and end of some texts, all ends alike."""
    values = np.full(len(is_word), of_ends, float)
    values[is_word] = of_words
    return values


def _block_words(docs: DataFrame) -> DataFrame:
    """``block``, ``hash``, ``word`` and its count ``n`` in training texts, for all words of a block's texts."""

    def find(texts: Texts) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        words = find_words(texts.data, texts.offsets)
        hashes, first, at = np.unique(words.hash, return_index=True, return_inverse=True)
        n = np.bincount(at, texts.rows.column("train").to_numpy(zero_copy_only=False)[words.text], len(first))
        data = texts.data.tobytes()
        return hashes, pa.array([data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())], pa.binary()), n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _found_in_blocks(batches, find):
            hashes, words, n = zip(*found)
            distinct, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            n = np.bincount(at, np.concatenate(n), len(first)).astype(np.int64)
            columns = [pa.array(np.full(len(first), block)), pa.array(distinct.view(np.int64)), pa.concat_arrays(words).take(pa.array(first)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "hash", "word", "n"])

    return docs.select("block", "train", "text").mapInArrow(run, "block long, hash long, word binary, n long")


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and where each starts and ends."""
    size = np.array([len(w) for w in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, np.cumsum(size)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each block, which follow each other."""
    block, parts = None, []
    for batch in batches:
        which = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(which)) + 1).tolist(), len(which)]
        for a, b in zip(edges, edges[1:]):
            if b > a and which[a] != block and parts:
                yield block, pa.Table.from_batches(parts)
                parts = []
            if b > a:
                block = int(which[a])
                parts.append(batch.slice(a, b - a))
    if parts:
        yield block, pa.Table.from_batches(parts)


def _spelled(words: DataFrame, distinct: int) -> DataFrame:
    """``hash``, ``n`` and the log10 probability of the ``spelling`` of each word, learned from all that have ``n``."""
    symbols = float(words.agg(F.sum((F.octet_length("word") + 1) * F.col("n"))).first()[0] or 1)
    pieces = max(distinct // WORDS, LEAST_PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, own in _by_block(batches):
            spellings, n = Spellings.of(*_joined(own["word"].to_pylist())), own["n"].to_numpy()
            at, hashes = (np.concatenate(x) for x in zip(*spellings.runs()))
            yield _to_pieces(b, hashes, n[spellings.word[at]], pieces)

    def spell(own: pa.Table, answers: pa.Table) -> pa.Table:
        spellings = Spellings.of(*_joined(own["word"].to_pylist()))
        counts = _counts(np.concatenate([h for _, h in spellings.runs()]), answers["piece"].to_pylist(), answers["levels"].to_pylist())
        return pa.table({"hash": own["hash"], "n": own["n"], "spelling": pa.array(spelling_scores(spellings, counts, symbols).astype(np.float32))})

    answers = _answers(words.select("block", "word", "n").mapInArrow(run, _SENT))
    return words.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(spell, "hash long, n long, spelling float")


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text, learned from the rows for which ``held_out`` is not true.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (by word counts with one added to each) and ``score``.
    A null text is an end alone. With no training rows every token is unknown.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if(~F.col("held_out")).alias("texts"), F.count("*").alias("rows")).first()
    # Neighbouring rows share a block, so that most of its words are counted in one task. A row's place is
    # known only while it is read, so it is written with the text.
    each = max(1, BLOCK * size["rows"] // max(size["bytes"] or 0, 1))
    at = F.monotonically_increasing_id()
    block = F.shiftright(at, 33) * (1 << 33) + F.floor(at.bitwiseAND((1 << 33) - 1) / each)
    rows = stored(rows.withColumn("block", block).withColumn("train", ~F.col("held_out")), "texts")
    in_blocks = _block_words(rows)  # cheaper to find again than to keep
    words = in_blocks.groupBy("hash").agg(F.sum("n").alias("n"), F.min("word").alias("word"))
    at = F.monotonically_increasing_id()
    in_row = at.bitwiseAND((1 << 33) - 1)
    words = stored(words.withColumn("block", at - in_row + F.floor(in_row / WORDS)), "word_counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("words"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("all")).first()
    texts = size["texts"]
    tokens, distinct = (totals["tokens"] or 0) + texts, totals["words"] + (texts > 0)
    spelled = min(max((totals["once"] + 1) / (tokens + 2), 1e-6), 1.0)  # the share of tokens that are new words

    def score(texts_of: pa.Table, facts: pa.Table) -> pa.Table:
        answers = facts.filter(pc.is_valid(facts["levels"]))
        counts_of = facts.filter(pc.is_null(facts["levels"]))
        known, order = counts_of["hash"].to_numpy().view(_U), np.argsort(counts_of["hash"].to_numpy().view(_U))
        known, times, spelled_as = (x[order] for x in (known, counts_of["n"].to_numpy(), counts_of["spelling"].to_numpy()))
        none = np.zeros(0, _U)
        parts, hashes = [], []
        for part in text_blocks(texts_of.combine_chunks().to_batches(), "text"):
            words = find_words(part.data, part.offsets)
            run = Tokens.of(words)
            hashes += [run.pairs, run.triples]
            # Of all parts only what the scores need is kept.
            parts.append((part, words._replace(start=none, end=none), run._replace(pairs=none, triples=none)))
        if not parts:
            return schema.empty_table()
        levels = _levels_of(np.concatenate(hashes), answers["hash"].to_pylist(), answers["levels"].to_pylist())
        hashes.clear()
        levels = np.split(levels, np.cumsum([2 * len(r.text) for _, _, r in parts])[:-1])
        return pa.Table.from_batches([_score_block(*part, *np.split(COUNTS[x], 2), known, times, spelled_as) for part, x in zip(parts, levels)])

    def _score_block(
        block: Texts, words: Words, run: Tokens, pairs: np.ndarray, triples: np.ndarray, known: np.ndarray, times: np.ndarray, spelled_as: np.ndarray
    ) -> pa.RecordBatch:
        n = len(block.offsets) - 1
        hashes, at = np.unique(words.hash, return_inverse=True)
        place = np.searchsorted(known, hashes)
        c, spelling = times[place], spelled_as[place].astype(float)
        alone = (1 - spelled) * c / max(tokens, 1) + np.maximum(spelled * 10.0**spelling, 1e-300)
        each = lambda of_words, of_ends: _placed(run.is_word, of_words, of_ends)
        so_far = np.arange(len(run.text)) - run.first[run.text]
        recent = RECENT * so_far / (so_far + WARM)
        chance = (1 - recent) * each(alone[at], max((1 - spelled) * texts / max(tokens, 1), 1e-300))
        chance += recent * each(earlier_counts(words.text, at), 0) / np.maximum(so_far, 1)
        for found, context, weight in ((pairs, each(c[at], texts), PAIRS), (triples, most(pairs), TRIPLES)):
            context = np.maximum(Tokens.before(context, run.first, texts), found)
            chance = (found + weight * chance) / (context + weight)
        base = np.log10((each(c[at], texts) + 1) / (tokens + distinct + 1))
        total = lambda values: np.bincount(run.text, values, n)
        return pa.RecordBatch.from_arrays(
            [
                block.rows.column("doc_id"), block.rows.column("held_out"), pa.array(words.counts + 1, pa.int64()),
                pa.array(total(each(c[at], texts) > 0).astype(np.int64)), pa.array(np.full(n, tokens, np.int64)),
                pa.array(total(base)), pa.array(total(np.log10(chance))),
            ],
            schema=schema,
        )

    fields = [("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    schema = pa.schema([("doc_id", pa.int64()), *fields])
    counts = in_blocks.select("block", "hash").join(_spelled(words, totals["all"]), "hash")
    answers = _answers(_followers(rows, max((size["bytes"] or 0) // PIECE, LEAST_PIECES)))
    facts = counts.select("block", "hash", "n", "spelling", F.lit(None).cast("binary").alias("levels"))
    facts = facts.union(answers.select("block", F.col("piece").alias("hash"), F.lit(None), F.lit(None), "levels"))
    grouped = rows.select("block", F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").groupBy("block").cogroup(facts.groupBy("block"))
    return grouped.applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
