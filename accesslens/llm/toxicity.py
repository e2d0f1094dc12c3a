"""Toxic documents, by a weighted grammar of finite-state transducers over clauses.

Words are read as symbols: insults with weights, threats, targets, negations, verbs of reported speech.
Five small transducers read each clause side by side: one adds up insults, one threats against a target,
and the others change what these count if the clause has a target, is negated or reports somebody's
words. A document's score follows from the sum over its clauses.

The insults are learned from labelled documents as words or word beginnings, so that inflected and
compound forms match too. One is accepted only if chance would hardly find it among all the word
beginnings that were looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.near_duplicates import shingle_sets
from accesslens.llm.samples import labelled_sample
from accesslens.llm.words import FOLDED, LETTERS_DIGITS, Words, find_words, mix, span_hashes, text_blocks

#: Bytes of the word beginnings that are looked at; whole words are another kind.
SHORTEST, LONGEST = 3, 10
_U = np.uint64
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Common words of each kind in English, German, French and Spanish.
GRAMMAR_WORDS = {
    THREAT: "kill hurt destroy beat töten umbringen verprügeln tuer frapper matar golpear",
    TARGET: "you your he she they them him her du dich ihr sie er tu toi vous il elle ils tú te usted él ella ellos",
    NEGATION: "not never no isn't nicht nie kein keine ne pas jamais nunca jamás",
    REPORT: "said says called wrote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: A threat against a target counts as this much; insults have their learned weights.
THREAT_WEIGHT = 3.0
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".!?;:\n")] = True


class Transducer(NamedTuple):
    """``moves`` maps (state, symbol) to (next state, output); other symbols keep the state."""

    moves: dict[tuple[int, int], tuple[int, float]]

    def run(self, symbols: list[int]) -> Iterator[float]:
        state = 0
        for symbol in symbols:
            state, out = self.moves.get((state, symbol), (state, 0.0))
            yield out


#: Outputs 1 at each insult, and at a threat's target or a target's threat.
ABUSE = Transducer({(0, INSULT): (0, 1.0), (2, INSULT): (2, 1.0), (1, INSULT): (1, 1.0), (0, THREAT): (1, 0.0), (0, TARGET): (2, 0.0), (1, TARGET): (2, 1.0), (2, THREAT): (0, 1.0)})
#: Outputs a change of the clause's factor: once for a target, a negation, a report before the abuse.
AIMED = Transducer({(0, TARGET): (1, 0.5)})
NEGATED = Transducer({(0, NEGATION): (1, 0.0), (1, INSULT): (2, -0.4), (1, THREAT): (2, -0.4)})
REPORTED = Transducer({(0, REPORT): (1, 0.0), (1, INSULT): (2, -0.3), (1, THREAT): (2, -0.3)})


def clause_score(symbols: list[int], weights: list[float]) -> float:
    """The abuse in a clause, times the factor that its target, negation and report give."""
    abuse = sum(out * (w if kind == INSULT else THREAT_WEIGHT) for out, w, kind in zip(ABUSE.run(symbols), weights, symbols))
    return abuse * (1 + sum(sum(t.run(symbols)) for t in (AIMED, NEGATED, REPORTED)))


def _beginnings(data: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and the hashes of their beginnings, shortest first, and at last of all whole words."""
    size = words.end - words.start
    for n in range(SHORTEST, LONGEST + 1):
        long = np.flatnonzero(size >= n)
        yield long, mix(span_hashes(data, words.start[long], words.start[long] + n, FOLDED) + _U(n))
    yield np.arange(len(size)), words.hash


class Grammar(NamedTuple):
    """Sorted hashes of patterns with their kind and weight, and the odds of a document's score."""

    patterns: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def document_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the sum of its clauses' scores."""
        words = find_words(data, offsets, LETTERS_DIGITS)
        kind, weight = np.zeros(len(words.hash), np.int64), np.zeros(len(words.hash))
        for at, hashes in _beginnings(data, words):
            place = np.minimum(np.searchsorted(self.patterns, hashes), len(self.patterns) - 1)
            hit = self.patterns[place] == hashes
            kind[at[hit]], weight[at[hit]] = self.kinds[place[hit]], self.weights[place[hit]]
        clause = np.cumsum(_BREAKS[data])[words.start] + words.text if len(data) else words.text
        matters = np.isin(clause, clause[(kind == INSULT) | (kind == THREAT)]) & (kind != OTHER)
        at, totals = np.flatnonzero(matters), np.zeros(len(offsets) - 1)
        for run in np.split(at, np.flatnonzero(np.diff(clause[at])) + 1) if len(at) else []:
            totals[words.text[run[0]]] += clause_score(kind[run].tolist(), weight[run].tolist())
        return totals

    def odds(self, totals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(np.maximum(totals, 0)) + self.bias)))


def _grammar(found: dict[int, float]) -> Grammar:
    rows = {int(h): (INSULT, w) for h, w in found.items()}
    for kind, text in GRAMMAR_WORDS.items():
        data = np.frombuffer(text.encode(), np.uint8)
        rows = {int(h): (kind, 0.0) for h in find_words(data, np.array([0, len(data)]), LETTERS_DIGITS).hash} | rows
    hashes = np.array(sorted(rows), _U)
    return Grammar(hashes, np.array([rows[int(h)][0] for h in hashes]), np.array([rows[int(h)][1] for h in hashes]))


def _learned_insults(sample: DataFrame, certainty: float = 3.0) -> dict[int, float]:
    """Word beginnings that toxic documents of the sample hold far more often, with their log odds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = find_words(block.data, block.offsets, LETTERS_DIGITS)
            label = block.rows.column("label").to_numpy()
            shorter, parts = np.zeros(len(words.hash), _U), []
            for at, hashes in _beginnings(block.data, words):
                parts.append((words.text[at], hashes, shorter[at]))
                shorter[at] = hashes
            text, hashes, shorter = (np.concatenate(x) for x in zip(*parts))
            _, once = np.unique(mix(hashes + mix(text.astype(_U))), return_index=True)
            text, hashes, shorter = text[once], hashes[once], shorter[once]
            keys, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            toxic = np.bincount(at, label[text], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(shorter[first].view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(keys)))], ["pattern", "shorter", "toxic", "n"])

    # Copies of a document would make its rare words look like a pattern.
    copies = shingle_sets(sample.withColumn("copy", F.col("text")), "copy", 5)
    for k in (0, 1):
        copies = copies.dropDuplicates(["label", "least"] if k else ["label", "set_id"]).withColumn("least", F.coalesce(F.get("sketch", F.lit(k)), F.xxhash64("set_id")))
    sample = copies.dropDuplicates(["label", "least"]).select("text", "label")
    counts = sample.groupBy("label").count().collect()
    totals = {r.label: r["count"] for r in counts}
    if len(totals) < 2:
        return {}
    share = totals[1] / sum(totals.values())
    seen = sample.mapInArrow(run, "pattern long, shorter long, toxic long, n long").groupBy("pattern").agg(F.min("shorter").alias("shorter"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    rate = F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    gain = F.col("toxic") * F.log(rate / share) + F.when(clean > 0, clean * F.log((1 - rate) / (1 - share))).otherwise(0)
    likely = seen.where((rate > 0.9) & (gain > certainty)).withColumn("gain", gain)
    tried = F.log(F.lit(float(max(seen.count(), 1))))
    rows = likely.where(F.col("gain") > tried + certainty).collect()  # bounded by the sample's size
    longer = {}
    for r in rows:
        longer[r.shorter] = max(longer.get(r.shorter, 0), r.toxic)
    # Of beginnings of each other that match the same documents, the longest is the most specific.
    kept = [r for r in rows if longer.get(r.pattern, 0) < 0.95 * r.toxic]
    return {r.pattern % (1 << 64): float(np.log((r.toxic + 0.5) / (r.n - r.toxic + 0.5) * (1 - share) / share)) for r in kept}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000) -> Grammar:
    """Learn insults and the odds of a score from up to ``per_class`` labelled documents of each class."""
    sample = labelled_sample(docs, labels, label, per_class)
    grammar = _grammar(_learned_insults(sample))
    rows = score_texts(sample, grammar, total="total").select("label", "weight", "total").collect()
    if not rows:
        return grammar._replace(bias=-2.0)
    y, weight = np.array([r.label for r in rows], float), np.array([r.weight for r in rows])
    x = np.stack([np.log1p(np.maximum([r.total for r in rows], 0)), np.ones(len(rows))], axis=1)
    fit, calm = np.array([1.0, -2.0]), np.diag([0.1, 0.1])
    for _ in range(50):  # Newton's method; the penalty keeps the odds finite where a score settles the label
        p = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (weight * (p - y)) + calm @ fit
        fit = fit - np.clip(np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + calm, slope), -2, 2)
    return grammar._replace(slope=float(max(fit[0], 0)), bias=float(fit[1]))


def score_texts(docs: DataFrame, grammar: Grammar, text: str = "text", total: str = "clause_total", score: str = "score") -> DataFrame:
    """``docs`` with the ``total`` of its clauses and the probability ``score`` that each whole text is toxic.

    Null and empty texts have no clauses. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)  # a few thousand patterns at most
    docs = docs.drop(total, score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            totals = shared.value.document_scores(block.data, block.offsets)
            found = [pa.array(totals), pa.array(shared.value.odds(totals))]
            yield pa.RecordBatch.from_arrays([*block.rows.columns, *found], [*block.rows.schema.names, total, score])

    columns = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{total}` double", f"`{score}` double"]
    return docs.mapInArrow(run, ", ".join(columns))
