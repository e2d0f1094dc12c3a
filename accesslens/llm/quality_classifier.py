"""A text classifier with learned embeddings of words and their parts.

A document is the mean of the vectors of its features: its words, pairs of words, and the runs of three
and four bytes inside words, each hashed to one of ``BUCKETS`` vectors. A softmax layer turns the mean
into the odds of the two labels. Vectors and layer are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled documents. As the softmax of a mean is linear in the features,
scoring needs just one number for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslens.llm.samples import labelled_sample
from accesslens.llm.words import EXACT, NOT_SPACE, Texts, find_words, mix, text_blocks

BUCKETS = 1 << 16
DIMENSIONS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = 1  # the bucket of a word that follows itself
#: A mean has thousands of small parts, so vectors take longer steps than the layer.
VECTOR_STEPS = 20


def document_features(block: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of a block's texts, kind by kind: each one's text, ascending, and its bucket."""
    words = find_words(block.data, block.offsets, fold=False)
    bucket = lambda h: (h >> np.uint64(48)).astype(np.int64)
    yield words.text, bucket(words.hash)
    if len(words.hash) > 1:
        pair = np.flatnonzero(words.text[1:] == words.text[:-1])
        same = words.hash[pair] == words.hash[pair + 1]
        yield words.text[pair], np.where(same, _REPEATED, bucket(mix(words.hash[pair] * _ODD + words.hash[pair + 1])))
    values, inside = EXACT[block.data], NOT_SPACE[block.data]
    text = np.repeat(np.arange(len(block.offsets) - 1, dtype=np.int32), np.diff(block.offsets))
    for n in (3, 4):
        size = len(values) - n + 1
        if size <= 0:
            return
        hashes, whole = values[:size].copy(), inside[:size].copy()
        for k in range(1, n):
            hashes *= _ODD
            hashes += values[k : k + size]
            whole &= inside[k : k + size]
        whole &= text[:size] == text[n - 1 :]
        at = np.flatnonzero(whole)
        yield text[at], bucket(hashes[at] * _ODD)


class Model(NamedTuple):
    """Log odds of label 1: ``bias`` plus the mean over a text's features of ``weights``."""

    weights: np.ndarray
    bias: float

    def scores(self, block: Texts) -> np.ndarray:
        n = len(block.offsets) - 1
        total, count = np.zeros(n), np.zeros(n)
        for text, buckets in document_features(block):
            total += np.bincount(text, self.weights[buckets], n)
            count += np.bincount(text, minlength=n)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _sample_features(sample: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets and their shares for each sampled document, its label and weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            n = len(block.offsets) - 1
            keys = np.concatenate([text.astype(np.int64) * BUCKETS + b for text, b in document_features(block)])
            keys, times = np.unique(keys, return_counts=True)
            first = np.searchsorted(keys, np.arange(n + 1) * BUCKETS)
            packed = [(keys[a:b] % BUCKETS).astype(np.uint16).tobytes() for a, b in zip(first, first[1:])]
            shares = [(times[a:b] / max(times[a:b].sum(), 1)).astype(np.float32).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(shares, pa.binary()), block.rows.column("label"), block.rows.column("weight")], ["b", "s", "label", "weight"])

    rows = sample.mapInArrow(run, "b binary, s binary, label int, weight double").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.b), bytes(r.s)))
    return [np.frombuffer(r.b, np.uint16) for r in rows], [np.frombuffer(r.s, np.float32) for r in rows], np.array([r.label for r in rows], np.int64), np.array([r.weight for r in rows])


def train(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 1500, epochs: int = 12, rate: float = 1.0, batch: int = 16) -> Model:
    """Fit the model on up to ``per_class`` labelled documents of each class, whole texts.

    Without labels of both classes, every text gets the share of label 1 (or 0.5) as its score.
    """
    buckets, shares, y, weight = _sample_features(labelled_sample(docs, labels, label, per_class))
    if len(set(y.tolist())) < 2:
        return Model(np.zeros(BUCKETS), {(): 0.0, (0,): -5.0, (1,): 5.0}[tuple(set(y.tolist()))])
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    balanced = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean()).astype(np.float32)
    for epoch in range(epochs):
        step, order = rate * (1 - epoch / epochs), random.permutation(len(y))
        for at in np.split(order, range(batch, len(order), batch)):
            ids, part = np.concatenate([buckets[i] for i in at]), np.concatenate([shares[i] for i in at])
            row = np.repeat(np.arange(len(at)), [len(buckets[i]) for i in at])
            member = np.zeros((len(at), len(ids)), np.float32)
            member[row, np.arange(len(ids))] = part
            mean = member @ vectors[ids]
            odds = np.exp((z := mean @ layer + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(at)), y[at]] -= 1
            error *= balanced[at, None]
            np.subtract.at(vectors, ids, VECTOR_STEPS * step * (member.T @ (error @ layer.T)))
            layer -= step * mean.T @ error / len(at)
            bias -= step * error.sum(0) / len(at)
    total = np.bincount(y, weight, 2)
    prior = np.log(total[1] / total[0])  # trained as if both labels were equally frequent
    difference = layer[:, 1] - layer[:, 0]
    return Model((vectors @ difference).astype(np.float64), float(bias[1] - bias[0] + prior))


def score_texts(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text; null and empty texts get that of no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 512 KB
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            scores = pa.array(shared.value.scores(block), pa.float64())
            yield pa.RecordBatch.from_arrays([*block.rows.columns, scores], [*block.rows.schema.names, score])

    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{score}` double"]))
