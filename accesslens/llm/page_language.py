"""The language of web pages, from all evidence that a page gives.

Four kinds of evidence are multiplied for each language: how likely it makes the page's text (runs of
three bytes), the language that the markup declares, the last part of the host name, and how often the
host's pages are in it. What a declaration or suffix says about the language is counted over all pages,
as is each host's share of languages; hosts with few pages lean on their parent domain, and domains on
all pages. All counts are grouped aggregations of the texts' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import stored
from accesslens.llm.words import FOLDED, mix, text_blocks

BUCKETS = 1 << 16
#: Neighbouring runs say much the same; a text counts as this share of its runs, all of them.
INDEPENDENT = 0.05
#: Pages that the next wider group counts for in a host's or domain's shares.
LEAN = 5.0
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


class TextModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every three bytes, with all that are not letters alike."""
    letters = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    values = np.where(letters, FOLDED[data], np.uint64(7))
    size = max(len(data) - 2, 0)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero((text[:size] == text[2:]) & (letters[:size] | letters[1 : size + 1] | letters[2:]))
    hashes = mix(values[whole] * np.uint64(31) + mix(values[whole + 1] * np.uint64(31) + mix(values[whole + 2])))
    return text[whole], (hashes >> np.uint64(48)).astype(np.int64)


def train(texts: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> TextModel:
    """Learn every language from up to ``per_language`` of its texts, copies counted once.

    Which texts depends on a hash of the text. Null and empty texts and null languages are left out.
    """
    known = texts.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text != ''").withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = known.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    sample = stored(known.join(chosen, ["lang", "key"]).dropDuplicates(["lang", "key"]).select("lang", "text"), "language-sample")
    names = sorted(r.lang for r in sample.select("lang").distinct().collect())
    number = {name: k for k, name in enumerate(names)}
    counts = np.zeros((BUCKETS, len(names)), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            text, bucket = _runs(block.data, block.offsets)
            spoken = np.array([number[name] for name in block.rows.column("lang").to_pylist()])
            found, n = np.unique(spoken[text] * BUCKETS + bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found // BUCKETS), pa.array(found % BUCKETS), pa.array(n)], ["language", "bucket", "n"])

    found = sample.mapInArrow(run, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    for r in found.toLocalIterator():  # at most BUCKETS rows for each language
        counts[r.bucket, r.language] = r.n
    return TextModel(names, np.log((counts + 0.5) / (counts.sum(0) + 0.5 * BUCKETS)))


def _text_probabilities(pages: DataFrame, model: TextModel) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(model)  # 256 KB for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for block in text_blocks(batches, "text"):
            n, (text, bucket) = len(block.offsets) - 1, _runs(block.data, block.offsets)
            logs = np.stack([np.bincount(text, weights[bucket, k], n) for k in range(weights.shape[1])], axis=1) * INDEPENDENT
            odds = np.exp(logs - logs.max(1, keepdims=True))
            shares = (odds / odds.sum(1, keepdims=True)).ravel()
            column = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * weights.shape[1], pa.int32()), pa.array(shares))
            rest = [f.name for f in block.rows.schema if f.name != "text"]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in rest), column], [*rest, "by_text"])

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "text"]
    return pages.mapInArrow(run, ", ".join([*rest, "by_text array<double>"]))


def _added(column: str, n: int) -> Column:
    return F.array(*(F.sum(F.get(column, F.lit(k))) for k in range(n)))


def identify_languages(pages: DataFrame, model: TextModel, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The most likely language of each page.

    Returns ``page_id``, ``lang``, its ``probability``, ``text_lang`` (by the text alone), ``declared`` (the
    primary language of the html element), ``suffix`` and ``host``. A page without text, declaration or
    url gets what the remaining evidence says, at last the most common language. Of equally likely
    languages the first by name is chosen. Without any language in the model, ``lang`` is null.
    """
    n = len(model.languages)
    source, address = F.coalesce(F.col(html), F.lit("")), F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(source, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), declared.alias("declared"), F.regexp_replace(source, MARKUP, " ").alias("text"))
    rows = rows.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.regexp_replace("host", r"^[^.]*\.(?=[^.]*\.)", "")})
    if n == 0:
        none = F.lit(None).cast("string")
        return rows.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), "declared", "suffix", "host")
    rows = stored(_text_probabilities(rows, model), "by_text")
    hosts = rows.groupBy("host", "domain").agg(_added("by_text", n).alias("of_host"))
    domains = hosts.groupBy("domain").agg(_added("of_host", n).alias("of_domain"))
    everything = domains.agg(_added("of_domain", n).alias("x")).first().x
    total = sum(x or 0 for x in everything) or 1.0
    overall = F.array(*(F.lit(((x or 0) + 0.01) / (total + 0.01 * n)) for x in everything))

    def leaning(counts: str, wider: Column) -> Column:
        held = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, wider, lambda c, w: (c + LEAN * w) / (held + LEAN))

    domains = domains.select("domain", leaning("of_domain", overall).alias("of_domain"))
    hosts = hosts.join(domains, "domain").select("host", leaning("of_host", F.col("of_domain")).alias("prior"))
    evidence = rows.join(hosts, "host")
    # How much more often than overall a declaration or suffix comes with each language.
    for kind in ("declared", "suffix"):
        counts = rows.groupBy(kind).agg(_added("by_text", n).alias("counts"))
        ratio = F.zip_with(leaning("counts", overall), overall, lambda a, b: a / b)
        evidence = evidence.join(counts.select(kind, F.when(F.col(kind) == "", F.array_repeat(F.lit(1.0), n)).otherwise(ratio).alias(f"by_{kind}")), kind)
    joint = F.zip_with(F.zip_with("by_text", "prior", lambda a, b: (a + 1e-9) * b), F.zip_with("by_declared", "by_suffix", lambda a, b: a * b), lambda a, b: a * b)
    names = F.array(*map(F.lit, model.languages))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    scored = evidence.withColumn("joint", joint)
    sure = F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)
    return scored.select("page_id", best(F.col("joint")).alias("lang"), sure.alias("probability"), best(F.col("by_text")).alias("text_lang"), "declared", "suffix", "host")
