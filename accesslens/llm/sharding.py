"""Shards of near-equal size whose documents are alike, cut as the leaves of a k-d tree.

The tree splits all rows along the metadata dimension in which they are spread widest, at the weighted
median (or the fraction that the leaves on each side need), then each side again. A median is found by
narrowing a range of keys: one aggregation counts the bytes in 1,024 parts of the range of every node of
a level, and the part that holds the median is the next range. No row is sorted or sent to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import stored

#: A key has 20 bits for the place along the dimension, 20 for the text and 20 for the document.
PLACE, WHOLE, STEP = 20, 60, 10
#: A cut may leave this share of a shard on the wrong side, to keep equal texts together.
TOLERANCE = 0.002
#: About as many rows are numbered in one task.
NUMBERED = 50_000


def _by_node(values: dict[int, object]) -> Column:
    """The value given for a row's node; null for other nodes."""
    return F.coalesce(*(F.when(F.col("node") == n, v if isinstance(v, Column) else F.lit(v)) for n, v in values.items()))


def _medians(keyed: DataFrame, fractions: dict[int, float], leaves: dict[int, int]) -> dict[int, int]:
    """For each node, the key below which the given fraction of its bytes lies."""
    totals = {r.node: r.bytes for r in keyed.groupBy("node").agg(F.sum("size").alias("bytes")).collect()}
    aims = {n: total * fractions[n] for n, total in totals.items()}
    cuts = dict.fromkeys(fractions, 0)
    ranges = {n: (0, 0) for n in totals}  # start of the range that holds the cut, bytes below it
    for bits in range(WHOLE - STEP, -1, -STEP) if ranges else ():
        inside = F.shiftright("key", bits + STEP) == _by_node({n: at >> (bits + STEP) for n, (at, _) in ranges.items()})
        parts = keyed.where(inside).groupBy("node", F.shiftright("key", bits).alias("part")).agg(F.sum("size").alias("bytes"))
        below = F.sum("bytes").over(Window.partitionBy("node").orderBy("part")) - F.col("bytes")
        aim = _by_node({n: float(aims[n] - below) for n, (_, below) in ranges.items()})
        last = parts.withColumn("below", below).where(F.col("below") <= aim).groupBy("node").agg(F.max(F.struct("part", "below", "bytes")).alias("x"))
        for r in last.collect():
            start, below = r.x.part << bits, ranges[r.node][1] + r.x.below
            ranges[r.node] = (start, below)
            if bits == 0 or r.x.bytes <= TOLERANCE * totals[r.node] / leaves[r.node]:
                after = below + r.x.bytes - aims[r.node] < aims[r.node] - below
                cuts[r.node] = start + (after << bits)
                del ranges[r.node]
        if not ranges:
            break
    return cuts


def kd_shards(docs: DataFrame, size: str, text_hash: str, dimensions: Sequence[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``shard``, and with ``slot``, the row's number in its shard from 0 without gaps.

    ``size`` names the bytes of a row (null: 0); ``text_hash`` a number that is equal for equal texts;
    ``dimensions`` numeric columns, each scaled to its own range (null: lowest). Give the number of
    ``shards``, or ``target_bytes`` for shards of about that size. Rows of equal texts stay together if
    their dimensions are equal and the cut does not need to divide them. An empty table stays empty.
    """
    bounds = docs.select(*(f(F.col(d).cast("double")).alias(f"{k}_{d}") for d in dimensions for k, f in (("low", F.min), ("high", F.max))), F.sum(size).alias("bytes"), F.count("*").alias("rows")).first()
    leaves = shards or max(1, -(-(bounds["bytes"] or 0) // target_bytes))
    tie = F.shiftright(F.xxhash64(text_hash, size), 44).bitwiseAND((1 << PLACE) - 1) * (1 << PLACE)
    tie = tie + F.shiftright(F.xxhash64(*docs.columns), 44).bitwiseAND((1 << PLACE) - 1)
    keys = {}
    for i, d in enumerate(dimensions):
        low, high = bounds[f"low_{d}"] or 0.0, bounds[f"high_{d}"] or 0.0
        scaled = F.coalesce((F.col(d) - low) / ((high - low) or 1.0) * ((1 << PLACE) - 1), F.lit(0.0)).cast("long")
        keys[f"_key{i}"] = scaled * (1 << 2 * PLACE) + tie
    rows = docs.withColumns(keys).withColumns({"_size": F.coalesce(F.col(size).cast("long"), F.lit(0)), "node": F.lit(0)})
    rows, nodes = stored(rows, "keys"), {0: leaves}  # the first shard of each node, and its number of shards
    while split := {n: k for n, k in nodes.items() if k > 1}:
        place = lambda f, k: F.shiftright(f(k), 2 * PLACE)
        spread = rows.groupBy("node").agg(*((place(F.max, k) - place(F.min, k)).alias(k) for k in keys)).collect()
        widest = {n: next(iter(keys)) for n in split} | {r.node: max(keys, key=lambda k: r[k]) for r in spread if r.node in split}
        key = _by_node({n: F.col(k) for n, k in widest.items()})
        keyed = rows.where(F.col("node").isin(*split)).select("node", key.alias("key"), F.col("_size").alias("size"))
        cuts = _medians(keyed, {n: k // 2 / k for n, k in split.items()}, split)
        above = _by_node({n: F.when(F.col(widest[n]) >= cuts[n], n + k // 2) for n, k in split.items()})
        rows = stored(rows.withColumn("node", F.coalesce(above, "node")), "keys")
        nodes |= {n + k // 2: k - k // 2 for n, k in split.items()} | {n: k // 2 for n, k in split.items()}
    part = F.pmod(F.xxhash64(*docs.columns), F.lit(1 + bounds["rows"] // NUMBERED // leaves))
    rows = rows.withColumn("shard", F.col("node")).withColumn("_part", part).select(*docs.columns, "shard", "_part")
    counts = rows.groupBy("shard", "_part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_part")) - F.col("count")
    starts = counts.select("shard", "_part", before.alias("_start"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(docs.columns[0])) - 1
    return rows.withColumn("_number", number).join(starts, ["shard", "_part"]).select(*docs.columns, "shard", (F.col("_start") + F.col("_number")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Every row of ``docs`` in one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null: none, and 8 for the id), ``text_crc32``,
    ``shard`` and ``slot``. The dimensions are length, bytes per character and language, so that a
    shard holds texts that are alike, and copies of a text fall into the same shard.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    n_bytes, n_chars = F.octet_length(data), F.char_length(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (n_bytes + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.log2(n_bytes + F.lit(1.0)).alias("length"),
        (n_bytes / F.greatest(n_chars, F.lit(1))).alias("width"),
        F.pmod(F.xxhash64(F.col(lang)), F.lit(1 << PLACE)).alias("language"),
    )
    placed = kd_shards(stored(rows, "sizes"), "size", "text_crc32", ["length", "width", "language"], shards)
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
