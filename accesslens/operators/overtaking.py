"""Sums over all rows that come earlier in one order and later in another.

Such pairs grow with the square of the rows, so they are never formed. Both orders are cut into blocks. Pairs
within a block of either order are summed by one task for each block; all others lie in different blocks of both,
so the blocks' totals suffice. With blocks of about ``SPREAD * sqrt(n)`` rows, there are at most ``n / SPREAD**2`` totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD, LEAST_BLOCK = 8, 1024


def earlier_and_greater(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each place, the sum of ``weight`` over all places with a smaller ``x`` and a greater ``y``."""
    n = len(x)
    in_x = np.lexsort((y, x))  # of equal x, none comes before a smaller y
    weight, sums = weight[in_x], np.zeros(n, np.int64)
    by_y = np.lexsort((-np.arange(n), -y[in_x]))  # of equal y, the later place comes first and misses the earlier
    half = 1
    while half < n:
        # Places in pairs of neighbouring halves, each pair from the greatest y down: the left ones add to the right ones.
        order = by_y[np.argsort(by_y // (2 * half), kind="stable")]
        left = order // half % 2 == 0
        total = np.cumsum(np.where(left, weight[order], 0))
        pair = order // (2 * half)
        before = np.concatenate([[0], total])[np.searchsorted(pair, pair)]
        sums[order[~left]] += (total - before)[~left]
        half *= 2
    found = np.empty(n, np.int64)
    found[in_x] = sums
    return found


def _within(first: str, second: str, out: str) -> Callable[[pa.Table], pa.Table]:
    def add(block: pa.Table) -> pa.Table:
        sums = earlier_and_greater(block[first].to_numpy(), block[second].to_numpy(), block["weight"].to_numpy())
        return block.append_column(out, pa.array(sums))

    return add


def overtaking_sums(rows: DataFrame, n: int, out: str = "overtaking") -> DataFrame:
    """Add ``out`` to ``rows``: the sum of ``weight`` over all rows with a smaller ``x`` and a greater ``y``.

    ``x`` and ``y`` are whole numbers from 1 to ``n``, each unique among the rows; ``weight`` is a bigint, and so
    must be the total of each block. Further columns are kept; they can't be of type ``timestamp``.
    """
    size = max(LEAST_BLOCK, SPREAD * math.isqrt(n))
    blocks = n // size + 1
    placed = rows.withColumns({"_bx": F.floor(F.col("x") / size), "_by": F.floor(F.col("y") / size)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    totals = placed.groupBy("_bx", "_by").agg(F.sum(F.col("weight").cast("decimal(19,0)")).alias("_total"))
    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    grid = rows.sparkSession.range(blocks).select(F.col("id").alias("_bx"), F.explode(all_blocks).alias("_by"))
    earlier = Window.partitionBy("_by").orderBy("_bx").rowsBetween(Window.unboundedPreceding, -1)
    greater = Window.partitionBy("_bx").orderBy(F.desc("_by")).rowsBetween(Window.unboundedPreceding, -1)
    apart = grid.join(totals, ["_bx", "_by"], "left").withColumn("_earlier", F.sum("_total").over(earlier))
    apart = apart.select("_bx", "_by", F.coalesce(F.sum("_earlier").over(greater), F.lit(0)).cast("decimal(38,0)").alias("_apart"))
    # Same block of x; then an earlier block of x and the same block of y, whose task also gets the totals of the other blocks.
    same_x = placed.groupBy("_bx").applyInArrow(_within("x", "y", "_same_x"), f"{schema}, _same_x bigint")
    in_y = _within("_bx", "y", "_same_y")

    def add_apart(block: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("_bx")  # has every block of x
        return in_y(block).append_column("_apart", others["_apart"].take(block["_bx"]))

    both = same_x.groupBy("_by").cogroup(apart.groupBy("_by"))
    summed = both.applyInArrow(add_apart, f"{schema}, _same_x bigint, _same_y bigint, _apart decimal(38,0)")
    total = (F.col("_same_x") + F.col("_same_y") + F.col("_apart")).cast("decimal(38,0)")
    return summed.withColumn(out, total).select(*rows.columns, out)
