"""Ranking building blocks: top-k, top-k per group and a distributed global rank.

``top_k`` plans as ``TakeOrderedAndProject``: every task keeps its own best k rows and only
those reach the final merge. ``top_k_per_group`` filters ``row_number() <= k``, which Spark
turns into a partial ``WindowGroupLimit`` before the shuffle, so a hot group never ships more
than k rows per map task. ``global_rank`` numbers any number of rows in a total order: rows are
numbered inside fixed-size chunks in parallel and shifted by the sizes of the chunks before
them (one small row per chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: OrderSpec, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    ``order`` must be total on the input (end with a key), so ties at rank k are cut
    deterministically.
    """
    cols = _cols(order)
    best = df.orderBy(*cols).limit(k)
    # At most k rows reach this window, all of them already in one partition after the limit.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: OrderSpec, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with a 1-based ``rank`` per group."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(
    df: DataFrame,
    group: Sequence[str],
    within: str,
    tie: Sequence[str] = (),
    chunk: int = 1 << 20,
    rank_col: str = "rank",
    consecutive: bool = False,
    group_rank_col: str | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering all rows of ``df`` in the order
    ``(*group, within, *tie)``: group columns ascending with nulls last, then the integral
    column ``within``, then ``tie`` (which must make the order total).

    Rows are cut into chunks of ``chunk`` consecutive ``within`` values per group. Each chunk
    is numbered by its own ``row_number`` window, so the work spreads over tasks however large
    one group is, and the chunks' sizes give their offsets: one small row per chunk. Every step
    is a deterministic function of the data, so a retried task renumbers its rows the same way.

    Where the values of ``within`` are ``consecutive`` in each chunk, as positions in a file are, they
    give the places themselves, and no row is moved or sorted. ``group_rank_col`` names a further
    column, which numbers the rows of each value of the first group column from 1.
    """
    group = list(group)
    keyed = df.withColumn("_chunk", F.floor(F.col(within) / chunk))
    keys = [*group, "_chunk"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(within).alias("_least"))
    order = [F.col(g).asc_nulls_last() for g in group] + [F.col("_chunk").asc()]
    ranks = {rank_col: Window.orderBy(*order)}
    if group_rank_col:
        ranks[group_rank_col] = Window.partitionBy(group[0]).orderBy(*order[1:])
    offsets = sizes.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_offset{i}") for i, w in enumerate(ranks.values())],
        "_least",
    )
    if consecutive:
        numbered, offsets, pos = keyed, F.broadcast(offsets), F.col(within) - F.col("_least") + 1
    else:
        inside = Window.partitionBy(*keys).orderBy(F.col(within), *[F.col(t) for t in tie])
        numbered, pos = keyed.withColumn("_pos", F.row_number().over(inside)), F.col("_pos")
    cond = [numbered[k].eqNullSafe(offsets[f"_o{i}"]) for i, k in enumerate(keys)]
    joined = numbered.join(offsets, cond)
    return joined.withColumns({c: (F.col(f"_offset{i}") + pos).cast("bigint") for i, c in enumerate(ranks)}).drop(
        "_chunk", "_pos", "_least", *[f"_offset{i}" for i in range(len(ranks))], *[f"_o{i}" for i in range(len(keys))]
    )
