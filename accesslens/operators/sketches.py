"""Heavy hitters in bounded memory: a weighted Misra-Gries summary per task.

Each task folds its rows, one Arrow batch at a time, into at most ``capacity`` counters: the
batch's per-key totals are added, and when more than ``capacity`` keys remain the
``capacity + 1``-th largest counter is subtracted from all of them and non-positive ones are
dropped. The summaries are mergeable: summing them over tasks gives, for every key, an
estimate ``est`` with ``true - W / (capacity + 1) <= est <= true`` (``W`` the total weight),
and every key heavier than ``W / (capacity + 1)`` is present. Memory per task is
``capacity`` counters plus one batch, whatever the number of distinct keys; only
``capacity`` rows per task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.logline import SPLIT_PREFIXES
from accesslens.operators.parse import filter_methods
from accesslens.operators.ranking import top_k

# With 0.1% allowed error, 1999 counters bound the error by W / 2000 = 0.05% of the total.
DEFAULT_CAPACITY = 1999


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf.groupby("key", sort=False)["weight"].sum()
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if len(counters):
            yield pd.DataFrame({"key": counters.index.astype(object), "weight": counters.values.astype("int64")})

    return run


def heavy_hitters(df: DataFrame, key: str, weight: str | None = None, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``(key, estimate)``: a merged Misra-Gries summary of ``key`` weighted by ``weight``
    (1 per row if ``None``). Estimates never exceed true totals and undercount by at most
    total weight / (capacity + 1)."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    rows = df.select(F.col(key).alias("key"), w.alias("weight")).where(F.col("key").isNotNull())
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField("key", key_type), T.StructField("weight", T.LongType())])
    summaries = rows.mapInPandas(_summarise(capacity), schema)
    return summaries.groupBy("key").agg(F.sum("weight").cast("bigint").alias("estimate")).withColumnRenamed("key", key)


def approx_top_hosts(events: DataFrame, k: int = 10, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``(rank, host, requests_est)``: the most active hosts from a bounded-memory summary."""
    est = heavy_hitters(events, "host", None, capacity).withColumnRenamed("estimate", "requests_est")
    return top_k(est, k, [F.desc("requests_est"), F.asc("host")]).select("rank", "host", "requests_est")


def approx_top_resources(
    events: DataFrame, k: int = 10, capacity: int = DEFAULT_CAPACITY, methods: tuple[str, ...] = SPLIT_PREFIXES
) -> DataFrame:
    """``(rank, resource, total_bytes_est)``: the resources using the most bytes, estimated in
    bounded memory."""
    est = heavy_hitters(filter_methods(events, methods), "resource", "bytes", capacity).withColumnRenamed(
        "estimate", "total_bytes_est"
    )
    return top_k(est, k, [F.desc("total_bytes_est"), F.asc("resource")]).select("rank", "resource", "total_bytes_est")
