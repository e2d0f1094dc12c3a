"""What a cache in front of the web servers would have saved, for several sizes at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.overtaking import overtaking_sums
from accesslens.session import stored

CAPACITIES = tuple(10**k for k in range(6, 12))
MINUTE = 60


def _with_last_request(requests: DataFrame, limit: int) -> DataFrame:
    """``(bytes, size, at, last)`` for all requests of ``(resource, minute, sec, line_id, bytes)``.

    ``size`` is the greatest ``bytes`` of the resource, up to ``limit``. ``at`` holds the request's place among all and
    the sizes of all up to it; ``last`` is that of the resource's request before, or null. No window holds
    more than a minute of requests, or one row for each minute of a resource.
    """
    by_resource, in_minute = Window.partitionBy("resource"), Window.partitionBy("minute").orderBy("sec", "line_id")
    wide = F.col("size").cast("decimal(19,0)")
    size = F.greatest(F.least(F.max("most").over(by_resource), F.lit(limit)), F.lit(0)).cast("bigint")
    sizes = requests.groupBy("resource", "minute").agg(F.max("bytes").alias("most"), F.count("*").alias("n"))
    sizes = stored(sizes.select("resource", "minute", "n", size.alias("size")), "cache-sizes")
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = sizes.groupBy("minute").agg(F.sum("n").alias("n"), F.sum(wide * F.col("n")).alias("total"))
    minutes = minutes.select("minute", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "total")))
    sized = requests.join(sizes.drop("n"), ["resource", "minute"])
    so_far = F.sum(wide).over(in_minute.rowsBetween(Window.unboundedPreceding, 0))
    numbered = sized.withColumns({"_n": F.row_number().over(in_minute), "_so_far": so_far}).join(minutes, "minute")
    at = F.struct((F.col("_n") + F.col("n")).alias("place"), (F.col("_so_far") + F.col("total")).cast("decimal(38,0)").alias("sizes"))
    placed = stored(numbered.select("resource", "minute", "bytes", "size", at.alias("at")), "cache-order")
    # The request before is in the same minute, or the latest of an earlier one. Only the first of a minute needs the latter.
    in_both = Window.partitionBy("resource", "minute").orderBy("at")
    latest = F.last("at").over(in_both.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = placed.withColumns({"last": F.lag("at").over(in_both), "_latest": latest})
    first = placed.where("last is null").withColumn("last", F.lag("_latest").over(by_resource.orderBy("minute")))
    columns = ["bytes", "size", "at", "last"]
    return placed.where("last is not null").select(columns).union(first.select(columns))


def cache_savings(events: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """``(capacity, requests, hits, saved_bytes)``: what a cache of each capacity in bytes would have answered.

    The cache serves successful GET requests and keeps the resources requested last. A request is a hit
    if its resource and all others requested since its last request fit together. That is the size of all requests
    since, less those whose own last request is also since: they come earlier than this request, and
    their last request comes later than this one's. One pass thus answers all capacities.
    """
    digest = F.struct(F.xxhash64("resource").alias("a"), F.xxhash64(F.lit(1), "resource").alias("b"))  # for query strings of several KB
    served = events.where((F.col("method") == "GET") & (F.col("status") == 200))
    requests = stored(served.select(digest.alias("resource"), F.floor(F.col("sec") / MINUTE).alias("minute"), "sec", "line_id", "bytes"), "cache-requests")
    n = requests.count()
    again = _with_last_request(requests, max(capacities) + 1).where("last is not null")  # what exceeds every capacity never fits
    since = (F.col("at.sizes") - F.col("last.sizes")).alias("since")
    again = stored(again.select(F.col("at.place").alias("x"), F.col("last.place").alias("y"), F.col("size").alias("weight"), "bytes", since), "cache-again")
    counted = overtaking_sums(again, n)
    needed, zero = F.col("since") - F.col("overtaking"), F.lit(0).cast("decimal(38,0)")
    rows = [
        F.struct(
            F.lit(c).cast("bigint").alias("capacity"),
            F.lit(n).cast("bigint").alias("requests"),
            F.count_if(needed <= c).alias("hits"),
            F.coalesce(F.sum(F.when(needed <= c, F.col("bytes").cast("decimal(19,0)"))).cast("decimal(38,0)"), zero).alias("saved_bytes"),
        )
        for c in capacities
    ]
    return counted.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
