"""Sums over overtaking rows, and the reports built on them, against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.operators import caching, overtaking
from accesslens.operators.caching import cache_savings
from accesslens.operators.parse import parse_access_log
from accesslens.session import with_settings

from .conftest import event_line, lines_frame


@pytest.mark.parametrize("n", [0, 1, 2, 50, 300])
@pytest.mark.parametrize("highest", [3, 1000])
def test_sums_within_a_block(n, highest):
    x, y, weight = np.random.default_rng(n).integers(0, highest, (3, n))
    want = [int(weight[(x < a) & (y > b)].sum()) for a, b in zip(x, y)]
    assert overtaking.earlier_and_greater(x, y, weight).tolist() == want


def test_sums_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(overtaking, "SPREAD", 1)
    monkeypatch.setattr(overtaking, "LEAST_BLOCK", 16)
    random, n = np.random.default_rng(5), 400
    x, y, weight = random.permutation(n) + 1, random.permutation(n) + 1, random.integers(0, 50, n)
    rows = spark.createDataFrame([tuple(map(int, r)) for r in zip(x, y, weight)], "x long, y long, weight long")
    got = {r.x: int(r.overtaking) for r in overtaking.overtaking_sums(rows, n).collect()}
    assert got == {int(a): int(weight[(x < a) & (y > b)].sum()) for a, b in zip(x, y)}


def lru_hits(requests, capacity):
    """Hits and saved bytes of a cache that is searched request by request."""
    size, recent, hits, saved = {}, [], 0, 0
    for path, nbytes in requests:
        size[path] = max(size.get(path, 0), nbytes)
    for path, nbytes in requests:
        if path in recent:
            at = recent.index(path)
            if sum(size[p] for p in recent[at:]) <= capacity:
                hits, saved = hits + 1, saved + nbytes
            recent.pop(at)
        recent.append(path)
    return hits, saved


def test_cache_savings_equal_a_cache(spark):
    # Made-up requests: a very frequent page among others of growing size, with one absurd byte count.
    random = np.random.default_rng(3)
    paths = [int(p) if random.random() < 0.6 else 0 for p in random.integers(1, 40, 500)]
    requests = [(f"/{p}", (1 << 63) - 1 if i == 250 else int(random.integers(1, 10)) * (p + 1)) for i, p in enumerate(paths)]
    lines = [event_line("h", 3 * i, path=p, nbytes=str(b)) for i, (p, b) in enumerate(requests)]
    lines += [event_line("h", 7, status=404, path="/1"), event_line("h", 8, method="POST", path="/2")]
    events = parse_access_log(lines_frame(spark, lines))
    got = {r.capacity: (r.requests, r.hits, int(r.saved_bytes)) for r in cache_savings(events, (100, 1000, 5000)).collect()}
    assert got == {c: (500, *lru_hits(requests, c)) for c in (100, 1000, 5000)}
    empty = cache_savings(events.where("false"), (10,)).collect()
    assert [tuple(map(int, r)) for r in empty] == [(10, 0, 0, 0)]


def test_rows_are_shuffled_once_for_each_order(spark):
    """By blocks of x and of y; the totals of all other blocks come to the rows and not the other way round."""
    joined = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = joined.range(1, 100).selectExpr("id AS x", "100 - id AS y", "id AS weight", "id AS carried")
    plan = overtaking.overtaking_sums(rows, 100)._jdf.queryExecution()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    nodes = [node for node in plan.explainString(mode).split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert sum("carried#" in node for node in nodes) == 2


def test_requests_are_joined_once_with_their_sizes(spark, monkeypatch):
    """Another join adds the totals of all minutes before, which come from the sizes alone."""
    plans = {}

    def keep(df, name, stored=caching.stored):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(caching, "stored", keep)
    events = parse_access_log(lines_frame(spark, [event_line("h", i, path=f"/{i % 7}") for i in range(40)]))
    assert cache_savings(events, (100,)).first().requests == 40
    assert len(re.findall(r"(?:HashJoin|MergeJoin)\b", plans["cache-order"])) == 2


def test_equal_places_and_unknown_ids_of_requests(spark):
    # Made-up lines that all come twice, some without a line_id.
    lines = lines_frame(spark, [event_line("h", 61 * i, path=f"/{i % 3}") for i in range(30)])
    events = parse_access_log(lines.union(lines).withColumn("line_id", F.when(F.col("line_id") % 5 > 0, F.col("line_id"))))
    requests = [(f"/{i // 2 % 3}", 100) for i in range(60)]
    got = [(r.requests, r.hits, int(r.saved_bytes)) for r in cache_savings(events, (100, 300)).collect()]
    assert got == [(60, *lru_hits(requests, c)) for c in (100, 300)]
